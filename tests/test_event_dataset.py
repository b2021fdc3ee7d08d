"""The stored event dataset, its file listing and rounded energy."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.operators import flux
from gateflow.sources import event_dataset as ds

DAY = dt.date(2026, 3, 4)


def _events(spark, gates, energy=1.0):
    rows = [(gate, DAY, True, energy) for gate in gates]
    found = spark.createDataFrame(rows, "gate string, event_date date, laden boolean, energy_gj double")
    return found.select(*[
        F.col(f.name) if f.name in found.columns else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schemas.CROSSING_EVENTS])


def test_gates_named_by_digits_keep_their_names(spark, scratch):
    root = os.path.join(scratch, "events")
    ds.write_event_dataset(_events(spark, ["007", "12"]), root)
    listed = ds.partition_footprint(spark, root, DAY).collect()
    assert {(r.gate, r.event_date) for r in listed} == {("007", DAY), ("12", DAY)}
    assert all(r.file_count == 1 and r.partition_bytes > 0 for r in listed)
    assert {r.gate for r in ds.read_event_dataset(spark, root, DAY).collect()} == {"007", "12"}


@pytest.mark.parametrize("n,energy,total", [(5, 0.1, 1), (15, 0.1, 2), (3, 1.1, 3), (45, 0.7, 32)])
def test_energy_totals_ending_in_a_half_round_up(spark, n, energy, total):
    row = flux.daily_flux(_events(spark, ["a"] * n, energy)).first()
    assert row.observed_energy_gj == total
