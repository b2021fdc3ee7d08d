"""CSV landing: mapping by header, rejection reasons, reruns and the incremental rebuild."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.operators import crossings as X
from gateflow.operators import energy as E
from gateflow.sources import event_dataset as ds
from gateflow.sources import incremental
from gateflow.sources import tables as T
from tests import builders

HEADER = "observed_at,mmsi,latitude,longitude,signed_gate_distance_nm,vessel_class,capacity_dwt"
REORDERED = "mmsi,observed_at,longitude,latitude,vessel_class,capacity_dwt,signed_gate_distance_nm,source"


def _lines(spark, files):
    rows = []
    for path, lines in files.items():
        rows += [(path, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.TELEMETRY_CSV_LINES)


def test_partitioned_write_replaces_earlier_build(spark, small_dir, scratch):
    telemetry = T.telemetry(spark, small_dir)
    ev = X.gate_crossings(telemetry, T.gates(spark, small_dir), T.class_commodities(spark, small_dir),
                          T.commodity_factors(spark, small_dir))
    root = os.path.join(scratch, "events")
    ds.write_event_dataset(ev, root)
    one_gate = ev.where(F.col("gate") == "north_reach")
    ds.write_event_dataset(one_gate, root)
    folders = [d for d in os.listdir(root) if d.startswith("gate=")]
    assert folders == ["gate=north_reach"]
    assert ds.read_event_dataset(spark, root).count() == one_gate.count()
    foot = ds.partition_footprint(spark, root).collect()
    for r in foot:
        folder = os.path.join(root, "gate=north_reach", f"event_date={r.event_date.isoformat()}")
        files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
        assert r.file_count == len(files)
        assert r.partition_bytes == sum(os.path.getsize(os.path.join(folder, f)) for f in files)


def test_day_scan_prunes_partitions(spark, small_dir, scratch):
    ev = X.gate_crossings(T.telemetry(spark, small_dir), T.gates(spark, small_dir),
                          T.class_commodities(spark, small_dir), T.commodity_factors(spark, small_dir))
    root = os.path.join(scratch, "events")
    ds.write_event_dataset(ev, root)
    import datetime as dt

    plan = ds.read_event_dataset(spark, root, dt.date(2026, 3, 15))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-15" in plan


@pytest.mark.parametrize("gate", ["east_narrows ", "North_Reach"])
def test_compaction_keeps_odd_gate_names(spark, odd_dir, scratch, gate):
    from gateflow.plans.track_jobs import telemetry_compaction

    got = telemetry_compaction(spark, odd_dir)
    want = T.telemetry(spark, odd_dir)
    assert got.where(F.col("gate") == gate).count() == want.where(F.col("gate") == gate).count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_tells_empty_gate_names_from_missing_ones(spark, scratch):
    from gateflow.plans.track_jobs import telemetry_compaction

    at = builders.ts("2026-03-01 00:00")
    rows = [(at, k, 1.0, 1.0, None, "x", 1, gate) for k, gate in enumerate(["", None, "a/b=c", "007"])]
    builders.telemetry(spark, rows).write.parquet(f"{scratch}/telemetry.parquet")
    found = telemetry_compaction(spark, scratch).collect()
    assert {(row.mmsi, row.gate) for row in found} == {(0, ""), (1, None), (2, "a/b=c"), (3, "007")}


def test_earlier_rows_are_read_twice_at_most(spark):
    """Once for the rows after a vessel's first new one, once for the last row before it."""
    gates = builders.gates(spark, [("g", 0.0, 0.0, 0.0, 1.0, "inbound")])
    lookup = E.energy_lookup(builders.class_commodities(spark), builders.commodity_factors(spark))

    def report(minute, lat):
        return (builders.ts(f"2026-03-01 00:{minute:02d}"), 1, lat, 0.5, None, "crude_tanker", 10, "g")

    read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(mmsi):
        read.add(1)
        return mmsi

    earlier = builders.telemetry(spark, [report(m, 0.1 if m % 2 else -0.1) for m in range(20)])
    new = builders.telemetry(spark, [report(10, 0.2)])
    fresh, _ = incremental.recompute_from(earlier.withColumn("mmsi", counted("mmsi")), new, gates,
                                          lookup)
    assert sorted(r.timestamp.minute for r in fresh.collect()) == [10, 10, *range(12, 20)]
    assert read.value <= 2 * 20
