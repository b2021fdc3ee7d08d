"""Streaming ingest: the landed table equals the batch rules, across a restart."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gateflow.operators import decode as D
from gateflow.streaming import positions as S

from oracle import normalized


def _chunks(src: str, parts: int) -> list[pa.Table]:
    table = pq.read_table(src)
    n = table.num_rows
    return [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def test_restart_lands_every_message_once(spark, odd_dir, scratch):
    src = f"{odd_dir}/position_messages.parquet"
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    landed, ckpt = os.path.join(scratch, "landed"), os.path.join(scratch, "ckpt")

    for i, chunk in enumerate(_chunks(src, 4)):
        pq.write_table(chunk, os.path.join(feed, f"part-{i:03d}.parquet"))
        if i % 2 == 1:
            continue
        q = S.start_position_ingest(S.message_stream(spark, feed), landed, ckpt)
        q.awaitTermination()
    q = S.start_position_ingest(S.message_stream(spark, feed), landed, ckpt)
    q.awaitTermination()

    got = S.read_landed_positions(spark, landed).collect()
    want = D.landed_positions(spark.read.parquet(src)).collect()
    assert normalized(got) == normalized(want)


def test_capture_summary_and_csv_round_trip(spark, odd_dir, scratch):
    src = f"{odd_dir}/position_messages.parquet"
    landed = D.landed_positions(spark.read.parquet(src))
    S.export_positions_csv(landed, os.path.join(scratch, "csv"))
    back = S.read_positions_csv(spark, os.path.join(scratch, "csv"))
    assert normalized(back.collect()) == normalized(landed.collect())
    header = next(f for f in sorted(os.listdir(os.path.join(scratch, "csv"))) if f.endswith(".csv"))
    with open(os.path.join(scratch, "csv", header)) as fh:
        assert fh.readline().strip() == "observed_at,mmsi,latitude,longitude,sog,cog"
    summary = S.capture_summary(landed).first()
    assert summary.observations == landed.count()
    assert summary.distinct_vessels == landed.select("mmsi").distinct().count()
    empty = S.capture_summary(landed.where(F.lit(False))).first()
    assert (empty.observations, empty.distinct_vessels) == (0, 0)


def test_dedup_merge_is_batch_independent(spark, odd_dir, scratch):
    src = f"{odd_dir}/position_messages.parquet"
    positions = D.landed_positions(spark.read.parquet(src), keep_received_at=True)
    whole = os.path.join(scratch, "whole")
    S.merge_dedup_batch(positions, whole)
    split = os.path.join(scratch, "split")
    for half in (positions.where(F.col("mmsi") % 2 == 0), positions.where(F.col("mmsi") % 2 == 1),
                 positions):
        S.merge_dedup_batch(half, split)
    a = S.read_dedup(spark, whole).collect()
    b = S.read_dedup(spark, split).collect()
    assert normalized(a) == normalized(b)
    keys = [(r.mmsi, r.observed_at) for r in a]
    assert len(keys) == len(set(keys))


def test_streaming_flux_equals_batch_across_restart(spark, odd_dir, scratch):
    from gateflow import schemas
    from gateflow.operators import crossings as X
    from gateflow.operators import energy as E
    from gateflow.operators import flux as flux_ops
    from gateflow.sources import tables as T
    from gateflow.streaming import crossings_stream as CS

    src = f"{odd_dir}/telemetry.parquet"
    feed = os.path.join(scratch, "telemetry-feed")
    os.makedirs(feed)
    gates = T.gates(spark, odd_dir)
    lookup = E.energy_lookup(T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir))
    tables = CS.CrossingTables(os.path.join(scratch, "tables"))
    chunks = _chunks(src, 5)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(feed, f"part-{i:03d}.parquet"))
        if i in (1, 4):
            stream = S.file_stream(spark, feed, schemas.TELEMETRY, max_files_per_trigger=1)
            q = CS.start_crossing_stream(stream, tables, gates, lookup, with_flux=True)
            q.awaitTermination()
    got = CS.read_flux(spark, tables).collect()
    telemetry = T.telemetry(spark, odd_dir)
    want = flux_ops.daily_flux(X.gate_crossings(telemetry, gates, T.class_commodities(spark, odd_dir),
                                                T.commodity_factors(spark, odd_dir))).collect()
    assert normalized(got) == normalized(want)


@pytest.mark.parametrize("refreshed", [False, True])
def test_flux_is_right_after_a_failure_inside_a_batch(spark, odd_dir, scratch, monkeypatch,
                                                      refreshed):
    """A batch that stops before or after the flux refresh is folded again as a whole."""
    from gateflow.operators import crossings as X
    from gateflow.operators import energy as E
    from gateflow.operators import flux as flux_ops
    from gateflow.sources import tables as T
    from gateflow.streaming import crossings_stream as CS

    telemetry, gates = T.telemetry(spark, odd_dir), T.gates(spark, odd_dir)
    classes, factors = T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir)
    lookup = E.energy_lookup(classes, factors)
    tables = CS.CrossingTables(os.path.join(scratch, "tables"))
    tables.prepare(spark, with_flux=True)
    half = F.pmod(F.xxhash64("observed_at"), F.lit(2))
    refresh = CS._refresh_flux

    def stop(*args):
        if refreshed:
            refresh(*args)
        raise RuntimeError("stopped inside the batch")

    CS.fold_batch(telemetry.where(half == 0), 0, tables, gates, lookup, True)
    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(CS, "_refresh_flux", stop)
        CS.fold_batch(telemetry.where(half == 1), 1, tables, gates, lookup, True)
    CS.fold_batch(telemetry.where(half == 1), 1, tables, gates, lookup, True)

    want = flux_ops.daily_flux(X.gate_crossings(telemetry, gates, classes, factors))
    assert normalized(CS.read_flux(spark, tables).collect()) == normalized(want.collect())


def test_live_crossings_equal_batch(spark, odd_dir, scratch):
    from gateflow.operators import crossings as X
    from gateflow.operators import energy as E
    from gateflow.sources import event_dataset as ds
    from gateflow.sources import tables as T
    from gateflow.streaming import crossings_stream as CS

    landed = D.landed_positions(spark.read.parquet(f"{odd_dir}/position_messages.parquet"))
    feed = os.path.join(scratch, "landed")
    landed.repartition(3).write.parquet(feed)
    gates = T.gates(spark, odd_dir).where(F.col("name") == "gulf_east_line")
    lookup = E.energy_lookup(T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir))
    tables = CS.CrossingTables(os.path.join(scratch, "tables"))
    stream = S.file_stream(spark, feed, landed.schema, max_files_per_trigger=1)
    q = CS.start_crossing_stream(CS.positions_as_reports(stream, "gulf_east_line"), tables, gates, lookup)
    q.awaitTermination()
    cols = ["gate", "timestamp", "event_date", "mmsi", "direction", "laden"]
    got = ds.read_event_dataset(spark, tables.events).select(*cols).collect()
    batch = X.gate_crossings(CS.positions_as_reports(landed, "gulf_east_line"), gates,
                             T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir))
    assert normalized(got) == normalized(batch.select(*cols).collect())


def test_batches_read_last_reports_instead_of_old_history(spark, odd_dir, scratch):
    """Batches in order of time, then some old reports at last, one batch folded twice."""
    from gateflow import schemas
    from gateflow.functions.timecols import utc_date
    from gateflow.operators import crossings as X
    from gateflow.operators import energy as E
    from gateflow.sources import event_dataset as ds
    from gateflow.sources import tables as T
    from gateflow.streaming import crossings_stream as CS

    telemetry, gates = T.telemetry(spark, odd_dir), T.gates(spark, odd_dir)
    classes, factors = T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir)
    lookup = E.energy_lookup(classes, factors)
    tables = CS.CrossingTables(os.path.join(scratch, "tables"))
    tables.prepare(spark, with_flux=False)
    day = F.coalesce(F.dayofmonth(utc_date("observed_at")), F.lit(0))
    part = F.when(F.pmod(F.xxhash64("observed_at"), F.lit(40)) == 0, 3).otherwise(
        F.floor(day / 11))
    rows = telemetry.withColumn("_part", part).checkpoint()
    for batch_id, wanted in enumerate([0, 1, 2, 2, 3]):
        batch_id = min(batch_id, 2) if wanted == 2 else batch_id
        CS.fold_batch(rows.where(F.col("_part") == wanted), batch_id, tables, gates, lookup,
                      False, late_days=1)
        if wanted == 2:
            state = CS.VesselState(spark, tables, 9)
            assert state.before is not None and state.before.day == 21
            got = state.reports_for(state.before).collect()
            older = [r for r in got if r.observed_at is None or r.observed_at.day < 21]
            keys = rows.where((F.col("_part") < 2) & (day < 21)).select("gate", "mmsi").distinct()
            assert len(older) == len({(r.gate, r.mmsi) for r in older}) == keys.count()
    got = ds.read_event_dataset(spark, tables.events).select(*schemas.EVENT_COLUMNS).collect()
    want = X.gate_crossings(telemetry, gates, classes, factors).select(*schemas.EVENT_COLUMNS)
    assert normalized(got) == normalized(want.collect())


def test_events_of_a_batch_are_derived_once(spark, odd_dir):
    """Callers read the recomputed events several times, so no ordered scan is left in them."""
    from gateflow.operators import crossings as X
    from gateflow.operators import energy as E
    from gateflow.sources import incremental
    from gateflow.sources import tables as T

    telemetry, gates = T.telemetry(spark, odd_dir), T.gates(spark, odd_dir)
    classes, factors = T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir)
    fresh, _ = incremental.recompute_from(telemetry.limit(0), telemetry, gates,
                                          E.energy_lookup(classes, factors))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "Exchange" not in plan
    want = X.gate_crossings(telemetry, gates, classes, factors)
    assert normalized(fresh.collect()) == normalized(want.collect())
