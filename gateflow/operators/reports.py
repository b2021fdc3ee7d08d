"""Publishing: gate metadata document, flat snapshot, daily JSON report, reconciliation."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.operators import flux as flux_ops


class EmptyResultError(RuntimeError):
    """A publishing step found nothing to publish."""


def write_gate_metadata_document(metadata: DataFrame, path: str) -> None:
    """Write gate metadata as one JSON array of objects (keys in schema order).

    The array is assembled by one aggregate; its size is bounded by the gate table,
    which is size-checked when loaded.
    """
    doc = metadata.select(
        "name", "lat", "lon", "laden_direction", "outbound_bearing_deg"
    ).agg(
        F.to_json(F.sort_array(F.collect_list(F.struct(
            "name", "lat", "lon", "laden_direction", "outbound_bearing_deg"
        )))).alias("value")
    )
    doc.coalesce(1).write.mode("errorifexists").text(path)


def read_gate_metadata_document(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.GATE_METADATA).option("multiLine", True).json(path)


def write_snapshot(events: DataFrame, path: str) -> None:
    """Compact events into flat Parquet (gate and event_date as data columns).

    Fails when there is no event. ``REBALANCE`` without keys makes adaptive execution
    cut the output into advisory-sized partitions, so the snapshot is a few well-sized
    files whatever the input's partitioning.
    """
    if events.isEmpty():
        raise EmptyResultError("no crossing events to publish")
    events.select(*schemas.EVENT_COLUMNS).hint("rebalance").write.mode("errorifexists").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CROSSING_EVENTS).parquet(path)


def day_flux_with_bytes(day_events: DataFrame, footprint: DataFrame) -> DataFrame:
    """One day's flux per gate with the stored bytes of that gate-day, in gate order."""
    flux = flux_ops.daily_flux(day_events)
    return flux.join(footprint.select("gate", "event_date", "partition_bytes"),
                     ["gate", "event_date"], "left").orderBy("gate")


def daily_report(spark: SparkSession, day_flux: DataFrame, query_date: dt.date) -> DataFrame:
    """Compact JSON report of one day's per-gate flux; fails when the day has no event.

    The day's flux (one row per gate) is materialised once with a reliable checkpoint;
    the time that takes is the report's ``query_elapsed_ms``.
    """
    started = time.perf_counter()
    table = day_flux.checkpoint(eager=True)
    elapsed_ms = round((time.perf_counter() - started) * 1000, 3)
    if table.isEmpty():
        raise EmptyResultError(f"no crossing events on {query_date.isoformat()}")
    day_text = query_date.isoformat()
    entry = F.struct(
        F.col("gate").alias("key"),
        F.struct(
            F.date_format("event_date", "yyyy-MM-dd").alias("event_date"),
            *[F.col(m) for m in schemas.FLUX_MEASURES],
            F.col("partition_bytes"),
        ).alias("value"),
    )
    report = table.agg(
        F.to_json(
            F.struct(
                F.lit(day_text).alias("query_date"),
                F.lit(elapsed_ms).alias("query_elapsed_ms"),
                F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("gates"),
            ),
            {"ignoreNullFields": "false"},
        ).alias("report")
    )
    return report.select(F.lit(day_text).alias("query_date"), "report")


RECONCILED = ["crossings", "laden_crossings", "laden_capacity_dwt", "energy_gj"]


def _four(flux: DataFrame, prefix: str) -> DataFrame:
    return flux.select(
        "gate",
        F.col("observed_crossings").alias(f"{prefix}_crossings"),
        F.col("laden_crossings").alias(f"{prefix}_laden_crossings"),
        F.col("laden_capacity_dwt").alias(f"{prefix}_laden_capacity_dwt"),
        F.col("observed_energy_gj").alias(f"{prefix}_energy_gj"),
    )


def snapshot_reconciliation(snapshot: DataFrame, expected_events: DataFrame,
                            query_date: dt.date, metadata_matches: bool) -> DataFrame:
    """Compare the snapshot's day figures with figures computed straight from telemetry."""
    day = F.col("event_date") == F.lit(query_date)
    got = _four(flux_ops.daily_flux(snapshot.where(day)), "snapshot")
    want = _four(flux_ops.daily_flux(expected_events.where(day)), "expected")
    joined = got.join(want, "gate", "full_outer")
    matches = F.lit(True)
    for m in RECONCILED:
        matches = matches & F.col(f"snapshot_{m}").eqNullSafe(F.col(f"expected_{m}"))
    return joined.select(
        "gate", *[f"snapshot_{m}" for m in RECONCILED], *[f"expected_{m}" for m in RECONCILED],
        matches.alias("matches"), F.lit(bool(metadata_matches)).alias("metadata_matches"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when two small tables hold the same multiset of rows."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
