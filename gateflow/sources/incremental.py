"""Incremental maintenance of the event dataset when new telemetry arrives.

New rows can fall on any day and between old reports of the same vessel, so old events
can change or disappear. A new row can only change its own event and the event of the
row after it, so for every ``(gate, mmsi)`` that received rows, only the history from
its earliest new row onwards is recomputed, plus the single row before that point. The
work per update is bounded by how far back new rows reach, not by history length, so a
hot id that receives rows in every batch does not re-sort its whole past each time.

Every gate-day the recomputation touches is compared with the stored one by an
order-independent fingerprint. Unchanged gate-days are not touched; changed ones are
rewritten with dynamic partition overwrite; those left without events keep an empty file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gateflow import schemas
from gateflow.operators import crossings as X
from gateflow.sources import event_dataset as ds

HISTORY_SCHEMA = StructType(
    schemas.TELEMETRY.fields
    + [StructField("source_file", StringType()), StructField("source_line", LongType())]
)
KEYS = list(X.HISTORY_KEYS)
ORDER = list(X.HISTORY_ORDER)


def _fingerprint(events: DataFrame) -> DataFrame:
    row_hash = F.xxhash64(*[F.col(c) for c in schemas.EVENT_COLUMNS])
    alt_hash = F.hash(*[F.col(c) for c in schemas.EVENT_COLUMNS])
    return events.groupBy("gate", "event_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(row_hash.cast("decimal(38,0)")).alias("h1"),
        F.sum(alt_hash.cast("decimal(38,0)")).alias("h2"),
    )


def with_source_key(rows: DataFrame) -> DataFrame:
    """Telemetry columns plus the row's source key (null when it has none)."""
    cols = rows.columns
    file_col = F.col("file_path") if "file_path" in cols else F.lit(None).cast("string")
    line_col = F.col("line_number") if "line_number" in cols else F.lit(None).cast("long")
    return rows.select(*schemas.TELEMETRY_COLUMNS, file_col.alias("source_file"),
                       line_col.alias("source_line"))


#: Folder value that Spark writes for a null partition column.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def match(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on keys that may be null; a null key equals a null key."""
    other = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    same = [F.col(key).eqNullSafe(F.col(f"_right_{key}")) for key in keys]
    return left.join(other, same, how).drop(*(f"_right_{key}" for key in keys))


def recompute_from(earlier: DataFrame, new: DataFrame, gates: DataFrame,
                   lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events of the affected histories from each key's earliest new row onwards.

    ``earlier`` is the history without ``new``. Returns ``(fresh_events, starts)``, where
    ``starts`` has one row per affected ``(gate, mmsi)`` with ``_from`` (the earliest
    new ``observed_at``) and ``_all`` (true when a new row has no time, so the whole
    history is recomputed). No new row lies before its key's start, so only earlier rows
    are compared with the starts. The events are stored, as callers read them several times.
    """
    bound_new = X.bound_observations(new.select(*schemas.TELEMETRY_COLUMNS), gates)
    starts = bound_new.groupBy(*KEYS).agg(
        F.min("observed_at").alias("_from"),
        F.max(F.col("observed_at").isNull().cast("int")).cast("boolean").alias("_all"),
    ).checkpoint(eager=True)
    rows = match(earlier.select(*schemas.TELEMETRY_COLUMNS), starts, KEYS, "inner")
    after = F.col("_all") | F.coalesce(F.col("observed_at") >= F.col("_from"), F.lit(False))
    order_key = F.struct(*[F.col(c) for c in ORDER])
    before = rows.where(~after).groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in schemas.TELEMETRY_COLUMNS if c not in KEYS]),
                 order_key).alias("_r")
    ).select(*KEYS, "_r.*")
    # Both parts read all columns, so Spark shuffles the history once for them. They are
    # stored, as the ordered scan reads its input several times.
    known = rows.where(after).select(*schemas.TELEMETRY_COLUMNS, F.lit(True).alias("_emit")) \
        .unionByName(before.select(*schemas.TELEMETRY_COLUMNS, F.lit(False).alias("_emit"))) \
        .checkpoint(eager=True)
    window_rows = new.select(*schemas.TELEMETRY_COLUMNS, F.lit(True).alias("_emit")) \
        .unionByName(known)
    seq = X.with_previous_distance(X.bound_observations(window_rows, gates, ("_emit",)))
    fresh = X.events_from_history(seq.where(F.col("_emit")), lookup)
    return fresh.checkpoint(eager=True), starts


def clear_partition(spark: SparkSession, path: str, schema: StructType) -> None:
    """Leave a stored table's partition without rows; ``schema`` is that of the table."""
    within = [field for field in schema if f"/{field.name}=" not in path]
    spark.createDataFrame([], StructType(within)).write.mode("overwrite").parquet(path)


def propose_changes(spark: SparkSession, root: str, fresh: DataFrame, starts: DataFrame,
                    first_day: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """What changes if ``fresh`` takes the place of the stored events of the recomputed ranges.

    Returns the events that the touched gate-days should hold, and the gate-days that differ
    from the stored ones, with ``emptied`` for those left without events. If no range begins
    before ``first_day``, only events from that day on are read.
    """
    stored = ds.read_event_dataset(spark, root)
    if first_day is not None:
        stored = stored.where(F.col("event_date") >= F.lit(first_day))
    in_range = F.col("_all") | (F.col("timestamp") >= F.col("_from"))
    marked = match(stored, starts, KEYS, "left").withColumn(
        "_replaced", F.coalesce(in_range, F.lit(False)))
    old_replaced = marked.where(F.col("_replaced")).select(*schemas.EVENT_COLUMNS)
    touched = fresh.select("gate", "event_date").union(
        old_replaced.select("gate", "event_date")).distinct().checkpoint(eager=True)
    stored_touched = match(marked, touched, ds.PARTITION_COLUMNS, "left_semi")
    proposed = stored_touched.where(~F.col("_replaced")).select(*schemas.EVENT_COLUMNS) \
        .unionByName(fresh)
    before = _fingerprint(stored_touched.select(*schemas.EVENT_COLUMNS))
    after = _fingerprint(proposed)
    before = before.withColumnsRenamed({"n": "n0", "h1": "a0", "h2": "b0"})
    cmp = match(match(touched, before, ds.PARTITION_COLUMNS, "left"), after,
                ds.PARTITION_COLUMNS, "left")
    same = (F.coalesce("n0", F.lit(0)) == F.coalesce("n", F.lit(0))) \
        & F.col("a0").eqNullSafe(F.col("h1")) & F.col("b0").eqNullSafe(F.col("h2"))
    changed = cmp.where(~same).select(
        "gate", "event_date", F.col("n").isNull().alias("emptied")).checkpoint(eager=True)
    return proposed, changed


def apply_changes(spark: SparkSession, root: str, proposed: DataFrame,
                  changed: DataFrame) -> list:
    """Rewrite the changed gate-days; returns ``(gate, event_date, emptied)`` of each."""
    changes = [(r["gate"], r["event_date"], r["emptied"]) for r in changed.collect()]
    if any(not emptied for _, _, emptied in changes):
        rewrite = match(proposed, changed.where(~F.col("emptied")), ds.PARTITION_COLUMNS,
                        "left_semi").checkpoint(eager=True)
        (rewrite.select(*schemas.EVENT_COLUMNS).hint("rebalance", *ds.PARTITION_COLUMNS)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*ds.PARTITION_COLUMNS).parquet(root))
    for gate, day, emptied in changes:
        if emptied:
            clear_partition(spark, f"{root}/gate={escape_partition_value(gate)}"
                                   f"/event_date={day or NULL_PARTITION}", schemas.CROSSING_EVENTS)
    return changes


def apply_new_telemetry(spark: SparkSession, root: str, history_path: str, new_rows: DataFrame,
                        gates: DataFrame, lookup: DataFrame) -> dict:
    """Fold keyed ``new_rows`` into the history and the event dataset at ``root``.

    Rows whose ``(file_path, line_number)`` key was applied before are skipped, so
    applying the same landed lines again changes nothing. Returns counts of rewritten
    and removed gate-days.
    """
    history = spark.read.schema(HISTORY_SCHEMA).parquet(history_path)
    new = with_source_key(new_rows)
    keyed = history.where(F.col("source_file").isNotNull()).select("source_file", "source_line")
    new = new.join(keyed, ["source_file", "source_line"], "left_anti").checkpoint(eager=True)
    if new.isEmpty():
        return {"rewritten": 0, "removed": 0}
    fresh, starts = recompute_from(history, new, gates, lookup)
    changes = apply_changes(spark, root, *propose_changes(spark, root, fresh, starts))
    # The history grows only after the events are in place, so a failed update can
    # simply be run again.
    new.write.mode("append").parquet(history_path)
    return {"rewritten": sum(1 for c in changes if not c[2]),
            "removed": sum(1 for c in changes if c[2])}


def escape_partition_value(value: str) -> str:
    """Partition folder text of a value, escaped the way Spark names folders."""
    out = []
    for ch in value:
        if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20:
            out.append(f"%{ord(ch):02X}")
        else:
            out.append(ch)
    return "".join(out)
