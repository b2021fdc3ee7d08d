"""Crossings and daily flux kept current from a stream of reports, late rows included.

Late reports can land between reports already seen and change earlier events, so a
stateless stream cannot produce crossings. Here every micro-batch is folded into stored
tables with ``foreachBatch``:

* the report history, partitioned by report date and batch id, so a replayed batch
  overwrites its own rows instead of adding them again;
* the per-vessel state: each vessel's last report at each gate before a certain date. A
  batch reads this table and the history since that date, not the reports before it;
* the crossing-event dataset, where only the recomputed range of each vessel that
  received reports is replaced (see :mod:`gateflow.sources.incremental`);
* optionally the daily flux table, partitioned by event date, where every date whose
  events changed is recomputed from the event dataset; dates left without events have
  no rows.

After the last batch the tables equal a batch run over all reports, however the stream
was split, stopped or restarted from its checkpoint.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from gateflow import schemas
from gateflow.functions.timecols import utc_date
from gateflow.operators import crossings as X
from gateflow.operators import flux as flux_ops
from gateflow.session import hadoop_fs
from gateflow.sources import event_dataset as ds
from gateflow.sources import incremental

#: Days of history before a batch's earliest report that later batches still read. Reports
#: later than that are folded in as well, but their batch reads the whole history.
LATE_DAYS = 7

HISTORY_SCHEMA = StructType(schemas.TELEMETRY.fields + [
    StructField("_day", DateType()), StructField("_batch", LongType())])
LAST_SCHEMA = StructType(schemas.TELEMETRY.fields + [
    StructField("_before", DateType()), StructField("_batch", LongType())])
FLUX_SCHEMA = StructType(
    [StructField("gate", schemas.TELEMETRY["gate"].dataType)]
    + [StructField(m, LongType()) for m in schemas.FLUX_MEASURES]
    + [StructField("event_date", DateType())]
)


def _ensure_empty_table(spark: SparkSession, path: str, schema: StructType,
                        partition_by: list[str]) -> None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        spark.createDataFrame([], schema).write.partitionBy(*partition_by).parquet(path)


class CrossingTables:
    """Paths of the tables one incremental crossing stream maintains."""

    def __init__(self, folder: str):
        self.history = f"{folder}/history"
        self.last_reports = f"{folder}/last-reports"
        self.events = f"{folder}/events"
        self.flux = f"{folder}/flux"
        self.changed_dates = f"{folder}/changed-dates"
        self.checkpoint = f"{folder}/checkpoint"

    def prepare(self, spark: SparkSession, with_flux: bool) -> None:
        _ensure_empty_table(spark, self.history, HISTORY_SCHEMA, ["_day", "_batch"])
        _ensure_empty_table(spark, self.last_reports, LAST_SCHEMA, ["_batch"])
        _ensure_empty_table(spark, self.events, schemas.CROSSING_EVENTS, list(ds.PARTITION_COLUMNS))
        if with_flux:
            _ensure_empty_table(spark, self.flux, FLUX_SCHEMA, ["event_date"])


def _refresh_flux(spark: SparkSession, tables: CrossingTables, dates: DataFrame) -> None:
    """Recompute the flux of every event date in ``dates`` from the stored events."""
    days = {r["event_date"] for r in dates.distinct().collect()}
    if not days:
        return
    chosen = F.col("event_date").isin([day for day in days if day])
    if None in days:
        chosen = F.col("event_date").isNull() | chosen
    events = ds.read_event_dataset(spark, tables.events).where(chosen)
    fresh = flux_ops.daily_flux(events).checkpoint(eager=True)
    present = {r["event_date"] for r in fresh.select("event_date").distinct().collect()}
    if present:
        (fresh.select(*[f.name for f in FLUX_SCHEMA.fields])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date").parquet(tables.flux))
    for day in days - present:
        incremental.clear_partition(
            spark, f"{tables.flux}/event_date={day or incremental.NULL_PARTITION}", FLUX_SCHEMA)


class VesselState:
    """What earlier batches left: the history, and each vessel's last report before a date.

    ``before`` is that date, or None while there are no such reports.
    """

    def __init__(self, spark: SparkSession, tables: CrossingTables, batch_id: int):
        other = F.col("_batch") != batch_id
        self.history = spark.read.schema(HISTORY_SCHEMA).parquet(tables.history).where(other)
        last = spark.read.schema(LAST_SCHEMA).parquet(tables.last_reports).where(other)
        newest = last.agg(F.max(F.struct("_batch", "_before")).alias("at")).first()["at"]
        self.before = newest["_before"] if newest else None
        self.last = last.where(F.col("_batch") == (newest["_batch"] if newest else None))

    def since_then(self) -> DataFrame:
        """Reports that no vessel's last report stands for."""
        return self.history if self.before is None else self.history.where(
            F.col("_day") >= F.lit(self.before))

    def reports_for(self, first_day: dt.date | None) -> DataFrame:
        """Earlier reports that decide the crossings from ``first_day`` on (None: all)."""
        cols = schemas.TELEMETRY_COLUMNS
        if self.before is None or first_day is None or first_day < self.before:
            return self.history.select(*cols)
        return self.last.select(*cols).unionByName(self.since_then().select(*cols))

    def last_before(self, rows: DataFrame, day: dt.date) -> DataFrame:
        """Each vessel's last report before ``day`` at each gate, those in ``rows`` included."""
        cols = schemas.TELEMETRY_COLUMNS
        known = self.last.select(*cols).unionByName(self.since_then().select(*cols))
        early = F.col("observed_at").isNull() | (utc_date("observed_at") < F.lit(day))
        return known.unionByName(rows).where(early).groupBy(*X.HISTORY_KEYS).agg(
            F.max_by(F.struct(*cols), F.struct(*X.HISTORY_ORDER)).alias("_last")
        ).select("_last.*", F.lit(day).alias("_before"))


def _write_batch(rows: DataFrame, batch_id: int, path: str, partition_by: list[str]) -> None:
    (rows.withColumn("_batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "_batch").parquet(path))


def fold_batch(batch: DataFrame, batch_id: int, tables: CrossingTables, gates: DataFrame,
               lookup: DataFrame, with_flux: bool, late_days: int = LATE_DAYS) -> None:
    """Fold one micro-batch of telemetry-shaped reports into the stored tables."""
    spark = batch.sparkSession
    # The history comes first and the batch is read back from there, so that its rows are
    # stored only once. State of earlier batches leaves out what this batch has stored.
    _write_batch(batch.select(*schemas.TELEMETRY_COLUMNS, utc_date("observed_at").alias("_day")),
                 batch_id, tables.history, ["_day"])
    rows = (spark.read.schema(HISTORY_SCHEMA).parquet(tables.history)
            .where(F.col("_batch") == batch_id).select(*schemas.TELEMETRY_COLUMNS))
    n, timed, earliest = rows.agg(F.count("*"), F.count("observed_at"),
                                  utc_date(F.min("observed_at"))).first()
    if not n:
        return
    # a report without a time comes before all others, so it may change any crossing
    first_day = earliest if timed == n else None
    state = VesselState(spark, tables, batch_id)
    fresh, starts = incremental.recompute_from(state.reports_for(first_day), rows, gates, lookup)
    proposed, changed = incremental.propose_changes(spark, tables.events, fresh, starts, first_day)
    dates = f"{tables.changed_dates}/{batch_id}"
    if with_flux:
        # Written before any event changes: when a failed batch is replayed, its events may
        # be in place already, and only this record tells which dates need new flux.
        changed.select("event_date").write.mode("append").parquet(dates)
    incremental.apply_changes(spark, tables.events, proposed, changed)
    if with_flux:
        _refresh_flux(spark, tables, spark.read.schema("event_date date").parquet(dates))

    settled = earliest - dt.timedelta(days=late_days) if earliest else state.before
    if state.before and settled < state.before:
        settled = state.before
    if settled and (settled != state.before or first_day is None or first_day < settled):
        _write_batch(state.last_before(rows, settled), batch_id, tables.last_reports, [])


def start_crossing_stream(reports: DataFrame, tables: CrossingTables, gates: DataFrame,
                          lookup: DataFrame, with_flux: bool = False,
                          available_now: bool = True) -> StreamingQuery:
    """Start folding a stream of telemetry-shaped reports into the crossing tables."""
    spark = reports.sparkSession
    tables.prepare(spark, with_flux)
    writer = (
        reports.writeStream
        .foreachBatch(lambda batch, batch_id: fold_batch(batch, batch_id, tables, gates,
                                                         lookup, with_flux))
        .option("checkpointLocation", tables.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def positions_as_reports(positions: DataFrame, gate_name: str) -> DataFrame:
    """Live positions shaped as telemetry of one gate (no class, capacity or label)."""
    return positions.select(
        "observed_at", "mmsi", "latitude", "longitude",
        F.lit(None).cast("double").alias("signed_gate_distance_nm"),
        F.lit(None).cast("string").alias("vessel_class"),
        F.lit(None).cast("long").alias("capacity_dwt"),
        F.lit(gate_name).alias("gate"),
    )


def read_flux(spark: SparkSession, tables: CrossingTables) -> DataFrame:
    return spark.read.schema(FLUX_SCHEMA).parquet(tables.flux).select(
        "gate", "event_date", *schemas.FLUX_MEASURES)
