"""Structured Streaming ingest of live position messages.

``message_stream`` reads landed message files as a stream; ``start_position_ingest`` decodes,
times and box-filters every micro-batch (stateless, no shuffle) and appends it to a
Parquet table through Spark's file sink, whose commit log makes each batch land exactly
once across restarts from the same checkpoint.

Deduplication and the per-day summary are kept current with ``foreachBatch``: each
batch is reduced on its own and then merged into the stored table, so the final table
does not depend on how the stream was split into batches.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gateflow import schemas
from gateflow.functions.timecols import utc_date, utc_text
from gateflow.operators.decode import DEFAULT_BOX, Box, landed_positions, static_reports
from gateflow.session import hadoop_fs


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files with a declared schema.

    ``path`` is a folder that receives files, or one file (then its folder is watched
    for files of that name). A micro-batch takes all files that have arrived, or at most
    ``max_files_per_trigger`` in arrival order.
    """
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of ``(topic, payload, received_at)`` from Parquet message files."""
    return file_stream(spark, path, schemas.POSITION_MESSAGES, max_files_per_trigger)


def start_position_ingest(messages: DataFrame, landed_path: str, checkpoint: str,
                          box: Box = DEFAULT_BOX, available_now: bool = True,
                          keep_received_at: bool = False,
                          processing_time: str = "10 seconds") -> StreamingQuery:
    """Start appending landed positions to ``landed_path`` (restartable from ``checkpoint``)."""
    writer = (
        landed_positions(messages, box, keep_received_at).writeStream.format("parquet")
        .option("path", landed_path).option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def start_report_ingest(messages: DataFrame, landed_path: str, checkpoint: str) -> StreamingQuery:
    """Start appending static vessel reports to ``landed_path`` until the feed is consumed.

    Started again with the same ``checkpoint``, it goes on where it stopped; each message
    lands once.
    """
    return (static_reports(messages).writeStream.format("parquet").outputMode("append")
            .option("path", landed_path).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_landed_positions(spark: SparkSession, landed_path: str,
                          with_received_at: bool = False) -> DataFrame:
    schema = schemas.LIVE_POSITIONS_RECEIVED if with_received_at else schemas.LIVE_POSITIONS
    return spark.read.schema(schema).parquet(landed_path)


def run_bounded(query: StreamingQuery, seconds: float) -> None:
    """Let a query run for at most ``seconds`` (or until its input is consumed), then stop."""
    try:
        query.awaitTermination(seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def capture_summary(positions: DataFrame) -> DataFrame:
    """Landed positions (repeats counted) and exact distinct vessels; zeros when empty."""
    return positions.agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("mmsi").alias("distinct_vessels"),
    )


def export_positions_csv(positions: DataFrame, path: str) -> None:
    """Headered CSV: ``observed_at,mmsi,latitude,longitude,sog,cog``; UTC ``...Z`` times.

    Missing speed and course are written as empty fields.
    """
    positions.select(
        utc_text("observed_at").alias("observed_at"),
        F.col("mmsi").cast("string").alias("mmsi"),
        *[F.col(c).cast("string").alias(c) for c in ("latitude", "longitude", "sog", "cog")],
    ).write.mode("errorifexists").option("header", True).option("nullValue", "") \
        .option("emptyValue", "").csv(path)


def read_positions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported positions back by header name (all text first, then typed)."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(
        F.to_timestamp("observed_at", "yyyy-MM-dd'T'HH:mm:ssX").alias("observed_at"),
        F.col("mmsi").cast("long").alias("mmsi"),
        *[F.col(c).cast("double").alias(c) for c in ("latitude", "longitude", "sog", "cog")],
    )


def summary_json(summary_row) -> str:
    return json.dumps({"observations": int(summary_row["observations"]),
                       "distinct_vessels": int(summary_row["distinct_vessels"])},
                      separators=(",", ":"))


# --- deduplication ---------------------------------------------------------------

DEDUP_ORDER = ["received_at", "latitude", "longitude", "sog", "cog"]


def _winners(positions: DataFrame) -> DataFrame:
    """One copy per ``(mmsi, observed_at)``: earliest receipt, then smallest values."""
    key = F.struct(*[F.col(c) for c in DEDUP_ORDER])
    value = F.struct(*[F.col(c) for c in ["latitude", "longitude", "sog", "cog", "received_at"]])
    return positions.groupBy("mmsi", "observed_at").agg(F.min_by(value, key).alias("_w")).select(
        "observed_at", "mmsi", "_w.latitude", "_w.longitude", "_w.sog", "_w.cog", "_w.received_at",
        utc_date("observed_at").alias("observed_date"),
    )


def merge_dedup_batch(batch: DataFrame, table_path: str) -> None:
    """Merge one batch of positions into the deduplicated table.

    Only the observation dates present in the batch are rewritten (dynamic partition
    overwrite); their old rows are re-reduced with the batch, so replaying a batch
    changes nothing.
    """
    spark = batch.sparkSession
    new = _winners(batch)
    fs, jpath = hadoop_fs(spark, table_path)
    if fs.exists(jpath):
        dates = new.select("observed_date").distinct()
        old = spark.read.schema(DEDUP_SCHEMA).parquet(table_path).join(
            dates, "observed_date", "left_semi")
        merged = _winners(old.drop("observed_date").unionByName(new.drop("observed_date")))
        merged = merged.checkpoint(eager=True)
    else:
        merged = new
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("observed_date").parquet(table_path))


DEDUP_SCHEMA = schemas.DEDUP_POSITIONS


def read_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(DEDUP_SCHEMA).parquet(table_path).drop("observed_date")


# --- per-day summary ---------------------------------------------------------------

def daily_capture_summary(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Positions and approximate distinct vessels per UTC day (streaming aggregate)."""
    return positions.groupBy(utc_date("observed_at").alias("observed_date")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("mmsi", rsd).alias("approx_distinct_vessels"),
    )
