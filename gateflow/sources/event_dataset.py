"""The stored crossing-event dataset: Parquet partitioned by gate and event date.

Layout: ``<root>/gate=<name>/event_date=<yyyy-mm-dd>/part-*.parquet``. A build writes
all gates in one job and replaces the whole dataset, so no partition from an earlier
build survives. Readers filter on ``event_date`` and Spark prunes to the matching
folders (``PartitionFilters`` in the plan).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import schemas

PARTITION_COLUMNS = ("gate", "event_date")
# Upper bound of rows per written file; large gate-days are split across files.
MAX_RECORDS_PER_FILE = 2_000_000
# The file listing's own columns, and the partition columns with their types: a gate named
# 007 stays text.
_FILES = ("path string, modificationTime timestamp, length long, content binary, "
          "gate string, event_date date")


def write_event_dataset(events: DataFrame, root: str) -> None:
    """Replace the dataset at ``root`` with ``events`` (all gates, one write).

    ``REBALANCE`` on the partition columns lets adaptive execution split a hot gate-day
    over several tasks and merge small ones, so files stay reasonably sized.
    """
    (
        events.select(*schemas.EVENT_COLUMNS)
        .hint("rebalance", *PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def read_event_dataset(spark: SparkSession, root: str,
                       query_date: dt.date | None = None) -> DataFrame:
    """Events read back from the partition folders, whole or for one day."""
    df = spark.read.schema(schemas.CROSSING_EVENTS).parquet(root)
    if query_date is not None:
        df = df.where(F.col("event_date") == F.lit(query_date))
    return df.select(*schemas.EVENT_COLUMNS)


def partition_footprint(spark: SparkSession, root: str,
                        query_date: dt.date | None = None) -> DataFrame:
    """Data files and bytes of each gate-day folder, as the file system reports them.

    Lists the dataset with the ``binaryFile`` source: one row per data file with its
    length, file contents are never read, and a date filter prunes to that day's
    folders. The per-file rows are aggregated on the cluster.
    """
    files = (spark.read.format("binaryFile").schema(_FILES)
             .option("pathGlobFilter", "*.parquet").load(root))
    if query_date is not None:
        files = files.where(F.col("event_date") == F.lit(query_date))
    return files.groupBy("gate", "event_date").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sum("length").cast("long").alias("partition_bytes"),
    )
