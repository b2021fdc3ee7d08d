"""Readers for the landed input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a data folder. Reads
declare the schema (never infer it), so Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gateflow import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def gates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gates")


def class_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_commodities")


def commodity_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commodity_factors")


def telemetry_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_csv_lines")


def position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_messages")


def vessel_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vessel_reports")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events")
