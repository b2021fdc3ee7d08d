"""Batch jobs over a data folder: crossing detection, flux and the event dataset.

Each job takes ``(spark, data_dir)`` (plus optional parameters), reads the landed tables
under ``data_dir`` and returns a DataFrame. Jobs that store tables write them to a new
folder under the session's checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.operators import crossings as X
from gateflow.operators import energy as E
from gateflow.operators import flux as flux_ops
from gateflow.operators import gates as gate_ops
from gateflow.operators import reports
from gateflow.session import checkpoint_root, run_folder
from gateflow.sources import event_dataset as ds
from gateflow.sources import tables as T

DEFAULT_QUERY_DATE = flux_ops.DEFAULT_QUERY_DATE


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossing events of all registered gates over the whole telemetry history."""
    return X.gate_crossings(
        T.telemetry(spark, data_dir), T.gates(spark, data_dir),
        T.class_commodities(spark, data_dir), T.commodity_factors(spark, data_dir),
    )


def events_on_day(spark: SparkSession, data_dir: str, query_date: dt.date | str) -> DataFrame:
    """Crossing events of one day: the day's reports plus each history's last one before."""
    checkpoint_root(spark)
    return X.gate_crossings_on_day(
        T.telemetry(spark, data_dir), T.gates(spark, data_dir),
        T.class_commodities(spark, data_dir), T.commodity_factors(spark, data_dir),
        flux_ops.as_date(query_date),
    )


def stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crossing events derived once, stored as a working table and read back.

    For jobs that run a second ordered scan over the events: a scan reads its input
    twice (the rows and the per-bucket summaries), so without a stored table the whole
    event derivation would run twice. Storing also cuts the lineage, so a lost executor
    only recomputes from the stored events.
    """
    path = run_folder(spark, "crossing-events-working")
    events_of(spark, data_dir).write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.CROSSING_EVENTS).parquet(path).select(*schemas.EVENT_COLUMNS)


# --- gate registry and crossing chain -------------------------------------------

def gate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated gate definitions; fails on a gate with identical endpoints."""
    return gate_ops.gate_registry(T.gates(spark, data_dir))


def gate_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    return gate_ops.gate_binding(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def signed_gate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.signed_gate_distance(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def previous_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.previous_distance(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def sign_change_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.sign_change_filter(previous_distance(spark, data_dir))


def crossing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.crossing_events(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def laden_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.laden_tagging(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def commodity_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.commodity_lookup(T.telemetry(spark, data_dir), T.class_commodities(spark, data_dir),
                              T.commodity_factors(spark, data_dir))


def energy_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.energy_content(T.telemetry(spark, data_dir), T.class_commodities(spark, data_dir),
                            T.commodity_factors(spark, data_dir))


# --- the stored event dataset --------------------------------------------------

def build_event_dataset(spark: SparkSession, data_dir: str, root: str | None = None) -> str:
    """Derive all crossings and write them partitioned by gate and date; return the root."""
    root = root or run_folder(spark, "crossing-events")
    ds.write_event_dataset(events_of(spark, data_dir), root)
    return root


def gate_crossings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event dataset and return its events read back from the folders."""
    return ds.read_event_dataset(spark, build_event_dataset(spark, data_dir))


def crossings_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events in one partitioned write; rebuilding replaces the dataset."""
    root = run_folder(spark, "crossing-events")
    build_event_dataset(spark, data_dir, root)
    return ds.read_event_dataset(spark, root)


def crossings_day_scan(spark: SparkSession, data_dir: str,
                       query_date: dt.date | str | None = DEFAULT_QUERY_DATE) -> DataFrame:
    """Events of one day read from the dataset (only that day's folders), or all."""
    root = build_event_dataset(spark, data_dir)
    return ds.read_event_dataset(spark, root, flux_ops.as_date(query_date))


def partition_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes of every gate-day folder after a build."""
    root = build_event_dataset(spark, data_dir)
    return ds.partition_footprint(spark, root)


# --- flux ----------------------------------------------------------------------

def daily_flux(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gate and day: crossings, capacity and laden energy over the whole history."""
    return flux_ops.daily_flux(events_of(spark, data_dir))


def daily_flux_ordered(spark: SparkSession, data_dir: str,
                       query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return flux_ops.daily_flux_for_day(events_on_day(spark, data_dir, query_date), query_date)


def laden_energy_by_gate(spark: SparkSession, data_dir: str,
                         query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    return flux_ops.laden_energy_by_gate(events_on_day(spark, data_dir, query_date), query_date)


def flux_by_vessel_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return flux_ops.flux_by_vessel_class(events_of(spark, data_dir))


def flux_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return flux_ops.flux_rollup(events_of(spark, data_dir))


def flux_moving_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return flux_ops.flux_moving_baseline(events_of(spark, data_dir))


def approx_capacity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return flux_ops.capacity_quantiles(events_of(spark, data_dir))


# --- reports -------------------------------------------------------------------

def _day_report_inputs(spark: SparkSession, root: str, day: dt.date) -> DataFrame:
    return reports.day_flux_with_bytes(
        ds.read_event_dataset(spark, root, day), ds.partition_footprint(spark, root, day)
    )


def daily_report_json(spark: SparkSession, data_dir: str,
                      query_date: dt.date | str = DEFAULT_QUERY_DATE) -> DataFrame:
    """One row: the day as text and the compact JSON report; fails on an empty day."""
    day = flux_ops.as_date(query_date)
    root = build_event_dataset(spark, data_dir)
    return reports.daily_report(spark, _day_report_inputs(spark, root, day), day)


def derive_and_report_day(spark: SparkSession, data_dir: str,
                          query_date: dt.date | str = DEFAULT_QUERY_DATE,
                          print_report: bool = True) -> DataFrame:
    """Rebuild the dataset, report one day per gate with stored bytes, print the JSON."""
    day = flux_ops.as_date(query_date)
    root = build_event_dataset(spark, data_dir)
    day_flux = _day_report_inputs(spark, root, day).checkpoint(eager=True)
    report = reports.daily_report(spark, day_flux, day)
    if print_report:
        print(report.first()["report"])
    return day_flux.select(
        "gate", "event_date", *schemas.FLUX_MEASURES,
        F.col("partition_bytes").cast("long").alias("partition_bytes"),
    ).orderBy("gate")
