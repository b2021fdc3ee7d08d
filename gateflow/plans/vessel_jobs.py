"""Static vessel data jobs: latest dimension, version history, draught-based laden tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.operators import diagnosis
from gateflow.operators import vessels as V
from gateflow.plans.crossing_jobs import stored_events
from gateflow.plans.track_jobs import crossings_with_buffer
from gateflow.session import run_folder
from gateflow.sources import tables as T


def vessel_metadata_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all static reports into a vessel dimension keyed by mmsi; read it back.

    The dimension is stored, then the same reports are merged into it a second time to
    show that a rerun changes nothing.
    """
    folder = run_folder(spark, "vessel-dimension")
    reports = T.vessel_reports(spark, data_dir)
    V.merge_latest(None, reports).write.mode("errorifexists").parquet(f"{folder}/v1")
    first = spark.read.parquet(f"{folder}/v1")
    V.merge_latest(first, reports).write.mode("errorifexists").parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2").select(*V.REPORT_COLUMNS)


def vessel_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every vessel's static data.

    The version starts are stored as a working table before the second ordered scan,
    which reads its input twice, so the first scan runs once.
    """
    path = run_folder(spark, "vessel-version-starts")
    V.version_starts(T.vessel_reports(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return V.version_intervals(spark.read.parquet(path))


def laden_from_draught(spark: SparkSession, data_dir: str, min_ratio: float = 0.8) -> DataFrame:
    return V.laden_from_draught(stored_events(spark, data_dir), T.vessel_reports(spark, data_dir),
                                min_ratio)


def capacity_from_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated capacity for telemetry rows without one, from ship type and size."""
    return V.estimate_missing_capacity(T.telemetry(spark, data_dir), T.vessel_reports(spark, data_dir))


def capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted per-group capacity model (for inspection and accuracy checks)."""
    training = V.capacity_training_set(T.telemetry(spark, data_dir), T.vessel_reports(spark, data_dir))
    return V.fit_capacity_model(training).withColumn("fitted_on", F.lit("reported capacities"))


def port_energy_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laden energy through each gate by declared destination."""
    return V.port_energy_flows(stored_events(spark, data_dir), T.vessel_reports(spark, data_dir))


def flux_confidence_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each gate's daily laden energy depends on the method."""
    events = V.with_draught(stored_events(spark, data_dir), T.vessel_reports(spark, data_dir))
    return diagnosis.flux_confidence_range(events, crossings_with_buffer(spark, data_dir))
