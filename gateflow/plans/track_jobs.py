"""Telemetry quality, track-derived and gate-network jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from gateflow import schemas
from gateflow.operators import crossings as X
from gateflow.operators import diagnosis, global_crossings, stays
from gateflow.operators import energy as E
from gateflow.operators import network as N
from gateflow.operators import tracks as K
from gateflow.operators.flux import flux_moving_baseline
from gateflow.plans.crossing_jobs import stored_events
from gateflow.functions.timecols import utc_date
from gateflow.session import checkpoint_root, run_folder
from gateflow.sources import tables as T


def _bound(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.bound_observations(T.telemetry(spark, data_dir), T.gates(spark, data_dir))


def side_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.side_label_audit(_bound(spark, data_dir))


def telemetry_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.telemetry_dedup(T.telemetry(spark, data_dir))


def enriched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the enriched observation table partitioned by gate and day; read it back."""
    path = run_folder(spark, "enriched-observations")
    table = K.enriched_observations(_bound(spark, data_dir))
    (table.withColumn("observed_date", utc_date("observed_at"))
     .hint("rebalance", "gate", "observed_date")
     .write.mode("errorifexists").partitionBy("gate", "observed_date").parquet(path))
    cols = [*schemas.TELEMETRY_COLUMNS, "distance_nm", "side", "previous_distance_nm",
            "seconds_since_previous"]
    schema = StructType(table.schema.fields + [StructField("observed_date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*cols)


def shared_mmsi_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.shared_mmsi_screen(_bound(spark, data_dir))


def implausible_speed_fixes(spark: SparkSession, data_dir: str, max_knots: float = 50.0) -> DataFrame:
    return K.implausible_speed_fixes(_bound(spark, data_dir), max_knots)


def observation_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 1800) -> DataFrame:
    return K.observation_gaps(_bound(spark, data_dir), min_gap_seconds)


def daily_coverage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.daily_coverage_quality(_bound(spark, data_dir))


def crossings_with_buffer(spark: SparkSession, data_dir: str, buffer_nm: float = 0.1) -> DataFrame:
    lookup = E.energy_lookup(T.class_commodities(spark, data_dir), T.commodity_factors(spark, data_dir))
    return K.crossings_with_buffer(_bound(spark, data_dir), lookup, buffer_nm)


def interpolated_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.interpolated_crossings(_bound(spark, data_dir))


def geodesic_gate_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.geodesic_gate_distance(_bound(spark, data_dir))


def lingering_vessels(spark: SparkSession, data_dir: str, band_nm: float = 0.5,
                      min_seconds: int = 1800) -> DataFrame:
    return K.lingering_vessels(_bound(spark, data_dir), band_nm, min_seconds)


def flow_field_cells(spark: SparkSession, data_dir: str, cell_deg: float = 0.5,
                     max_knots: float = 50.0) -> DataFrame:
    return K.flow_field_cells(_bound(spark, data_dir), cell_deg, max_knots)


def telemetry_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite telemetry partitioned by gate and UTC observation date; read it back."""
    path = run_folder(spark, "telemetry-compacted")
    (K.compaction_layout(T.telemetry(spark, data_dir))
     .write.mode("errorifexists").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("gate_folder", "observed_date").parquet(path))
    schema = StructType([*schemas.TELEMETRY.fields, StructField("gate_folder", StringType()),
                         StructField("observed_date", DateType())])
    return spark.read.schema(schema).parquet(path).select(*schemas.TELEMETRY_COLUMNS)


def gate_transition_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = shared_mmsi_screen(spark, data_dir).where(F.col("flagged"))
    return N.gate_transitions(stored_events(spark, data_dir), flagged)


def gate_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every registered gate in the network of vessel movements."""
    checkpoint_root(spark)
    return N.gate_rank(T.gates(spark, data_dir), gate_transition_flows(spark, data_dir))


def global_gate_crossings(spark: SparkSession, data_dir: str, max_move_nm: float = 100.0) -> DataFrame:
    """Crossings of all gates, found from positions alone."""
    return global_crossings.global_gate_crossings(
        T.telemetry(spark, data_dir), T.gates(spark, data_dir), T.class_commodities(spark, data_dir),
        T.commodity_factors(spark, data_dir), max_move_nm)


def gate_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times between an inbound and the next outbound crossing of the same gate."""
    path = run_folder(spark, "ordered-crossings")
    stays.ordered_crossings(T.telemetry(spark, data_dir), T.gates(spark, data_dir)).write.parquet(path)
    return stays.gate_stays(spark.read.parquet(path))


def flux_change_diagnosis(spark: SparkSession, data_dir: str, low: float = 0.7,
                          high: float = 1.3) -> DataFrame:
    """Whether flow changed at each gate and day, or only coverage did."""
    return diagnosis.flux_change_diagnosis(
        flux_moving_baseline(stored_events(spark, data_dir)), daily_coverage_quality(spark, data_dir),
        low, high)
