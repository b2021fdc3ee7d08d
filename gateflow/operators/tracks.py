"""Track quality and track-derived views over bound telemetry.

All per-vessel ordered logic goes through :func:`gateflow.operators.sequences.scan_sequences`,
so a shared default id never pins one task. Orders follow the crossing detector's:
within ``(gate, mmsi)`` by time, latitude, longitude, class and capacity, nulls first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow import schemas
from gateflow.functions import geometry as G
from gateflow.functions.timecols import seconds_between, utc_date, utc_hour_start
from gateflow.operators import crossings as X
from gateflow.operators import energy as E
from gateflow.operators.sequences import scan_sequences

KEYS = X.HISTORY_KEYS
ORDER = X.HISTORY_ORDER
TELEMETRY_COLUMNS = schemas.TELEMETRY_COLUMNS


def _with_previous_position(bound: DataFrame) -> DataFrame:
    return scan_sequences(
        bound, KEYS, ORDER,
        previous={
            "prev_observed_at": F.col("observed_at"),
            "prev_latitude": F.col("latitude"),
            "prev_longitude": F.col("longitude"),
            "prev_distance_nm": F.col("distance_nm"),
        },
        has_previous="has_previous",
    )


def side_of(d: Column | str) -> Column:
    d = F.col(d) if isinstance(d, str) else d
    return (F.when(d > 0, F.lit("outbound")).when(d < 0, F.lit("inbound"))
            .when(d == 0, F.lit("on_line")))


def enriched_observations(bound: DataFrame) -> DataFrame:
    """Each bound report with distance, side, previous distance and seconds since previous."""
    seq = _with_previous_position(bound)
    return seq.select(
        *TELEMETRY_COLUMNS,
        F.col("distance_nm"),
        side_of("distance_nm").alias("side"),
        F.col("prev_distance_nm").alias("previous_distance_nm"),
        F.when(F.col("has_previous"), seconds_between("prev_observed_at", "observed_at"))
        .cast("long").alias("seconds_since_previous"),
    )


def _pairs(bound: DataFrame) -> DataFrame:
    """Consecutive report pairs with usable coordinates in both, with step and speed."""
    seq = _with_previous_position(bound)
    ok = (F.col("has_previous")
          & G.usable_coordinate("latitude") & G.usable_coordinate("longitude")
          & G.usable_coordinate("prev_latitude") & G.usable_coordinate("prev_longitude"))
    east, north = G.planar_step_nm("prev_latitude", "prev_longitude", "latitude", "longitude")
    seconds = seconds_between("prev_observed_at", "observed_at")
    return seq.where(ok).select(
        "gate", "mmsi", "observed_at", "latitude", "longitude",
        F.col("prev_observed_at").alias("previous_at"),
        F.hypot(east, north).alias("distance_nm"),
        east.alias("_east_nm"), north.alias("_north_nm"),
        seconds.cast("long").alias("seconds"),
    ).withColumn(
        "speed_knots",
        F.when(F.col("seconds") != 0, F.col("distance_nm") * 3600.0 / F.col("seconds")),
    )


def implausible_speed_fixes(bound: DataFrame, max_knots: float = 50.0) -> DataFrame:
    """Consecutive reports implying more than ``max_knots``, or a jump within one second."""
    pairs = _pairs(bound)
    bad = (F.col("speed_knots") > max_knots) | ((F.col("seconds") == 0) & (F.col("distance_nm") > 0))
    return pairs.where(bad).select(
        "gate", "mmsi", "previous_at", "observed_at", "distance_nm", "speed_knots"
    )


def flow_field_cells(bound: DataFrame, cell_deg: float = 0.5, max_knots: float = 50.0) -> DataFrame:
    """Mean vessel velocity per grid cell and day, from plausible consecutive pairs."""
    pairs = _pairs(bound).where((F.col("seconds") > 0) & (F.col("speed_knots") <= max_knots))
    cell = F.lit(float(cell_deg))
    return pairs.select(
        (F.floor(F.col("latitude") / cell) * cell).alias("cell_lat"),
        (F.floor(F.col("longitude") / cell) * cell).alias("cell_lon"),
        utc_date("observed_at").alias("observed_date"),
        (F.col("_east_nm") * 3600.0 / F.col("seconds")).alias("_e"),
        (F.col("_north_nm") * 3600.0 / F.col("seconds")).alias("_n"),
    ).groupBy("cell_lat", "cell_lon", "observed_date").agg(
        F.count(F.lit(1)).alias("segments"),
        F.avg("_e").alias("mean_east_knots"),
        F.avg("_n").alias("mean_north_knots"),
    )


def observation_gaps(bound: DataFrame, min_gap_seconds: int = 1800) -> DataFrame:
    """Silences longer than ``min_gap_seconds`` between consecutive reports of a vessel."""
    seq = scan_sequences(bound, KEYS, ORDER, previous={"gap_start": F.col("observed_at")})
    gap = seconds_between("gap_start", "observed_at")
    return seq.where(F.col("gap_start").isNotNull() & (gap > min_gap_seconds)).select(
        "gate", "mmsi", "gap_start", F.col("observed_at").alias("gap_end"),
        gap.cast("long").alias("gap_seconds"),
    )


def daily_coverage_quality(bound: DataFrame, long_gap_seconds: int = 1800) -> DataFrame:
    """Per gate and UTC day: reports, vessels, unusable and repeated rows, long gaps."""
    dated = bound.select(*TELEMETRY_COLUMNS).withColumn("observed_date", utc_date("observed_at"))
    distinct_rows = dated.groupBy(*TELEMETRY_COLUMNS, "observed_date").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    unusable = ~(G.usable_coordinate("latitude") & G.usable_coordinate("longitude"))
    per_day = distinct_rows.groupBy("gate", "observed_date").agg(
        F.sum("_copies").alias("observations"),
        F.count_distinct("mmsi").alias("vessels"),
        F.sum(F.when(unusable, F.col("_copies")).otherwise(F.lit(0))).alias("unusable_rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    gaps = observation_gaps(bound, long_gap_seconds).groupBy(
        "gate", utc_date("gap_end").alias("observed_date")
    ).agg(F.count(F.lit(1)).alias("long_gaps"))
    return per_day.join(gaps, ["gate", "observed_date"], "left").select(
        "gate", "observed_date",
        F.col("observations").cast("long"), F.col("vessels").cast("long"),
        F.col("unusable_rows").cast("long"), F.col("repeated_rows").cast("long"),
        F.coalesce("long_gaps", F.lit(0)).cast("long").alias("long_gaps"),
    )


def lingering_vessels(bound: DataFrame, band_nm: float = 0.5, min_seconds: int = 1800) -> DataFrame:
    """Runs of consecutive reports within ``band_nm`` of the line lasting ``min_seconds``."""
    d = F.col("distance_nm")
    in_band = d.isNotNull() & (F.abs(d) <= band_nm)
    seq = scan_sequences(
        bound.withColumn("_in_band", in_band), KEYS, ORDER,
        previous={"_prev_d": F.col("distance_nm"), "_prev_in": in_band},
        running_sum={"_breaks": F.when(in_band, F.lit(0)).otherwise(F.lit(1))},
    )
    rows = seq.where(F.col("_in_band"))
    change = X.is_sign_change("distance_nm", "_prev_d") & F.coalesce(F.col("_prev_in"), F.lit(False))
    episodes = rows.groupBy("gate", "mmsi", "_breaks").agg(
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("ended_at"),
        F.count(F.lit(1)).alias("observations"),
        F.count_if(change).alias("sign_changes"),
    )
    return episodes.where(seconds_between("started_at", "ended_at") >= min_seconds).select(
        "gate", "mmsi", "started_at", "ended_at", "observations", "sign_changes"
    )


def crossings_with_buffer(bound: DataFrame, lookup: DataFrame, buffer_nm: float = 0.1) -> DataFrame:
    """Crossings between sides outside a tolerance band; rows inside the band are skipped."""
    d = F.col("distance_nm")
    side = F.when(d > buffer_nm, F.lit(1)).when(d < -buffer_nm, F.lit(-1))
    seq = scan_sequences(bound, KEYS, ORDER, last_before={"_prev_side": side})
    events = seq.where(side.isNotNull() & F.col("_prev_side").isNotNull()
                       & (side != F.col("_prev_side"))).select(
        "gate",
        F.col("observed_at").alias("timestamp"),
        utc_date("observed_at").alias("event_date"),
        "mmsi",
        F.when(side > 0, F.lit("outbound")).otherwise(F.lit("inbound")).alias("direction"),
        "vessel_class", "capacity_dwt", "laden_direction",
    )
    return E.with_energy(X.tag_laden(events), lookup).select(*schemas.EVENT_COLUMNS)


def interpolated_crossings(bound: DataFrame) -> DataFrame:
    """Crossing time and place interpolated between the two reports around each event."""
    seq = _with_previous_position(bound)
    ev = seq.where(X.is_sign_change("distance_nm", "prev_distance_nm"))
    dp, de = F.abs(F.col("prev_distance_nm")), F.abs(F.col("distance_nm"))
    f = dp / (dp + de)
    t0 = F.unix_seconds("prev_observed_at")
    t1 = F.unix_seconds("observed_at")
    at = F.timestamp_seconds(F.round(t0 + f * (t1 - t0)).cast("long"))
    return ev.select(
        "gate", "mmsi",
        F.col("prev_observed_at").alias("previous_at"),
        F.col("observed_at").alias("timestamp"),
        at.alias("crossing_at"),
        (F.col("prev_latitude") + f * (F.col("latitude") - F.col("prev_latitude"))).alias("crossing_lat"),
        (F.col("prev_longitude") + f * (F.col("longitude") - F.col("prev_longitude"))).alias("crossing_lon"),
        utc_date(at).alias("crossing_date"),
        X.direction_of("distance_nm").alias("direction"),
    )


def geodesic_gate_distance(bound: DataFrame) -> DataFrame:
    """Planar and great-circle signed distance of each bound report, side by side."""
    return bound.select(
        "gate", "mmsi", "observed_at", "latitude", "longitude",
        F.col("distance_nm").alias("planar_nm"),
        G.cross_track_nm("latitude", "longitude", "start_lat", "start_lon",
                         "end_lat", "end_lon").alias("geodesic_nm"),
    )


def side_label_audit(bound: DataFrame) -> DataFrame:
    """Per gate: bound rows, rows with both sides known, and rows whose signs disagree."""
    d, label = F.col("distance_nm"), F.col("signed_gate_distance_nm")
    checked = d.isNotNull() & label.isNotNull()
    return bound.groupBy("gate").agg(
        F.count(F.lit(1)).alias("bound_rows"),
        F.count_if(checked).alias("checked_rows"),
        F.count_if(checked & ((d < 0) != (label < 0))).alias("mismatched_rows"),
    )


def telemetry_dedup(telemetry: DataFrame) -> DataFrame:
    """Distinct telemetry rows over all columns (null = null, NaN = NaN) with copy counts."""
    return telemetry.groupBy(*TELEMETRY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def shared_mmsi_screen(bound: DataFrame) -> DataFrame:
    """Ids reporting at two or more gates within one UTC hour: not a single vessel."""
    hourly = bound.select("mmsi", "gate", utc_hour_start("observed_at").alias("_hour"))
    per_gate = hourly.groupBy("mmsi", "gate").agg(F.count(F.lit(1)).alias("_rows"))
    totals = per_gate.groupBy("mmsi").agg(
        F.sum("_rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("gates_seen")
    )
    in_hour = (
        hourly.select("mmsi", "_hour", "gate").distinct()
        .groupBy("mmsi", "_hour").agg(F.count(F.lit(1)).alias("_g"))
        .groupBy("mmsi").agg(F.max("_g").alias("max_gates_in_hour"))
    )
    return totals.join(in_hour, "mmsi").select(
        "mmsi", "rows", "gates_seen", "max_gates_in_hour",
        (F.col("max_gates_in_hour") >= 2).alias("flagged"),
    )


def compaction_layout(telemetry: DataFrame) -> DataFrame:
    """Telemetry with its UTC observation date, clustered for a partitioned rewrite.

    ``gate_folder`` names the gate's partition. The gate itself stays a data column, because
    a folder name can't tell an empty gate name from a missing one.
    """
    return telemetry.select(*TELEMETRY_COLUMNS).withColumns({
        "gate_folder": F.concat(F.lit("gate "), "gate"), "observed_date": utc_date("observed_at"),
    }).hint("rebalance", "gate_folder", "observed_date")
