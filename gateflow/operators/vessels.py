"""Static vessel data: latest-report dimension, version history and as-of lookups.

Static reports arrive several times per vessel. Among reports at the same instant the
smallest by ``(name, ship_type, length_m, beam_m, draught_m, destination)``, nulls first,
wins, so every result is independent of arrival order.

As-of lookups ("the report valid at time t") union the facts with the reports into one
ordered history per vessel and carry the last report forward with the balanced
sequence scan, instead of a join that pairs every fact with every earlier report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.operators.flux import rounded_energy
from gateflow.operators.sequences import scan_sequences

ATTRIBUTES = ["name", "ship_type", "length_m", "beam_m", "draught_m", "destination"]
REPORT_COLUMNS = ["mmsi", "reported_at", *ATTRIBUTES]


def _attrs_struct() -> Column:
    return F.struct(*[F.col(c) for c in ATTRIBUTES])


def merge_latest(dimension: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Fold reports into a one-row-per-vessel dimension holding each latest report.

    The winner per vessel is the greatest ``reported_at``, ties broken by the smallest
    attributes (nulls first). The fold is associative and idempotent: applying the same
    reports again, in any order or batching, gives the same table, and an older report
    never replaces a newer one.
    """
    rows = reports.select(*REPORT_COLUMNS)
    if dimension is not None:
        rows = dimension.select(*REPORT_COLUMNS).unionByName(rows)
    key = F.struct((-F.unix_micros("reported_at")).alias("t"), _attrs_struct().alias("a"))
    winner = F.min_by(F.struct(*[F.col(c) for c in REPORT_COLUMNS[1:]]), key)
    return rows.groupBy("mmsi").agg(winner.alias("_w")).select("mmsi", "_w.*")


def version_starts(reports: DataFrame) -> DataFrame:
    """Reports that open a new version of a vessel's static data.

    Exact repeats are dropped; a report opens a version when it is the vessel's first or
    its attributes differ from the report before (null equals null).
    """
    rows = reports.select(*REPORT_COLUMNS).distinct()
    order = ["reported_at", *ATTRIBUTES]
    seq = scan_sequences(
        rows, ["mmsi"], order, time_col="reported_at",
        previous={"_prev_attrs": _attrs_struct()}, has_previous="_has_prev",
    )
    starts = seq.where(~F.col("_has_prev") | ~_attrs_struct().eqNullSafe(F.col("_prev_attrs")))
    return starts.select("mmsi", F.col("reported_at").alias("valid_from"), *ATTRIBUTES)


def version_intervals(starts: DataFrame) -> DataFrame:
    """Validity intervals from :func:`version_starts`: each version ends where the next begins."""
    nxt = scan_sequences(
        starts, ["mmsi"], ["valid_from", *ATTRIBUTES], time_col="valid_from",
        previous={"valid_to": F.col("valid_from")}, reverse=True,
    )
    return nxt.select(
        "mmsi", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        *ATTRIBUTES,
    )


def metadata_history(reports: DataFrame) -> DataFrame:
    """Versions of each vessel's static data with validity intervals.

    Exact repeats are dropped; consecutive reports with equal attributes (null equals
    null) form one version; a value that comes back after a change opens a new one.
    Jobs over large report tables store :func:`version_starts` before the second scan.
    """
    return version_intervals(version_starts(reports))


def winning_reports(reports: DataFrame) -> DataFrame:
    """One report per ``(mmsi, reported_at)``: the smallest attributes, nulls first."""
    return reports.groupBy("mmsi", "reported_at").agg(
        F.min_by(_attrs_struct(), _attrs_struct()).alias("_rep")
    )


def report_as_of(facts: DataFrame, reports: DataFrame, time_col: str,
                 fact_order: list[str]) -> DataFrame:
    """Attach to each fact the vessel's report with the greatest ``reported_at`` ≤ its time.

    Reports are first reduced to one winner per vessel and instant; then facts and
    reports are unioned into one history per ``mmsi`` in which, at equal times, the
    report sorts before the facts, so "the last report before this fact" is exactly the
    as-of match. Adds ``_report`` (a struct of the report's attributes, null when there
    is none). Fact rows never multiply or vanish.
    """
    fact_cols = facts.columns
    rep = winning_reports(reports)
    rep = rep.select(
        "mmsi", F.col("reported_at").alias("_t"), F.lit(0).alias("_kind"), "_rep",
        *[F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in fact_cols if c != "mmsi"],
    )
    fac = facts.select(
        "mmsi", F.col(time_col).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(rep.schema["_rep"].dataType).alias("_rep"),
        *[c for c in fact_cols if c != "mmsi"],
    )
    both = rep.unionByName(fac)
    seq = scan_sequences(both, ["mmsi"], ["_t", "_kind", *fact_order], time_col="_t",
                         last_before={"_report": F.col("_rep")})
    return seq.where(F.col("_kind") == 1).select(*fact_cols, "_report")


def max_draught(reports: DataFrame) -> DataFrame:
    return reports.groupBy("mmsi").agg(F.max("draught_m").alias("max_draught_m"))


#: Order of crossings at equal times, for lookups of the report valid then.
EVENT_TIES = ["gate", "direction", "vessel_class", "capacity_dwt"]


def with_draught(events: DataFrame, reports: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Crossings with ``draught_m``, its ratio to the vessel's deepest, and the flag from it."""
    matched = report_as_of(events, reports, "timestamp", EVENT_TIES)
    joined = matched.join(max_draught(reports), "mmsi", "left")
    draught = F.col("_report.draught_m")
    ratio = F.when(draught.isNotNull() & F.col("max_draught_m").isNotNull()
                   & (F.col("max_draught_m") != 0), draught / F.col("max_draught_m"))
    return joined.select(
        *events.columns, draught.alias("draught_m"), ratio.alias("draught_ratio"),
        (ratio >= min_ratio).alias("laden_by_draught"),
    )


def laden_from_draught(events: DataFrame, reports: DataFrame, min_ratio: float = 0.8) -> DataFrame:
    """Each crossing's laden flag from draught against the vessel's deepest report."""
    events = events.select("gate", "mmsi", "timestamp", "direction", "laden",
                           "vessel_class", "capacity_dwt")
    return with_draught(events, reports, min_ratio).drop("vessel_class", "capacity_dwt")


def port_energy_flows(events: DataFrame, reports: DataFrame) -> DataFrame:
    """Laden crossings, vessels and energy per gate and declared destination.

    The destination is that of the vessel's report valid at the crossing, without outer
    spaces and in upper case; null where none is known.
    """
    matched = report_as_of(events.where("laden"), reports, "timestamp", EVENT_TIES)
    port = F.nullif(F.upper(F.trim("_report.destination")), F.lit(""))
    return matched.groupBy("gate", port.alias("destination")).agg(
        F.count("*").alias("laden_crossings"), F.count_distinct("mmsi").alias("vessels"),
        rounded_energy(F.col("energy_gj")).alias("energy_gj"))


def positions_with_vessel(positions: DataFrame, reports: DataFrame) -> DataFrame:
    """Live positions with the static data valid at each position's time."""
    order = ["latitude", "longitude", "sog", "cog"]
    matched = report_as_of(positions, reports, "observed_at", order)
    return matched.select(
        *positions.columns,
        F.col("_report.name").alias("name"),
        F.col("_report.ship_type").alias("ship_type"),
        F.col("_report.length_m").alias("length_m"),
        F.col("_report.draught_m").alias("draught_m"),
    )


# --- capacity model -------------------------------------------------------------

def ship_type_group(col: Column | str = "ship_type") -> Column:
    """Broad ship-type group of a two-digit type code: tanker, cargo or other."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(c.between(80, 89), F.lit("tanker"))
            .when(c.between(70, 79), F.lit("cargo")).otherwise(F.lit("other")))


def vessel_dimensions(reports: DataFrame) -> DataFrame:
    """Per vessel: ship-type group and the size proxy log(length · beam · max draught)."""
    latest = merge_latest(None, reports)
    deepest = max_draught(reports)
    d = latest.join(deepest, "mmsi", "left")
    size = F.col("length_m") * F.col("beam_m") * F.col("max_draught_m")
    return d.select(
        "mmsi", ship_type_group().alias("type_group"),
        F.when(size > 0, F.log(size)).alias("log_size"),
    )


def vessel_capacity(telemetry: DataFrame) -> DataFrame:
    """Per vessel: its most frequently reported non-null capacity (ties: the smallest)."""
    counts = telemetry.where(F.col("capacity_dwt").isNotNull()).groupBy("mmsi", "capacity_dwt") \
        .agg(F.count(F.lit(1)).alias("_n"))
    best = F.max_by(F.col("capacity_dwt"), F.struct(F.col("_n"), -F.col("capacity_dwt")))
    return counts.groupBy("mmsi").agg(best.alias("capacity_dwt"))


def fit_capacity_model(training: DataFrame) -> DataFrame:
    """Least-squares fit of log(capacity) = a + b·log_size per ship-type group.

    The fit needs only five sums per group, so it is one distributed aggregate, exact,
    whatever the number of vessels.
    """
    y = F.log(F.col("capacity_dwt"))
    x = F.col("log_size")
    sums = training.groupBy("type_group").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.abs(denom) > 1e-12, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom) \
        .otherwise(F.lit(0.0))
    return sums.select(
        "type_group", F.col("n").alias("training_vessels"),
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )


def predict_capacity(dims: DataFrame, model: DataFrame) -> Column:
    return F.round(F.exp(F.col("intercept") + F.col("slope") * F.col("log_size"))).cast("long")


def capacity_training_set(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    dims = vessel_dimensions(reports).where(F.col("log_size").isNotNull())
    caps = vessel_capacity(telemetry).where(F.col("capacity_dwt") > 0)
    return dims.join(caps, "mmsi")


def estimate_missing_capacity(telemetry: DataFrame, reports: DataFrame) -> DataFrame:
    """Estimated capacity for telemetry rows that carry none, from ship type and size.

    The model is fitted on vessels whose capacity is reported; each row without a
    capacity gets the estimate of its vessel (null when the vessel has no usable
    dimensions or its group has no training data).
    """
    model = fit_capacity_model(capacity_training_set(telemetry, reports))
    dims = vessel_dimensions(reports)
    estimates = dims.join(F.broadcast(model), "type_group", "left").select(
        "mmsi", "type_group", predict_capacity(dims, model).alias("estimated_capacity_dwt")
    )
    missing = telemetry.where(F.col("capacity_dwt").isNull()).select(
        "gate", "mmsi", "observed_at", "vessel_class"
    )
    return missing.join(estimates, "mmsi", "left")

