"""Commodity and energy estimates from vessel class and capacity.

Energy is an upper estimate: deadweight capacity times the net calorific value of the
class's usual commodity. It describes what a vessel could carry, not measured cargo.
Lookups are small dimensions, joined by exact class name (case and spaces count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.operators.gates import small_dimension

UNKNOWN_COMMODITY = "unknown"


def energy_lookup(class_commodities: DataFrame, commodity_factors: DataFrame) -> DataFrame:
    """``vessel_class → (commodity, ncv_gj_per_t)``; a commodity without factor gets 0.0.

    Both inputs are keyed dimensions, so the result has one row per class. It carries a
    broadcast hint only after a bounded count shows it is small.
    """
    lookup = (
        class_commodities.select("vessel_class", "commodity")
        .join(commodity_factors.select("commodity", "ncv_gj_per_t"), "commodity", "left")
        .select(
            F.col("vessel_class").alias("_lk_class"),
            F.col("commodity").alias("_lk_commodity"),
            F.coalesce(F.col("ncv_gj_per_t"), F.lit(0.0)).alias("_lk_ncv"),
        )
    )
    return small_dimension(lookup)


def with_energy(df: DataFrame, lookup: DataFrame, class_col: str = "vessel_class",
                capacity_col: str = "capacity_dwt") -> DataFrame:
    """Add ``commodity``, ``ncv_gj_per_t`` and ``energy_gj``.

    An unmapped class gives ``unknown`` and 0.0; a null class gives null commodity,
    factor and energy; a null capacity gives null energy.
    """
    joined = df.join(lookup, F.col(class_col) == F.col("_lk_class"), "left")
    known = F.col(class_col).isNotNull()
    return (
        joined.withColumn(
            "commodity",
            F.when(known, F.coalesce(F.col("_lk_commodity"), F.lit(UNKNOWN_COMMODITY))),
        )
        .withColumn("ncv_gj_per_t", F.when(known, F.coalesce(F.col("_lk_ncv"), F.lit(0.0))))
        .withColumn("energy_gj", F.col(capacity_col) * F.col("ncv_gj_per_t"))
        .drop("_lk_class", "_lk_commodity", "_lk_ncv")
    )


def commodity_lookup(telemetry: DataFrame, class_commodities: DataFrame,
                     commodity_factors: DataFrame) -> DataFrame:
    """Commodity of every distinct vessel class in telemetry (null class once)."""
    classes = telemetry.select("vessel_class").distinct()
    return with_energy(
        classes.withColumn("capacity_dwt", F.lit(None).cast("long")),
        energy_lookup(class_commodities, commodity_factors),
    ).select("vessel_class", "commodity")


def energy_content(telemetry: DataFrame, class_commodities: DataFrame,
                   commodity_factors: DataFrame) -> DataFrame:
    """Energy estimate for every distinct (class, capacity) pair in telemetry."""
    pairs = telemetry.select("vessel_class", "capacity_dwt").distinct()
    return with_energy(pairs, energy_lookup(class_commodities, commodity_factors)).select(
        "vessel_class", "capacity_dwt", "commodity", "ncv_gj_per_t", "energy_gj"
    )
