"""Map and table views of one day's flux, ready for any front end to draw.

These are small tables (one row per registered gate at most) derived from the
distributed flux aggregate; the gate table's size is checked when it is loaded, which
bounds every view here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.functions import geometry as G

# Angular length of a flow arc, degrees of great circle.
ARC_DEGREES = 9.0
# Default lower bound of the intensity scale's maximum, petajoules.
DEFAULT_FLOOR_PJ = 1.0


def gate_flux_overlay(metadata: DataFrame, laden_energy: DataFrame) -> DataFrame:
    """Every registered gate's metadata with the day's laden energy, zero where none."""
    joined = metadata.join(
        laden_energy.withColumnRenamed("gate", "name"), "name", "left"
    )
    energy = F.coalesce(F.col("energy_gj"), F.lit(0).cast("long"))
    return joined.select(
        "name", "lat", "lon", "laden_direction", "outbound_bearing_deg",
        energy.alias("energy_gj"),
        F.coalesce(F.col("laden_crossings"), F.lit(0).cast("long")).alias("laden_crossings"),
        (energy / F.lit(1e6)).alias("pj"),
    )


def active_gates(overlay: DataFrame) -> DataFrame:
    """Gates with positive laden energy."""
    return overlay.where(F.col("energy_gj") > 0)


def network_total(active: DataFrame) -> DataFrame:
    """Number of active gates and their total energy in petajoules (0.0 when none)."""
    return active.agg(
        F.count(F.lit(1)).alias("active_gates"),
        F.coalesce(F.sum("energy_gj") / F.lit(1e6), F.lit(0.0)).alias("total_pj"),
    )


def with_intensity(active: DataFrame, floor_pj: float = DEFAULT_FLOOR_PJ) -> DataFrame:
    """Add ``intensity`` (pj over the larger of the floor and the day's maximum) and its root.

    The maximum is a one-row subquery, so ``active`` is read twice; store it first if it is
    costly to compute.
    """
    largest = active.select(F.max("pj")).scalar()
    scale = F.greatest(F.lit(float(floor_pj)), largest)
    intensity = F.try_divide(F.col("pj"), scale)
    return active.withColumn("intensity", intensity).withColumn(
        "sqrt_intensity", F.sqrt("intensity")
    )


def relative_intensity(active: DataFrame, floor_pj: float = DEFAULT_FLOOR_PJ) -> DataFrame:
    return with_intensity(active, floor_pj).select("name", "pj", "intensity", "sqrt_intensity")


def with_arc_end(df: DataFrame, arc_degrees: float = ARC_DEGREES) -> DataFrame:
    """Add the great-circle point ``arc_degrees`` along the outbound bearing from the midpoint."""
    lat2, lon2 = G.destination_point("lat", "lon", "outbound_bearing_deg", F.lit(arc_degrees))
    return df.withColumn("arc_end_lat", lat2).withColumn("arc_end_lon", lon2)


def flow_arc_endpoints(active: DataFrame, arc_degrees: float = ARC_DEGREES) -> DataFrame:
    return with_arc_end(active, arc_degrees).select("name", "lat", "lon", "arc_end_lat", "arc_end_lon")


def flux_labels(active: DataFrame) -> DataFrame:
    """Display text: readable name, petajoules to one decimal, grouped digits."""
    tenths = F.floor((F.col("energy_gj") + F.lit(50000)) / F.lit(100000)).cast("long")
    return active.select(
        "name",
        F.translate("name", "_", " ").alias("name_label"),
        F.format_string("%d.%d", F.floor(tenths / 10).cast("long"), F.pmod(tenths, F.lit(10))).alias("pj_label"),
        F.format_number(F.col("energy_gj"), 0).alias("energy_label"),
        F.concat(F.col("laden_crossings").cast("string"), F.lit(" laden")).alias("laden_label"),
    )


def dashboard_gate_view(active: DataFrame, floor_pj: float = DEFAULT_FLOOR_PJ,
                        arc_degrees: float = ARC_DEGREES) -> DataFrame:
    """One row per active gate with energy, position, bearing, intensity and arc end."""
    view = with_arc_end(with_intensity(active, floor_pj), arc_degrees)
    return view.select(
        "name", "lat", "lon", "outbound_bearing_deg", "energy_gj", "laden_crossings", "pj",
        "intensity", "sqrt_intensity", "arc_end_lat", "arc_end_lon",
    )
