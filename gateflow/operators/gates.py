"""Gate registry: validation, per-gate constants, binding facts to gates, map metadata.

The gate table is a small dimension. It is validated and size-checked with one tiny
aggregate before use; below the bound it is broadcast to every task, above it the jobs
fall back to an ordinary shuffle join on the gate name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.functions import geometry as G

# Largest dimension table (rows) that jobs broadcast; larger ones are shuffle-joined.
MAX_BROADCAST_ROWS = 100_000

GATE_COLUMNS = ["name", "start_lat", "start_lon", "end_lat", "end_lon", "laden_direction"]


class InvalidGateError(ValueError):
    """A registered gate cannot define a line (its endpoints coincide)."""


def _check_gates(gates: DataFrame) -> int:
    """Fail on gates with identical endpoints; return the number of gates."""
    row = gates.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(
            (F.col("start_lat") == F.col("end_lat")) & (F.col("start_lon") == F.col("end_lon"))
        ).alias("degenerate"),
        F.max(F.when(
            (F.col("start_lat") == F.col("end_lat")) & (F.col("start_lon") == F.col("end_lon")),
            F.col("name"),
        )).alias("example"),
    ).collect()[0]
    if row["degenerate"]:
        raise InvalidGateError(
            f"{row['degenerate']} gate(s) have identical endpoints, e.g. {row['example']!r}"
        )
    return int(row["n"])


def gate_registry(gates: DataFrame) -> DataFrame:
    """The validated gate table, values unchanged; raises on a zero-length gate."""
    _check_gates(gates)
    return gates.select(*GATE_COLUMNS)


def maybe_broadcast(df: DataFrame, rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a side whose row count is known to be within the bound."""
    return F.broadcast(df) if rows <= max_rows else df


def small_dimension(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if a bounded count proves it small, else leave it to a shuffle."""
    n = df.limit(max_rows + 1).count()
    return maybe_broadcast(df, n, max_rows)


def gate_geometry(gates: DataFrame) -> DataFrame:
    """Validated gates with the per-gate constants of the distance formula.

    Constants (``k``, ``gx``, ``gy``, ``length``) are computed once per gate here, not
    once per observation. The result carries a broadcast hint when the table is small.
    """
    n = _check_gates(gates)
    k = G.gate_scale("start_lat", "end_lat")
    geo = (
        gates.select(*GATE_COLUMNS)
        .withColumn("_k", k)
        .withColumn("_gx", G.gate_vector_x("start_lon", "end_lon", "_k"))
        .withColumn("_gy", G.gate_vector_y("start_lat", "end_lat"))
        .withColumn("_len", F.hypot("_gx", "_gy"))
    )
    return maybe_broadcast(geo, n)


def bind_to_gates(telemetry: DataFrame, geometry: DataFrame) -> DataFrame:
    """Pair each row with its own gate (exact name match); rows of other names drop.

    A row is never compared with any other gate: gates are infinite lines, so ships
    elsewhere would appear to cross them.
    """
    return telemetry.join(geometry.withColumnRenamed("name", "gate"), on="gate", how="inner")


def gate_binding(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Telemetry rows of registered gates with that gate's endpoints and laden direction."""
    bound = bind_to_gates(telemetry, gate_geometry(gates))
    return bound.select(
        "observed_at", "mmsi", "latitude", "longitude", "signed_gate_distance_nm",
        "vessel_class", "capacity_dwt", "gate",
        "start_lat", "start_lon", "end_lat", "end_lon", "laden_direction",
    )


def gate_midpoint_bearing(gates: DataFrame) -> DataFrame:
    """Map metadata: midpoint and outbound compass bearing (one decimal) of each gate."""
    _check_gates(gates)
    lat = (F.col("start_lat") + F.col("end_lat")) / 2
    lon = (F.col("start_lon") + F.col("end_lon")) / 2
    k = F.lit(G.NM_PER_DEGREE) * F.cos(F.radians(lat))
    gx = (F.col("end_lon") - F.col("start_lon")) * k
    gy = (F.col("end_lat") - F.col("start_lat")) * F.lit(G.NM_PER_DEGREE)
    return gates.select(
        "name",
        lat.alias("lat"),
        lon.alias("lon"),
        "laden_direction",
        G.outbound_bearing_deg(gx, gy).alias("outbound_bearing_deg"),
    )
