"""Column expressions for gate geometry.

Every function here returns a Spark ``Column`` built from built-in functions, so the
work stays inside whole-stage code generation; nothing evaluates row by row in Python.

A gate is a directed line from its start point to its end point. Distances use a flat
projection centred on the gate: one degree of latitude is 60 nautical miles and one
degree of longitude is 60·cos(mean latitude of the gate) miles. The line is treated as
infinite, so rows must be bound to their own gate before these expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nautical miles per degree of latitude in the planar projection.
NM_PER_DEGREE = 60.0
# Mean earth radius in nautical miles, for great-circle work.
EARTH_RADIUS_NM = 3440.065


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def gate_scale(start_lat: Column | str, end_lat: Column | str) -> Column:
    """Miles per degree of longitude at the gate's mean latitude (``k``)."""
    return F.lit(NM_PER_DEGREE) * F.cos(F.radians((_c(start_lat) + _c(end_lat)) / 2))


def gate_vector_x(start_lon, end_lon, k) -> Column:
    """East component of start → end in miles (``gx``)."""
    return (_c(end_lon) - _c(start_lon)) * _c(k)


def gate_vector_y(start_lat, end_lat) -> Column:
    """North component of start → end in miles (``gy``)."""
    return (_c(end_lat) - _c(start_lat)) * F.lit(NM_PER_DEGREE)


def usable_coordinate(x: Column | str) -> Column:
    """True when a coordinate is neither null nor NaN."""
    return _c(x).isNotNull() & ~F.isnan(_c(x))


def signed_distance_nm(
    latitude, longitude, start_lat, start_lon, k, gx, gy, length
) -> Column:
    """Signed distance of a point to the gate line; positive is left of start → end.

    ``k``, ``gx``, ``gy`` and ``length`` (= hypot(gx, gy)) are per-gate constants that
    callers compute once on the gate table, before it is joined to the facts. Null or
    NaN coordinates give null, so that a NaN can never look like a side.
    """
    lat, lon = _c(latitude), _c(longitude)
    d = (
        _c(gx) * (lat - _c(start_lat)) * F.lit(NM_PER_DEGREE)
        - _c(gy) * (lon - _c(start_lon)) * _c(k)
    ) / _c(length)
    ok = usable_coordinate(lat) & usable_coordinate(lon)
    return F.when(ok & ~F.isnan(d), d)


def round_half_away(x: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on the decimal value)."""
    return F.round(_c(x), scale)


def outbound_bearing_deg(gx, gy) -> Column:
    """Compass bearing of the outbound (left) side, in [0, 360), one decimal."""
    raw = F.pmod(F.degrees(F.atan2(-_c(gy), _c(gx))), F.lit(360.0))
    return round_half_away(raw, 1)


def destination_point(lat_deg, lon_deg, bearing_deg, distance_deg) -> tuple[Column, Column]:
    """Great-circle destination from a point along a bearing by an angular distance.

    Returns ``(latitude, longitude)`` in degrees; longitude is wrapped to [-180, 180).
    The ``asin`` argument is clamped to [-1, 1] because rounding can push it past.
    """
    phi1 = F.radians(_c(lat_deg))
    lam1 = F.radians(_c(lon_deg))
    theta = F.radians(_c(bearing_deg))
    delta = F.radians(_c(distance_deg))
    s = F.sin(phi1) * F.cos(delta) + F.cos(phi1) * F.sin(delta) * F.cos(theta)
    s = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), s))
    phi2 = F.asin(s)
    lam2 = lam1 + F.atan2(
        F.sin(theta) * F.sin(delta) * F.cos(phi1),
        F.cos(delta) - F.sin(phi1) * F.sin(phi2),
    )
    lat2 = F.degrees(phi2)
    lon2 = F.pmod(F.degrees(lam2) + F.lit(540.0), F.lit(360.0)) - F.lit(180.0)
    return lat2, lon2


def initial_bearing_rad(lat1, lon1, lat2, lon2) -> Column:
    """Initial great-circle bearing from point 1 to point 2, radians clockwise from north."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dl = F.radians(_c(lon2) - _c(lon1))
    return F.atan2(
        F.sin(dl) * F.cos(p2), F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)
    )


def angular_distance_rad(lat1, lon1, lat2, lon2) -> Column:
    """Central angle between two points (haversine form), radians."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2) - _c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0) * F.asin(F.sqrt(a))


def cross_track_nm(latitude, longitude, start_lat, start_lon, end_lat, end_lon) -> Column:
    """Signed cross-track distance to the great circle through start and end.

    Positive on the left of start → end, like the planar distance. Null for null or NaN
    coordinates.
    """
    delta = angular_distance_rad(start_lat, start_lon, latitude, longitude)
    theta_p = initial_bearing_rad(start_lat, start_lon, latitude, longitude)
    theta_g = initial_bearing_rad(start_lat, start_lon, end_lat, end_lon)
    arg = F.sin(delta) * F.sin(theta_p - theta_g)
    arg = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), arg))
    value = -F.lit(EARTH_RADIUS_NM) * F.asin(arg)
    ok = usable_coordinate(latitude) & usable_coordinate(longitude)
    return F.when(ok, value)


def planar_step_nm(lat1, lon1, lat2, lon2) -> tuple[Column, Column]:
    """East and north components in miles of the step from point 1 to point 2."""
    mid = F.radians((_c(lat1) + _c(lat2)) / 2)
    east = (_c(lon2) - _c(lon1)) * F.lit(NM_PER_DEGREE) * F.cos(mid)
    north = (_c(lat2) - _c(lat1)) * F.lit(NM_PER_DEGREE)
    return east, north
