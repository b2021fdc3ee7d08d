"""Plain-Python restatements of per-vessel history rules, for brute-force comparisons."""

from __future__ import annotations

import datetime as dt
import math

UTC = dt.timezone.utc


def null_first(v):
    """Sort key of one value in ascending order with nulls first and NaN last."""
    if v is None:
        return (0, 0, 0)
    if isinstance(v, float) and math.isnan(v):
        return (1, 1, 0)
    return (1, 0, v)


def history_key(r):
    return tuple(null_first(r[c]) for c in ("observed_at", "latitude", "longitude",
                                            "vessel_class", "capacity_dwt"))


def signed_distance(lat, lon, g):
    if lat is None or lon is None or math.isnan(lat) or math.isnan(lon):
        return None
    k = 60 * math.cos(math.radians((g["start_lat"] + g["end_lat"]) / 2))
    gx = (g["end_lon"] - g["start_lon"]) * k
    gy = (g["end_lat"] - g["start_lat"]) * 60
    return (gx * (lat - g["start_lat"]) * 60 - gy * (lon - g["start_lon"]) * k) / math.hypot(gx, gy)


def histories(telemetry_rows, gate_rows):
    """Bound rows with distance ``d``, grouped per (gate, mmsi) and sorted."""
    gates = {g["name"]: g for g in gate_rows}
    out = {}
    for r in telemetry_rows:
        g = gates.get(r["gate"])
        if g is None:
            continue
        row = dict(r)
        row["d"] = signed_distance(r["latitude"], r["longitude"], g)
        out.setdefault((r["gate"], r["mmsi"]), []).append(row)
    for rows in out.values():
        rows.sort(key=history_key)
    return out


def utc(t):
    return t.astimezone(UTC) if t.tzinfo is not None else t.replace(tzinfo=UTC)
