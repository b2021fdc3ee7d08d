"""Crossings found without gate names, and stays, against plain Python."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from gateflow.plans import track_jobs
from gateflow.operators.global_crossings import global_gate_crossings
from tests import brute, builders


def position(row) -> tuple | None:
    at = row["latitude"], row["longitude"]
    return None if any(x is None or math.isnan(x) for x in at) else at


def crossed(p: tuple, q: tuple, gate: dict) -> bool:
    """Whether the straight way from p to q meets the gate between its ends."""
    dp, dq = (brute.signed_distance(*at, gate) for at in (p, q))
    if not dp * dq < 0:
        return False
    step = math.hypot((q[1] - p[1]) * 60 * math.cos(math.radians((p[0] + q[0]) / 2)),
                      (q[0] - p[0]) * 60)
    def side(lat, lon):
        return (q[1] - p[1]) * (lat - p[0]) - (q[0] - p[0]) * (lon - p[1])
    return step <= 100 and side(gate["start_lat"], gate["start_lon"]) * side(
        gate["end_lat"], gate["end_lon"]) <= 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_global_crossings_match_all_pairs(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    gates = [row.asDict() for row in spark.read.parquet(f"{data}/gates.parquet").collect()]
    tracks = {}
    for row in spark.read.parquet(f"{data}/telemetry.parquet").collect():
        row = row.asDict()
        for axis in ("latitude", "longitude"):
            row[axis] = None if row[axis] is None or math.isnan(row[axis]) else row[axis]
        tracks.setdefault(row["mmsi"], []).append(row)
    want = Counter()
    for mmsi, rows in tracks.items():
        rows.sort(key=brute.history_key)
        for before, row in zip(rows, rows[1:]):
            p, q = position(before), position(row)
            for gate in gates if p and q else ():
                if crossed(p, q, gate):
                    way = "outbound" if brute.signed_distance(*q, gate) > 0 else "inbound"
                    want[gate["name"], mmsi, brute.utc(row["observed_at"]), way, row["capacity_dwt"],
                         way == gate["laden_direction"]] += 1
    found = Counter(
        (row.gate, row.mmsi, brute.utc(row.timestamp), row.direction, row.capacity_dwt, row.laden)
        for row in track_jobs.global_gate_crossings(spark, data).collect())
    assert found == want and len(want) > 100


def test_one_move_may_cross_several_gates_but_not_their_extensions(spark):
    gates = builders.gates(spark, [
        ("west", 0.0, 0.2, 1.0, 0.2, "outbound"), ("east", 1.0, 0.8, 0.0, 0.8, "inbound"),
        ("north", 2.0, 0.5, 3.0, 0.5, "outbound"), ("touched", 0.5, 0.6, 0.9, 0.6, "outbound")])
    at = builders.ts
    rows = [(at("2026-01-01 00:00"), 1, 0.5, 0.0, None, "lng_carrier", 10, "none"),
            (at("2026-01-01 02:00"), 1, 0.5, 1.0, None, "lng_carrier", 10, None),
            (at("2026-01-01 03:00"), 1, 0.5, 9.0, None, None, None, "west"),  # too far
            (at("2026-01-01 03:00"), 2, 90.0, -1e9, None, None, None, "west"),
            (at("2026-01-01 04:00"), 2, 90.0, 1e9, None, None, None, "west")]
    tables = builders.class_commodities(spark), builders.commodity_factors(spark)
    found = global_gate_crossings(builders.telemetry(spark, rows + rows), gates, *tables)
    assert {(row.gate, row.direction, row.laden, row.energy_gj) for row in found.collect()} == {
        ("west", "inbound", False, 480.0), ("east", "outbound", False, 480.0),
        ("touched", "inbound", False, 480.0)}
    assert "CartesianProduct" not in (plan := found._jdf.queryExecution().toString())
    assert "BroadcastNestedLoopJoin" not in plan
    assert global_gate_crossings(builders.telemetry(spark, rows), gates.limit(0), *tables).isEmpty()


def test_dwell_times_match_plain_python(spark, small_dir):
    gates = [row.asDict() for row in spark.read.parquet(f"{small_dir}/gates.parquet").collect()]
    telemetry = [row.asDict() for row in spark.read.parquet(f"{small_dir}/telemetry.parquet").collect()]
    want = Counter()
    for (gate, mmsi), rows in brute.histories(telemetry, gates).items():
        events = [row for before, row in zip(rows, rows[1:])
                  if before["d"] and row["d"] and before["d"] * row["d"] < 0]
        for entry, leave in zip(events, events[1:]):
            if entry["d"] < 0 < leave["d"]:
                times = brute.utc(entry["observed_at"]), brute.utc(leave["observed_at"])
                want[gate, mmsi, *times, int((times[1] - times[0]).total_seconds())] += 1
    found = track_jobs.gate_dwell_times(spark, small_dir).collect()
    assert want and want == Counter(
        (row.gate, row.mmsi, brute.utc(row.entered_at), brute.utc(row.left_at), row.dwell_seconds)
        for row in found)
