"""Jobs over the dirty sample against plain-Python versions of what they compute."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from gateflow.operators import decode
from gateflow.operators.reports import EmptyResultError
from gateflow.plans import crossing_jobs, dashboard_jobs, live_jobs
from gateflow.plans import track_jobs, vessel_jobs

from brute import histories, null_first, utc

EARTH_NM = 3440.065


def same(got, want, tolerance=1e-6):
    """Equal rows in any order; floats may differ by the tolerance."""
    def plain(row):
        return [utc(v) if isinstance(v, dt.datetime) else v for v in row]

    def key(row):
        exact = [null_first(v) for v in row if not isinstance(v, float)]
        return exact, [null_first(v) for v in row if isinstance(v, float)]

    got, want = sorted(map(plain, got), key=key), sorted(map(plain, want), key=key)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        for x, y in zip(a, b, strict=True):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=tolerance) \
                    or math.isnan(x) and math.isnan(y), (a, b)
            else:
                assert x == y, (a, b)


@pytest.fixture(scope="module")
def tables(odd_dir):
    return {name: pq.read_table(f"{odd_dir}/{name}.parquet").to_pylist() for name in (
        "telemetry", "gates", "class_commodities", "commodity_factors", "vessel_reports")}


@pytest.fixture(scope="module")
def hist(tables):
    return histories(tables["telemetry"], tables["gates"])


@pytest.fixture(scope="module")
def events(tables, hist):
    """Crossings with the reports before and after each, ``a`` and ``b``."""
    laden = {g["name"]: g["laden_direction"] for g in tables["gates"]}
    values = {r["commodity"]: r["ncv_gj_per_t"] for r in tables["commodity_factors"]}
    per_tonne = {r["vessel_class"]: values[r["commodity"]] for r in tables["class_commodities"]}
    found = []
    for (gate, mmsi), rows in hist.items():
        for a, b in zip(rows, rows[1:]):
            if a["d"] and b["d"] and (a["d"] > 0) != (b["d"] > 0):
                direction = "outbound" if b["d"] > 0 else "inbound"
                known = b["vessel_class"] is not None and b["capacity_dwt"] is not None
                found.append({
                    "gate": gate, "mmsi": mmsi, "at": b["observed_at"], "a": a, "b": b,
                    "direction": direction, "laden": direction == laden[gate],
                    "capacity": b["capacity_dwt"],
                    "energy": b["capacity_dwt"] * per_tonne.get(b["vessel_class"], 0.0)
                    if known else None})
    return found


@pytest.fixture(scope="module")
def day(events):
    """The day with the most laden crossings."""
    return Counter(utc(e["at"]).date() for e in events if e["laden"]).most_common(1)[0][0]


def day_flux(events, day):
    """Per gate: the seven flux measures of a day, energy not rounded."""
    def total(values):
        values = [v for v in values if v is not None]
        return sum(values) if values else None

    by_gate = defaultdict(list)
    for e in events:
        if utc(e["at"]).date() == day:
            by_gate[e["gate"]].append(e)
    flux = {}
    for gate, own in by_gate.items():
        laden = [e for e in own if e["laden"]]
        inbound = sum(e["direction"] == "inbound" for e in own)
        flux[gate] = [len(own), inbound, len(own) - inbound, total(e["capacity"] for e in own),
                      len(laden), total(e["capacity"] for e in laden),
                      total(e["energy"] for e in laden)]
    return flux


def active_gates(tables, events, day, floor_pj=1.0):
    """Rows of the day's map table."""
    flux = {gate: m for gate, m in day_flux(events, day).items() if m[6]}
    scale = max(floor_pj, *(m[6] / 1e6 for m in flux.values()))
    rows = []
    for g in tables["gates"]:
        if g["name"] not in flux:
            continue
        lat, lon = (g["start_lat"] + g["end_lat"]) / 2, (g["start_lon"] + g["end_lon"]) / 2
        gx = (g["end_lon"] - g["start_lon"]) * 60 * math.cos(math.radians(lat))
        gy = (g["end_lat"] - g["start_lat"]) * 60
        bearing = math.floor(math.degrees(math.atan2(-gy, gx)) % 360 * 10 + 0.5) / 10
        p, t, d = math.radians(lat), math.radians(bearing), math.radians(9)
        end = math.asin(math.sin(p) * math.cos(d) + math.cos(p) * math.sin(d) * math.cos(t))
        turn = math.atan2(math.sin(t) * math.sin(d) * math.cos(p),
                          math.cos(d) - math.sin(p) * math.sin(end))
        energy = flux[g["name"]][6]
        share = energy / 1e6 / scale
        rows.append((g["name"], lat, lon, bearing, energy, flux[g["name"]][4], energy / 1e6, share,
                     math.sqrt(share), math.degrees(end), (lon + math.degrees(turn) + 540) % 360 - 180))
    return rows


def test_dashboard_tables(spark, odd_dir, tables, events, day):
    want = active_gates(tables, events, day)
    got = dashboard_jobs.dashboard_gate_view(spark, odd_dir, day).collect()
    # energy is rounded to whole gigajoules before shares are taken
    same([(*r[:4], *r[5:]) for r in got], [(*r[:4], *r[5:]) for r in want], 1e-5)
    assert all(abs(r.energy_gj - {w[0]: w[4] for w in want}[r.name]) <= 1 for r in got)
    same(dashboard_jobs.flow_arc_endpoints(spark, odd_dir, day).collect(),
         [(*r[:3], *r[9:]) for r in want])
    want = active_gates(tables, events, day, floor_pj=10_000.0)
    same(dashboard_jobs.relative_intensity(spark, odd_dir, day, 10_000.0).collect(),
         [(r[0], *r[6:9]) for r in want], 1e-5)


def test_day_report(spark, odd_dir, events, day, capsys):
    want = day_flux(events, day)
    rows = crossing_jobs.derive_and_report_day(spark, odd_dir, day).collect()
    printed = json.loads(capsys.readouterr().out)
    assert [r.gate for r in rows] == sorted(want) == sorted(printed["gates"])
    assert printed["query_date"] == day.isoformat() and printed["query_elapsed_ms"] >= 0
    for r in rows:
        assert list(r[2:8]) == want[r.gate][:6] and r.event_date == day and r.partition_bytes > 0
        energy = want[r.gate][6]
        assert r.observed_energy_gj is None if energy is None else \
            abs(r.observed_energy_gj - energy) <= 1
        report = printed["gates"][r.gate]
        assert list(report.values()) == [day.isoformat(), *r[2:]]


def test_a_day_without_crossings_is_an_error(spark, odd_dir):
    with pytest.raises(EmptyResultError):
        crossing_jobs.daily_report_json(spark, odd_dir, "1999-01-01")


def test_published_snapshot(spark, odd_dir, events, day):
    got = dashboard_jobs.publish_site_data(spark, odd_dir).select(
        "gate", "mmsi", "timestamp", "direction", "laden", "capacity_dwt").collect()
    same(got, [(e["gate"], e["mmsi"], e["at"], e["direction"], e["laden"], e["capacity"])
               for e in events])
    checked = dashboard_jobs.snapshot_reconciliation(spark, odd_dir, day).collect()
    assert {r.gate: r.snapshot_crossings for r in checked} == {
        gate: m[0] for gate, m in day_flux(events, day).items()}
    assert all(r.matches and r.metadata_matches for r in checked)


def test_capacity_quantiles(spark, odd_dir, events):
    capacities = defaultdict(list)
    for e in events:
        if e["capacity"] is not None:
            capacities[e["gate"]].append(e["capacity"])
    got = crossing_jobs.approx_capacity_quantiles(spark, odd_dir).collect()
    assert {r.gate: r.events for r in got} == {g: len(c) for g, c in capacities.items()}
    for r in got:
        own = capacities[r.gate]
        for value, share in ((r.p50_dwt, 0.5), (r.p90_dwt, 0.9)):
            low, high = sum(c < value for c in own) + 1, sum(c <= value for c in own)
            slack, rank = max(1, 0.01 * len(own)), share * len(own)
            assert value in own and low - slack <= rank <= high + slack


def moves(hist):
    """Consecutive reports with usable positions: gate, vessel, both reports, east, north, time."""
    def usable(r):
        return all(r[c] is not None and not math.isnan(r[c]) for c in ("latitude", "longitude"))

    for (gate, mmsi), rows in hist.items():
        for a, b in zip(rows, rows[1:]):
            if usable(a) and usable(b):
                middle = math.radians((a["latitude"] + b["latitude"]) / 2)
                yield (gate, mmsi, a, b, (b["longitude"] - a["longitude"]) * 60 * math.cos(middle),
                       (b["latitude"] - a["latitude"]) * 60,
                       int((b["observed_at"] - a["observed_at"]).total_seconds()))


def test_implausible_speeds_and_flow_field(spark, odd_dir, hist):
    jumps, cells = [], defaultdict(list)
    for gate, mmsi, a, b, east, north, seconds in moves(hist):
        distance = math.hypot(east, north)
        speed = distance * 3600 / seconds if seconds else None
        if (speed > 50) if seconds else distance > 0:
            jumps.append((gate, mmsi, a["observed_at"], b["observed_at"], distance, speed))
        elif seconds:
            cell = [math.floor(b[c] / 0.5) * 0.5 for c in ("latitude", "longitude")]
            cells[(*cell, utc(b["observed_at"]).date())].append(
                (east * 3600 / seconds, north * 3600 / seconds))
    same(track_jobs.implausible_speed_fixes(spark, odd_dir).collect(), jumps)
    same(track_jobs.flow_field_cells(spark, odd_dir).collect(), [
        (*cell, len(own), *(math.fsum(v) / len(own) for v in zip(*own)))
        for cell, own in cells.items()])


def test_interpolated_crossings(spark, odd_dir, events):
    want = []
    for e in events:
        a, b = e["a"], e["b"]
        share = abs(a["d"]) / (abs(a["d"]) + abs(b["d"]))
        start, end = (utc(r["observed_at"]).timestamp() for r in (a, b))
        at = dt.datetime.fromtimestamp(math.floor(start + share * (end - start) + 0.5), dt.timezone.utc)
        want.append((e["gate"], e["mmsi"], a["observed_at"], e["at"], at,
                     *(a[c] + share * (b[c] - a[c]) for c in ("latitude", "longitude")),
                     at.date(), e["direction"]))
    same(track_jobs.interpolated_crossings(spark, odd_dir).collect(), want)


def test_geodesic_distance(spark, odd_dir, tables, hist):
    gates = {g["name"]: g for g in tables["gates"]}

    def bearing_and_angle(lat1, lon1, lat2, lon2):
        p, q, turn = math.radians(lat1), math.radians(lat2), math.radians(lon2 - lon1)
        half = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(turn / 2) ** 2
        return math.atan2(math.sin(turn) * math.cos(q), math.cos(p) * math.sin(q)
                          - math.sin(p) * math.cos(q) * math.cos(turn)), 2 * math.asin(math.sqrt(half))

    want = []
    for (gate, mmsi), rows in hist.items():
        g = gates[gate]
        start = g["start_lat"], g["start_lon"]
        along, _ = bearing_and_angle(*start, g["end_lat"], g["end_lon"])
        for r in rows:
            away = None
            if r["d"] is not None:
                to, angle = bearing_and_angle(*start, r["latitude"], r["longitude"])
                away = -EARTH_NM * math.asin(math.sin(angle) * math.sin(to - along))
            want.append((gate, mmsi, r["observed_at"], r["latitude"], r["longitude"], r["d"], away))
    same(track_jobs.geodesic_gate_distance(spark, odd_dir).collect(), want, 1e-4)


def test_gate_transitions(spark, odd_dir, hist, events):
    seen = defaultdict(set)
    for (gate, mmsi), rows in hist.items():
        for r in rows:
            seen[mmsi, utc(r["observed_at"]).replace(minute=0, second=0)].add(gate)
    shared = {mmsi for (mmsi, _), gates in seen.items() if len(gates) > 1}
    tracks, links = defaultdict(list), defaultdict(list)
    for e in events:
        if e["mmsi"] not in shared:
            tracks[e["mmsi"]].append((e["at"], e["gate"], e["direction"]))
    for mmsi, track in tracks.items():
        track.sort()
        for a, b in zip(track, track[1:]):
            links[a[1], b[1]].append((mmsi, (b[0] - a[0]).total_seconds() / 3600))
    same(track_jobs.gate_transition_flows(spark, odd_dir).collect(), [
        (*ends, len(own), len({m for m, _ in own}), math.fsum(h for _, h in own) / len(own))
        for ends, own in links.items()])


def test_capture_summaries(spark, odd_dir, capsys):
    landed = decode.landed_positions(
        spark.read.parquet(f"{odd_dir}/position_messages.parquet")).collect()
    got = live_jobs.bounded_capture(spark, odd_dir).first()
    assert tuple(got) == (len(landed), len({r.mmsi for r in landed}))
    assert str(len(landed)) in capsys.readouterr().out
    days = defaultdict(list)
    for r in landed:
        days[utc(r.observed_at).date()].append(r.mmsi)
    daily = live_jobs.stream_capture_summary_approx(spark, odd_dir).collect()
    assert {r.observed_date: r.observations for r in daily} == {d: len(v) for d, v in days.items()}
    for r in daily:
        vessels = len(set(days[r.observed_date]))
        assert abs(r.approx_distinct_vessels - vessels) <= max(1, 0.05 * vessels)


ATTRIBUTES = ("name", "ship_type", "length_m", "beam_m", "draught_m", "destination")


@pytest.fixture(scope="module")
def reports(tables):
    """Each vessel's reports; of those at one time, the one with the smallest values is last."""
    found = defaultdict(list)
    for r in tables["vessel_reports"]:
        found[r["mmsi"]].append(r)
    for own in found.values():
        own.sort(key=lambda r: tuple(null_first(r[c]) for c in ATTRIBUTES), reverse=True)
        own.sort(key=lambda r: r["reported_at"])
    return found


def deepest(own):
    return max((r["draught_m"] for r in own if r["draught_m"] is not None), default=None)


def test_laden_from_draught(spark, odd_dir, events, reports):
    want = []
    for e in events:
        own = reports.get(e["mmsi"], [])
        before = [r for r in own if r["reported_at"] <= e["at"]]
        draught = before[-1]["draught_m"] if before else None
        ratio = draught / deepest(own) if draught is not None and deepest(own) else None
        want.append((e["gate"], e["mmsi"], e["at"], e["direction"], e["laden"], draught, ratio,
                     None if ratio is None else ratio >= 0.8))
    same(vessel_jobs.laden_from_draught(spark, odd_dir).collect(), want)


def test_capacity_from_dimensions(spark, odd_dir, tables, reports):
    """Estimates are those of a least-squares line for each group of ship types."""
    reported = defaultdict(Counter)
    for r in tables["telemetry"]:
        if r["capacity_dwt"] is not None:
            reported[r["mmsi"]][r["capacity_dwt"]] += 1
    groups, sizes = {}, {}
    for mmsi, own in reports.items():
        kind = own[-1]["ship_type"] or 0
        groups[mmsi] = "tanker" if 80 <= kind <= 89 else "cargo" if 70 <= kind <= 79 else "other"
        size = (own[-1]["length_m"] or 0) * (own[-1]["beam_m"] or 0) * (deepest(own) or 0)
        if size > 0:
            sizes[mmsi] = math.log(size)
    lines = {}
    for group in set(groups.values()):
        known = [(sizes[m], math.log(max(c, key=lambda v: (c[v], -v)))) for m, c in reported.items()
                 if m in sizes and groups[m] == group]
        if len(known) > 1:
            lines[group] = np.polyfit(*zip(*known), 1)
    model = {r.type_group: r for r in vessel_jobs.capacity_model(spark, odd_dir).collect()}
    for group, line in lines.items():
        assert np.allclose([model[group].slope, model[group].intercept], line)
    got = vessel_jobs.capacity_from_dimensions(spark, odd_dir).collect()
    assert len(got) == sum(r["capacity_dwt"] is None for r in tables["telemetry"])
    estimated = 0
    for r in got:
        if r.mmsi in sizes and groups[r.mmsi] in lines:
            want = math.exp(np.polyval(lines[groups[r.mmsi]], sizes[r.mmsi]))
            assert math.isclose(r.estimated_capacity_dwt, want, rel_tol=1e-6, abs_tol=1)
            estimated += 1
    assert estimated
