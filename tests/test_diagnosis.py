"""Diagnosis of changes, confidence ranges and port flows against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from statistics import mean

from gateflow.plans import crossing_jobs, track_jobs, vessel_jobs
from tests import brute


def half_up(values) -> int:
    return int(sum(v for v in values if v is not None) + 0.5)


def test_findings_follow_flux_and_coverage(spark, odd_dir):
    coverage = defaultdict(float, {
        (row.gate, row.observed_date): row.observations / row.vessels
        for row in track_jobs.daily_coverage_quality(spark, odd_dir).collect()})
    want = {}
    for row in crossing_jobs.flux_moving_baseline(spark, odd_dir).where("ratio is not null").collect():
        usual = mean(coverage[row.gate, row.event_date - timedelta(days=k)] for k in range(1, 8))
        change = coverage[row.gate, row.event_date] / usual if usual else None
        same = change is not None and (max(row.ratio, change) < 0.7 or min(row.ratio, change) > 1.3)
        want[row.gate, row.event_date] = (
            row.ratio, change and round(change, 9),
            "steady" if 0.7 <= row.ratio <= 1.3 else "coverage" if same else "flow")
    found = {(row.gate, row.event_date): (
        row.flux_ratio, row.coverage_ratio and round(row.coverage_ratio, 9), row.finding)
        for row in track_jobs.flux_change_diagnosis(spark, odd_dir).collect()}
    assert found == want and len({finding for *_, finding in want.values()}) > 1


def test_ranges_and_port_flows_add_up(spark, small_dir):
    events = crossing_jobs.gate_crossings_build(spark, small_dir).collect()
    draught = defaultdict(list)
    for row in vessel_jobs.laden_from_draught(spark, small_dir).collect():
        draught[row.gate, row.mmsi, row.timestamp, row.direction].append(row.laden_by_draught)
    buffered = track_jobs.crossings_with_buffer(spark, small_dir).collect()
    want = defaultdict(lambda: ([], [], [], []))
    for row in events:
        flag = draught[row.gate, row.mmsi, row.timestamp, row.direction][0]
        direction, _, by_draught, unknown = want[row.gate, row.event_date]
        direction += [row.energy_gj] * row.laden
        by_draught += [row.energy_gj] * (row.laden if flag is None else flag)
        unknown += [1] * (flag is None)
    for row in buffered:
        want[row.gate, row.event_date][1].extend([row.energy_gj] * row.laden)
    want = {key: tuple(map(half_up, sums)) for key, sums in want.items()}
    found = vessel_jobs.flux_confidence_range(spark, small_dir).collect()
    assert {(r.gate, r.event_date): (r.direction_energy_gj, r.buffered_energy_gj, r.draught_energy_gj,
                                     r.unknown_draught) for r in found} == want
    assert all((r.low_gj, r.high_gj) == (min(r[2:5]), max(r[2:5])) for r in found)

    reports = defaultdict(list)
    for row in spark.read.parquet(f"{small_dir}/vessel_reports.parquet").collect():
        ties = tuple(brute.null_first(v) for v in row[2:])
        reports[row.mmsi].append((brute.utc(row.reported_at), ties, row.destination))
    ports = defaultdict(lambda: (set(), []))
    for row in events:
        if row.laden:
            before = [r for r in reports[row.mmsi] if r[0] <= brute.utc(row.timestamp)]
            last = min((r for r in before if r[0] == max(before)[0]), key=lambda r: r[1], default=None)
            port = ((last and last[2]) or "").strip(" ").upper() or None
            ports[row.gate, port][0].add(row.mmsi)
            ports[row.gate, port][1].append(row.energy_gj)
    flows = vessel_jobs.port_energy_flows(spark, small_dir).collect()
    assert {(r.gate, r.destination): (r.laden_crossings, r.vessels) for r in flows} == {
        key: (len(energy), len(vessels)) for key, (vessels, energy) in ports.items()}
    assert all((r.energy_gj or 0) == half_up(ports[r.gate, r.destination][1]) for r in flows)
