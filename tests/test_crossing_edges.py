"""Crossing rules on an axis-aligned gate from (0, 0) to (0, 1).

Its signed distance is 60 × latitude, so points exactly on the line are possible.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gateflow.operators import crossings as X
from gateflow.operators.gates import InvalidGateError, gate_midpoint_bearing, gate_registry

from builders import class_commodities, commodity_factors, gates, telemetry, ts

LINE = ("line", 0.0, 0.0, 0.0, 1.0, "outbound")
OTHER = ("other", 10.0, 0.0, 10.0, 1.0, "outbound")
INBOUND_LADEN = ("inbound_line", 0.0, 0.0, 0.0, 1.0, "inbound")


def run(spark, rows, gate_rows=(LINE,), **kw):
    ev = X.gate_crossings(telemetry(spark, rows), gates(spark, list(gate_rows)),
                          class_commodities(spark), commodity_factors(spark), **kw)
    return sorted(ev.collect(), key=lambda r: (r.gate, r.mmsi, r.timestamp))


def row(t, lat, lon=0.5, mmsi=1, cls="crude_tanker", cap=1000, gate="line"):
    return (ts(t), mmsi, lat, lon, None, cls, cap, gate)


def test_distance_is_sixty_times_latitude(spark):
    d = X.signed_gate_distance(telemetry(spark, [row("2026-01-01 00:00", 0.5)]),
                               gates(spark, [LINE])).first()
    assert d.signed_gate_distance_nm == pytest.approx(30.0)


def test_far_past_the_endpoint_still_crosses(spark):
    ev = run(spark, [row("2026-01-01 00:00", -0.1, 50.0), row("2026-01-01 00:10", 0.1, 50.0)])
    assert [e.direction for e in ev] == ["outbound"]


def test_point_on_the_line_hides_the_crossing(spark):
    rows = [row("2026-01-01 00:00", -0.1), row("2026-01-01 00:05", 0.0), row("2026-01-01 00:10", 0.1)]
    assert run(spark, rows) == []


def test_alternating_track_gives_alternating_events(spark):
    rows = [row(f"2026-01-01 00:0{i}", lat) for i, lat in enumerate([-0.1, 0.1, -0.1, 0.1])]
    assert [e.direction for e in run(spark, rows)] == ["outbound", "inbound", "outbound"]


def test_no_time_limit_between_reports(spark):
    ev = run(spark, [row("2026-01-01 00:00", -0.1), row("2026-02-01 00:00", 0.1)])
    assert len(ev) == 1


def test_midnight_crossing_takes_later_day_and_capacity(spark):
    ev = run(spark, [row("2026-01-01 23:59", -0.1, cap=1000), row("2026-01-02 00:01", 0.1, cap=2000)])
    assert len(ev) == 1
    assert ev[0].event_date == dt.date(2026, 1, 2) and ev[0].capacity_dwt == 2000


def test_sides_at_different_gates_do_not_pair(spark):
    rows = [row("2026-01-01 00:00", -0.1, gate="line"), row("2026-01-01 00:10", 10.1, gate="other")]
    assert run(spark, rows, (LINE, OTHER)) == []


def test_shuffled_ties_give_the_same_events(spark):
    base = [row("2026-01-01 00:00", -0.1), row("2026-01-01 00:00", 0.2),
            row("2026-01-01 00:00", 0.1), row("2026-01-01 00:01", -0.2)]
    first = run(spark, base)
    assert run(spark, list(reversed(base))) == first
    assert [e.direction for e in first] == ["outbound", "inbound"]


@pytest.mark.parametrize("middle", [None, float("nan")])
def test_null_or_nan_between_sides_hides_the_crossing(spark, middle):
    rows = [row("2026-01-01 00:00", -0.1), row("2026-01-01 00:05", middle), row("2026-01-01 00:10", 0.1)]
    assert run(spark, rows) == []


def test_unknown_and_null_classes(spark):
    rows = [row("2026-01-01 00:00", -0.1, mmsi=1, cls="bulk_carrier"),
            row("2026-01-01 00:10", 0.1, mmsi=1, cls="bulk_carrier"),
            row("2026-01-01 00:00", -0.1, mmsi=2, cls=None),
            row("2026-01-01 00:10", 0.1, mmsi=2, cls=None)]
    ev = {e.mmsi: e for e in run(spark, rows)}
    assert (ev[1].commodity, ev[1].energy_gj) == ("unknown", 0.0)
    assert (ev[2].commodity, ev[2].energy_gj) == (None, None)


def test_inbound_laden_gate(spark):
    rows = [row("2026-01-01 00:00", 0.1, gate="inbound_line"), row("2026-01-01 00:10", -0.1, gate="inbound_line")]
    ev = run(spark, rows, (INBOUND_LADEN,))
    assert [(e.direction, e.laden) for e in ev] == [("inbound", True)]


def test_identical_endpoints_fail(spark):
    with pytest.raises(InvalidGateError):
        gate_registry(gates(spark, [("dot", 1.0, 1.0, 1.0, 1.0, "outbound")]))


def test_exact_gate_names_only(spark):
    rows = [row("2026-01-01 00:00", -0.1, gate="Line"), row("2026-01-01 00:10", 0.1, gate="Line"),
            row("2026-01-01 00:00", -0.1, gate="line "), row("2026-01-01 00:10", 0.1, gate="line ")]
    assert run(spark, rows) == []


def test_swapping_endpoints_negates_distance(spark):
    t = telemetry(spark, [row("2026-01-01 00:00", 0.37, 0.2)])
    a = X.signed_gate_distance(t, gates(spark, [LINE])).first().signed_gate_distance_nm
    b = X.signed_gate_distance(t, gates(spark, [("line", 0.0, 1.0, 0.0, 0.0, "outbound")])).first()
    assert b.signed_gate_distance_nm == pytest.approx(-a)


def test_north_south_gate_bearing_is_east_or_west(spark):
    meta = gate_midpoint_bearing(gates(spark, [("ns", 1.0, 5.0, 0.0, 5.0, "outbound")])).first()
    assert meta.outbound_bearing_deg == 90.0


def test_sliced_busy_hours_give_the_same_events(spark):
    """A hot id oscillating many times within one hour, with repeats and equal times."""
    rows = []
    for i in range(240):
        lat = (0.01 if i % 3 else -0.01) * (1 + i % 5)
        rows.append(row(f"2026-03-15 10:{i // 4:02d}:{(i % 4) * 15:02d}", lat))
        if i % 17 == 0:
            rows.append(row(f"2026-03-15 10:{i // 4:02d}:{(i % 4) * 15:02d}", lat))
            rows.append(row(f"2026-03-15 10:{i // 4:02d}:{(i % 4) * 15:02d}", -lat))
    rows += [row("2026-03-15 09:59:00", -0.2, mmsi=2), row("2026-03-15 11:00:00", 0.2, mmsi=2)]
    plain = run(spark, rows, max_bucket_rows=None)
    assert plain == run(spark, rows, max_bucket_rows=4)
    assert plain == run(spark, rows, bucket_seconds=10**9, max_bucket_rows=None)
    assert len(plain) > 100


def test_sliced_buckets_on_sample_tables(spark, odd_dir):
    from gateflow.sources import tables as T

    def go(**kw):
        ev = X.gate_crossings(T.telemetry(spark, odd_dir), T.gates(spark, odd_dir),
                              T.class_commodities(spark, odd_dir),
                              T.commodity_factors(spark, odd_dir), **kw)
        return sorted(ev.collect(), key=repr)

    assert go(max_bucket_rows=None) == go(max_bucket_rows=2)


def test_one_day_derivation_equals_whole_history(spark, odd_dir):
    from pyspark.sql import functions as F

    from gateflow.sources import tables as T

    args = (T.telemetry(spark, odd_dir), T.gates(spark, odd_dir),
            T.class_commodities(spark, odd_dir), T.commodity_factors(spark, odd_dir))
    whole = X.gate_crossings(*args)
    days = sorted(r["event_date"] for r in whole.select("event_date").distinct().collect())
    picked = days[:2] + days[len(days) // 2:len(days) // 2 + 1] + days[-2:]
    for day in [*picked, dt.date(1999, 1, 1)]:
        want = sorted(whole.where(F.col("event_date") == F.lit(day)).collect(), key=repr)
        got = sorted(X.gate_crossings_on_day(*args, day).collect(), key=repr)
        assert got == want, day


def test_one_day_derivation_finds_crossing_after_long_silence(spark):
    rows = [row("2026-03-01 08:00:00", -0.1), row("2026-03-15 00:00:00", 0.1),
            row("2026-03-15 12:00:00", -0.1), row("2026-03-16 00:00:00", 0.1)]
    ev = X.gate_crossings_on_day(telemetry(spark, rows), gates(spark, [LINE]),
                                 class_commodities(spark), commodity_factors(spark),
                                 dt.date(2026, 3, 15))
    got = sorted((r.timestamp, r.direction) for r in ev.collect())
    assert [d for _, d in got] == ["outbound", "inbound"]
