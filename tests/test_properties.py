"""Properties of crossing detection on generated tracks (Hypothesis)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gateflow.operators import crossings as X
from gateflow.operators import flux

from builders import class_commodities, commodity_factors, gates, telemetry

LINE = ("line", 0.0, 0.0, 0.0, 1.0, "outbound")
BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)

point = st.tuples(
    st.integers(min_value=1, max_value=3),                       # vessel
    st.integers(min_value=0, max_value=72 * 3600),               # seconds after BASE
    st.one_of(st.none(), st.sampled_from([-0.2, -0.1, 0.0, 0.1, 0.2])),  # latitude
    st.sampled_from(["crude_tanker", "bulk_carrier", None]),
)
tracks = st.lists(point, min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(points):
    return [(BASE + dt.timedelta(seconds=s), m, lat, 0.5, None, cls, 1000 * m, "line")
            for m, s, lat, cls in points]


def _events(spark, rows, partitions=None):
    df = telemetry(spark, rows)
    if partitions:
        df = df.repartition(partitions)
    ev = X.gate_crossings(df, gates(spark, [LINE]), class_commodities(spark), commodity_factors(spark))
    return sorted(tuple(r) for r in ev.collect())


@SETTINGS
@given(tracks, st.randoms(use_true_random=False))
def test_row_order_and_partitioning_do_not_matter(spark, points, rnd):
    rows = _rows(points)
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert _events(spark, rows) == _events(spark, shuffled, partitions=3)


@SETTINGS
@given(tracks)
def test_repeated_rows_do_not_change_flux(spark, points):
    rows = _rows(points)
    once = X.gate_crossings(telemetry(spark, rows), gates(spark, [LINE]),
                            class_commodities(spark), commodity_factors(spark))
    twice = X.gate_crossings(telemetry(spark, rows + rows), gates(spark, [LINE]),
                             class_commodities(spark), commodity_factors(spark))
    a = sorted(tuple(r) for r in flux.daily_flux(once).collect())
    b = sorted(tuple(r) for r in flux.daily_flux(twice).collect())
    assert a == b
    for r in a:
        assert r[3] + r[4] == r[2]


@SETTINGS
@given(st.lists(st.sampled_from([-0.2, -0.1, 0.1, 0.2]), min_size=2, max_size=30))
def test_directions_alternate_without_zero_or_null(spark, lats):
    rows = [(BASE + dt.timedelta(minutes=i), 1, lat, 0.5, None, "crude_tanker", 1000, "line")
            for i, lat in enumerate(lats)]
    ev = sorted(X.gate_crossings(telemetry(spark, rows), gates(spark, [LINE]), class_commodities(spark),
                                 commodity_factors(spark)).collect(), key=lambda r: r.timestamp)
    directions = [e.direction for e in ev]
    assert all(a != b for a, b in zip(directions, directions[1:]))
    assert len(ev) == sum(1 for a, b in zip(lats, lats[1:]) if (a > 0) != (b > 0))
