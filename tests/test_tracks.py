"""Track views against brute-force restatements over the dirty sample."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from gateflow.plans import track_jobs as K

from brute import histories, utc


@pytest.fixture(scope="module")
def hist(odd_dir):
    telemetry = pq.read_table(f"{odd_dir}/telemetry.parquet").to_pylist()
    gates = pq.read_table(f"{odd_dir}/gates.parquet").to_pylist()
    return histories(telemetry, gates)


def test_observation_gaps(spark, odd_dir, hist):
    want = []
    for (gate, mmsi), rows in hist.items():
        for a, b in zip(rows, rows[1:]):
            secs = int((b["observed_at"] - a["observed_at"]).total_seconds())
            if secs > 1800:
                want.append((gate, mmsi, utc(a["observed_at"]), utc(b["observed_at"]), secs))
    got = [(r.gate, r.mmsi, utc(r.gap_start), utc(r.gap_end), r.gap_seconds)
           for r in K.observation_gaps(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_lingering_episodes(spark, odd_dir, hist):
    want = []
    for (gate, mmsi), rows in hist.items():
        run = []
        for r in rows + [None]:
            inside = r is not None and r["d"] is not None and abs(r["d"]) <= 0.5
            if inside:
                run.append(r)
                continue
            if run and (run[-1]["observed_at"] - run[0]["observed_at"]).total_seconds() >= 1800:
                changes = sum(1 for a, b in zip(run, run[1:])
                              if a["d"] and b["d"] and (a["d"] > 0) != (b["d"] > 0))
                want.append((gate, mmsi, utc(run[0]["observed_at"]), utc(run[-1]["observed_at"]),
                             len(run), changes))
            run = []
    got = [(r.gate, r.mmsi, utc(r.started_at), utc(r.ended_at), r.observations, r.sign_changes)
           for r in K.lingering_vessels(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_buffered_crossings(spark, odd_dir, hist):
    want = []
    for (gate, mmsi), rows in hist.items():
        last = None
        for r in rows:
            d = r["d"]
            side = None if d is None else (1 if d > 0.1 else -1 if d < -0.1 else None)
            if side is None:
                continue
            if last is not None and side != last:
                want.append((gate, mmsi, utc(r["observed_at"]), "outbound" if side > 0 else "inbound"))
            last = side
    got = [(r.gate, r.mmsi, utc(r.timestamp), r.direction)
           for r in K.crossings_with_buffer(spark, odd_dir).collect()]
    assert sorted(got) == sorted(want)


def test_wider_buffer_never_adds_events_per_vessel(spark, odd_dir):
    """Rows outside a wide band are a subsequence of those outside a narrow one, so a
    vessel's number of side changes can only fall as the band widens."""
    def counts(buffer_nm):
        out = {}
        for r in K.crossings_with_buffer(spark, odd_dir, buffer_nm).collect():
            out[(r.gate, r.mmsi)] = out.get((r.gate, r.mmsi), 0) + 1
        return out

    narrow, wide = counts(0.05), counts(0.5)
    assert all(n <= narrow.get(k, 0) for k, n in wide.items())


def test_enriched_observations_keep_every_row(spark, odd_dir, hist):
    got = K.enriched_observations(spark, odd_dir)
    assert got.count() == sum(len(v) for v in hist.values())
    firsts = got.where("previous_distance_nm is null and seconds_since_previous is null").count()
    assert firsts >= len(hist)
