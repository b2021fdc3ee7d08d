"""Vessel dimension, version history and as-of lookups against brute force."""

from __future__ import annotations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gateflow.operators import decode as D
from gateflow.operators import vessels as V
from gateflow.sources import tables as T

from brute import null_first, utc

ATTRS = V.ATTRIBUTES


def _reports(odd_dir):
    return pq.read_table(f"{odd_dir}/vessel_reports.parquet").to_pylist()


def _attr_key(r):
    return tuple(null_first(r[c]) for c in ATTRS)


def test_latest_report_per_vessel(spark, odd_dir):
    by_vessel = {}
    for r in _reports(odd_dir):
        by_vessel.setdefault(r["mmsi"], []).append(r)
    want = {}
    for mmsi, items in by_vessel.items():
        newest = max(r["reported_at"] for r in items)
        want[mmsi] = min((r for r in items if r["reported_at"] == newest), key=_attr_key)
    got = {r.mmsi: r for r in V.merge_latest(None, T.vessel_reports(spark, odd_dir)).collect()}
    assert set(got) == set(want)
    for mmsi, r in want.items():
        assert tuple(getattr(got[mmsi], c) for c in ATTRS) == tuple(r[c] for c in ATTRS)


def test_merge_is_order_and_batch_independent(spark, odd_dir):
    reports = T.vessel_reports(spark, odd_dir)
    once = V.merge_latest(None, reports)
    halves = V.merge_latest(V.merge_latest(None, reports.where(F.col("mmsi") % 2 == 0)),
                            reports.where(F.col("mmsi") % 2 == 1))
    twice = V.merge_latest(once, reports)
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, halves.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr)


def test_version_history(spark, odd_dir):
    rows = {}
    for r in {tuple(r.items()): r for r in _reports(odd_dir)}.values():
        rows.setdefault(r["mmsi"], []).append(r)
    want = []
    for mmsi, items in rows.items():
        items.sort(key=lambda r: (r["reported_at"],) + _attr_key(r))
        starts = [r for i, r in enumerate(items)
                  if i == 0 or tuple(items[i - 1][c] for c in ATTRS) != tuple(r[c] for c in ATTRS)]
        for i, r in enumerate(starts):
            nxt = starts[i + 1]["reported_at"] if i + 1 < len(starts) else None
            want.append((mmsi, utc(r["reported_at"]), utc(nxt) if nxt else None))
    got = [(r.mmsi, utc(r.valid_from), utc(r.valid_to) if r.valid_to else None)
           for r in V.metadata_history(T.vessel_reports(spark, odd_dir)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_as_of_lookup(spark, odd_dir):
    reports = _reports(odd_dir)
    by_vessel = {}
    for r in reports:
        by_vessel.setdefault(r["mmsi"], []).append(r)
    landed = D.landed_positions(spark.read.parquet(f"{odd_dir}/position_messages.parquet"))
    got = V.positions_with_vessel(landed, T.vessel_reports(spark, odd_dir)).collect()
    assert len(got) == landed.count()
    for p in got:
        t = utc(p.observed_at)
        cands = [r for r in by_vessel.get(p.mmsi, []) if utc(r["reported_at"]) <= t]
        if not cands:
            assert p.name is None and p.ship_type is None
            continue
        best_t = max(utc(r["reported_at"]) for r in cands)
        best = min((r for r in cands if utc(r["reported_at"]) == best_t), key=_attr_key)
        assert (p.name, p.ship_type, p.length_m, p.draught_m) == \
            (best["name"], best["ship_type"], best["length_m"], best["draught_m"])
