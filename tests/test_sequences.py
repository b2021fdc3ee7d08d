"""The bucketed history scan against a brute-force per-key sort, with a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from gateflow.operators.sequences import scan_sequences

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _rows(n=3000, seed=7, null_keys=False):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)
        if null_keys and key > 25:
            key = None
        t = BASE + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))
        v = rnd.choice([None, rnd.randint(-5, 5)])
        rows.append((key, t, rnd.randint(0, 3), v))
    rows += rows[:50]
    return rows


def _utc(t):
    """Collected timestamps are naive local times; make them aware UTC for comparison."""
    return t.astimezone(dt.timezone.utc) if t.tzinfo is None else t


def _brute(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    prev, last, run = {}, {}, {}
    for key, items in by_key.items():
        items.sort(key=lambda r: (r[1], r[2], (r[3] is not None, r[3] or 0)))
        p, lb, s = None, None, 0
        for r in items:
            ident = r
            prev.setdefault(ident, []).append(p)
            last.setdefault(ident, []).append(lb)
            s += r[3] or 0
            run.setdefault(ident, []).append(s)
            p = r[3]
            if r[3] is not None:
                lb = r[3]
    return prev, last, run


@pytest.mark.parametrize("null_keys,max_rows", [
    (False, 1_000_000), (True, 1_000_000), (False, None), (True, 5), (False, 3),
])
def test_scan_matches_brute_force(spark, null_keys, max_rows):
    """A bound of a few rows cuts the hot key's busy buckets into one-second slices."""
    rows = _rows(null_keys=null_keys)
    df = spark.createDataFrame(rows, "k long, t timestamp, o int, v int")
    out = scan_sequences(
        df, ["k"], ["t", "o", "v"], time_col="t", bucket_seconds=1800,
        previous={"p": F.col("v")}, last_before={"lb": F.col("v")}, running_sum={"s": F.col("v")},
        has_previous="hp", max_bucket_rows=max_rows,
    ).collect()
    prev, last, run = _brute(rows)
    got_prev, got_last, got_run = {}, {}, {}
    for r in out:
        ident = (r.k, _utc(r.t), r.o, r.v)
        got_prev.setdefault(ident, []).append(r.p)
        got_last.setdefault(ident, []).append(r.lb)
        got_run.setdefault(ident, []).append(r.s)
    assert len(out) == len(rows)
    for ident in prev:
        assert sorted(got_prev[ident], key=repr) == sorted(prev[ident], key=repr)
        assert sorted(got_last[ident], key=repr) == sorted(last[ident], key=repr)
        assert sorted(got_run[ident]) == sorted(run[ident])


def test_bucket_width_does_not_change_results(spark):
    rows = _rows(800, seed=3)
    df = spark.createDataFrame(rows, "k long, t timestamp, o int, v int")

    def go(width):
        res = scan_sequences(df, ["k"], ["t", "o", "v"], time_col="t", bucket_seconds=width,
                             previous={"p": F.col("v")})
        return sorted(((r.k, r.t, r.o, r.v, r.p) for r in res.collect()), key=repr)

    assert go(60) == go(10**9)


def test_reverse_scan_with_sliced_buckets(spark):
    rows = [(1, BASE + dt.timedelta(seconds=s), 0, s) for s in (0, 1, 1, 2, 40, 41, 3599, 3600)]
    df = spark.createDataFrame(rows, "k long, t timestamp, o int, v int")
    out = scan_sequences(df, ["k"], ["t", "o", "v"], time_col="t", previous={"nxt": F.col("v")},
                         reverse=True, bucket_seconds=3600, max_bucket_rows=2)
    assert sorted((r.v, r.nxt) for r in out.collect()) == [
        (0, 1), (1, 1), (1, 2), (2, 40), (40, 41), (41, 3599), (3599, 3600), (3600, None)]


def test_reverse_scan_gives_next_row(spark):
    rows = [(1, BASE + dt.timedelta(hours=h), 0, h) for h in (0, 5, 30, 31)]
    df = spark.createDataFrame(rows, "k long, t timestamp, o int, v int")
    out = scan_sequences(df, ["k"], ["t", "o"], time_col="t", previous={"nxt": F.col("v")},
                         reverse=True, bucket_seconds=3600)
    assert sorted((r.v, r.nxt) for r in out.collect()) == [(0, 5), (5, 30), (30, 31), (31, None)]
