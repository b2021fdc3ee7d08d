"""Gate ranks against an exact linear solve."""

from __future__ import annotations

import numpy as np

from gateflow.operators import network as N

GATES = ["a", "b", "c", "d", "e"]
# Made-up transition counts: a repeated pair, a self-link, a link to an unregistered
# gate, a gate with only incoming links (d) and one with no links at all (e).
LINKS = [
    ("a", "b", 3), ("a", "b", 2), ("a", "c", 1), ("b", "c", 4), ("c", "a", 2),
    ("c", "d", 1), ("b", "b", 7), ("c", "zz", 5), ("zz", "a", 9),
]


def exact_ranks(gates=GATES, links=LINKS, damping: float = N.DAMPING) -> dict[str, float]:
    n = len(gates)
    pos = {g: i for i, g in enumerate(gates)}
    w = np.zeros((n, n))
    for a, b, t in links:
        if a != b and a in pos and b in pos:
            w[pos[a], pos[b]] += t
    out = w.sum(axis=1)
    p = np.zeros((n, n))
    for i in range(n):
        p[i] = w[i] / out[i] if out[i] > 0 else 1.0 / n
    # r = (1 - d)/n + d·Pᵀr, with dangling rows spread evenly, solved directly.
    r = np.linalg.solve(np.eye(n) - damping * p.T, np.full(n, (1 - damping) / n))
    r = r / r.sum()
    return {g: float(r[pos[g]]) for g in gates}


def _inputs(spark):
    names = spark.createDataFrame([(g,) for g in GATES], "name string")
    links = spark.createDataFrame(LINKS, "from_gate string, to_gate string, transitions long")
    return names, links


def test_ranks_match_exact_solution(spark):
    got = {r["gate"]: r["rank"] for r in N.gate_rank(*_inputs(spark)).collect()}
    want = exact_ranks()
    assert set(got) == set(GATES)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for g in GATES:
        assert abs(got[g] - want[g]) < 1e-10, g


def test_many_gates_in_a_long_ring_and_a_hub(spark):
    """A ring mixes slowly, and a hub has links with every gate."""
    n = 300
    names = [f"g{i}" for i in range(n)]
    links = [(names[i], names[(i + 1) % n], 1 + i % 7) for i in range(n)]
    links += [(names[0], g, 1) for g in names[2:]] + [(g, names[0], 1) for g in names[1:-1:2]]
    got = {r["gate"]: r["rank"] for r in N.gate_rank(
        spark.createDataFrame([(g,) for g in names], "name string"),
        spark.createDataFrame(links, "from_gate string, to_gate string, transitions long")
    ).collect()}
    want = exact_ranks(names, links)
    assert max(abs(got[g] - want[g]) for g in names) < 1e-10


def test_ranks_without_any_link_are_equal(spark):
    names, links = _inputs(spark)
    got = N.gate_rank(names, links.where("transitions > 99")).collect()
    assert {r["rank"] for r in got} == {1 / len(GATES)}


def test_no_registered_gates_gives_no_rows(spark):
    names = spark.createDataFrame([], "name string")
    links = spark.createDataFrame([], "from_gate string, to_gate string, transitions long")
    assert N.gate_rank(names, links).count() == 0
