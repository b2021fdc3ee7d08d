"""The gate network: vessel movements from one crossing to the next, and gate ranks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.operators.gates import small_dimension
from gateflow.operators.sequences import scan_sequences

DAMPING = 0.85


def gate_transitions(events: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    """Consecutive crossing pairs of each vessel aggregated into gate-to-gate links.

    Ids flagged as shared by many transponders are removed first (anti join; the
    flagged set is broadcast when a bounded count shows it small).
    """
    clean = events.join(small_dimension(flagged_ids.select("mmsi")), "mmsi", "left_anti")
    seq = scan_sequences(
        clean.select("mmsi", "timestamp", "gate", "direction"),
        ["mmsi"], ["timestamp", "gate", "direction"], time_col="timestamp",
        previous={"from_gate": F.col("gate"), "_from_t": F.col("timestamp")},
        has_previous="_has_prev",
    )
    pairs = seq.where(F.col("_has_prev")).select(
        "from_gate", F.col("gate").alias("to_gate"), "mmsi",
        ((F.unix_seconds("timestamp") - F.unix_seconds("_from_t")) / 3600.0).alias("_hours"),
    )
    return pairs.groupBy("from_gate", "to_gate").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("mmsi").alias("vessels"),
        F.avg("_hours").alias("mean_hours"),
    )


def _mixing_weights(products: np.ndarray) -> np.ndarray:
    """How to mix successive vectors so that the next step changes the mix least.

    ``products`` holds the dot products of the changes between successive vectors. The
    weights add up to 1; there is one for each change's earlier vector.
    """
    steps = len(products)
    turn = np.diff(np.eye(steps), axis=0)
    shift = np.linalg.lstsq(turn @ products @ turn.T, -turn @ products[0], rcond=1e-14)[0]
    return np.eye(steps)[0] + shift @ turn


def gate_rank(gate_names: DataFrame, transitions: DataFrame, damping: float = DAMPING,
              tolerance: float = 1e-11, steps: int = 6, max_rounds: int = 100) -> DataFrame:
    """PageRank of the registered gates over the transition network (self-links excluded).

    A gate passes ``damping`` of its rank on along its outgoing links, by their weights; a
    gate without any spreads it evenly. Even shares only scale the result, so the vector
    ``x = 1 + damping * x P`` is solved without them and divided by its sum at the end.

    Links and ranks stay on the cluster, however many there are. Every step is a join of
    the links with the current vector and a sum per gate, combined before its shuffle.
    After ``steps`` steps the vectors are mixed so that little change remains, which
    takes far fewer steps than plain iteration. Only the ``steps`` x ``steps`` dot
    products of the changes, and their size, reach the driver. Each vector is
    checkpointed, so a lost executor costs one step at most. Raises ``ArithmeticError``
    if the change is not below ``tolerance`` of the sum after ``max_rounds`` rounds.
    """
    names = gate_names.select(F.col("name").alias("gate")).distinct().checkpoint()
    known = transitions.where("from_gate != to_gate")
    for end in ("from_gate", "to_gate"):
        known = known.join(names.withColumnRenamed("gate", end), end, "left_semi")
    links = known.groupBy("from_gate", "to_gate").agg(
        F.sum("transitions").cast("double").alias("weight")).checkpoint()
    totals = links.groupBy("from_gate").agg(F.sum("weight").alias("total"))
    shares = links.join(totals, "from_gate").select(
        "from_gate", F.col("to_gate").alias("gate"),
        (F.lit(damping) * F.col("weight") / F.col("total")).alias("share")).checkpoint()

    changes = [F.col("x")[k + 1] - F.col("x")[k] for k in range(steps)]
    pairs = [(i, j) for i in range(steps) for j in range(i, steps)]
    start = F.lit(1.0)
    ranks = names
    for _ in range(max_rounds):
        ranks = ranks.select("gate", F.array(start).alias("x"))
        for _ in range(steps):
            passed = (
                shares.join(ranks.select(F.col("gate").alias("from_gate"),
                                         F.element_at("x", -1).alias("rank")), "from_gate")
                .groupBy("gate").agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
            )
            ranks = ranks.join(passed, "gate", "left").select("gate", F.concat(
                "x", F.array(1 + F.coalesce("passed", F.lit(0.0)))).alias("x")).checkpoint()
        total, change, *found = ranks.agg(
            F.sum(F.element_at("x", -1)), F.sum(F.abs(changes[-1])),
            *[F.sum(changes[i] * changes[j]) for i, j in pairs]).first()
        if total is None or change <= tolerance * total:
            return ranks.select("gate", (F.element_at("x", -1) / F.lit(total)).alias("rank"))
        products = np.zeros((steps, steps))
        for (i, j), value in zip(pairs, found):
            products[i, j] = products[j, i] = value
        # mixing the vectors after each change leaves one step less to go
        start = sum(F.lit(float(w)) * F.col("x")[k + 1]
                    for k, w in enumerate(_mixing_weights(products)))
    raise ArithmeticError(f"gate ranks still change by {change / total:.1e} of their sum")
