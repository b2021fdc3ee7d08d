"""Toxicity scores against a plain search, and on held-out texts."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest

from gateflow.llm import toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: the toxic ones hold made-up insults among ordinary words."""
    chosen = Random(8)
    plain = ["".join(chosen.choices("aeioubdlmnrst", k=5)) for _ in range(400)]
    rows = []
    for k in range(900):
        text = chosen.choices(plain, k=60)
        if toxic := k % 5 == 0:
            for _ in range(chosen.randint(1, 4)):
                text.insert(chosen.randrange(60), chosen.choice(["Grumpf!", "ZORK", "blarg,"]))
        rows.append((k, " ".join(text), int(toxic), "x"))
    rows += [(900 + k, rows[0][1], 1, "x") for k in range(50)]  # one text with many copies
    rows += [(950, None, 1, "x"), (951, "grumpf", None, "x"), (952, "", 0, "x"), (953, "!?", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")


def test_held_out_texts_are_told_apart(labelled):
    examples = toxicity.learn_examples(labelled.where("doc_id % 3 > 0 or doc_id >= 900"))
    assert set(examples.rarity) >= {"grumpf", "zork", "blarg"} and len(examples.rarity) < 15
    scored = labelled.where("doc_id % 3 = 0 and doc_id < 900").withColumn(
        "found", toxicity.score_toxicity("text", examples)).collect()
    right = [(row.found.score >= 0.5) == row.toxic for row in scored]
    assert len(right) == 300 and np.mean(right) > 0.97
    toxic = {row.doc_id for row in labelled.where("toxic = 1").collect()}
    assert all(set(row.found.evidence) <= toxic for row in scored if row.found.score >= 0.5)


def test_odd_texts_and_no_examples(labelled):
    odd = labelled.where("doc_id >= 950")
    examples = toxicity.learn_examples(labelled)
    found = {row.doc_id: row.found for row in
             odd.withColumn("found", toxicity.score_toxicity("text", examples)).collect()}
    assert found[950] == found[952] == found[953] and found[950].score < 0.1
    assert found[951].score > 0.8 and found[951].evidence
    nothing = toxicity.learn_examples(labelled.limit(0))
    scores = odd.select(toxicity.score_toxicity("text", nothing).alias("found")).collect()
    assert all(0 <= row.found.score < 0.5 and row.found.evidence == [] for row in scores)


def test_index_finds_the_nearest_examples():
    chosen = Random(9)
    rarity = {f"t{k}": chosen.uniform(1, 6) for k in range(30)}
    bags = [chosen.choices(list(rarity), k=chosen.randint(0, 5)) for _ in range(2000)]
    examples = toxicity.Examples(list(range(2000)), [0] * 2000, bags, rarity)
    index = toxicity.BlockIndex(examples)
    vectors = {k: index.vector(Counter(bag)) for k, bag in enumerate(bags)}
    for _ in range(50):
        query = index.vector(Counter(chosen.choices(list(rarity), k=4)))
        cosines = sorted((round(sum(w * query.get(t, 0) for t, w in v.items()), 9)
                          for v in vectors.values()), reverse=True)[:15]
        found = index.nearest(query)
        assert np.allclose([cosine for cosine, _ in found], cosines, atol=1e-8)
        for cosine, place in found:
            held = vectors[int(index.ids[place])]
            assert abs(sum(w * query.get(t, 0) for t, w in held.items()) - cosine) < 1e-9
