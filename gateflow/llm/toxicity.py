"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over the terms that mostly toxic examples have. A text's
nearest examples are those with the largest cosine, found exactly with an inverted index
whose postings are cut into blocks: every term knows its largest weight in each block, the
sum of these bounds a block's cosines, and blocks are read in falling order of that bound
until no other can hold a nearer example. The neighbours vote, each with a weight that falls
with its distance; those that the score rests on are returned as evidence.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.working import stored

#: About so many labelled texts are learned from; a larger table is sampled by text hash.
EXAMPLES = 20_000
#: Most terms in the vectors.
TERMS = 1000
#: Hashes by which copies among the examples are found.
SKETCHES = 4
#: Neighbours that vote, and examples in a block of the index.
NEIGHBOURS, BLOCK = 15, 512
#: Added to squared distances, so that equal texts have a finite vote.
SOFTENING = 0.05

WORD = r"[^\W\d_]+"


class Examples(NamedTuple):
    """Labelled examples as bags of terms, and how many there were to choose terms from."""

    ids: list[int]
    toxic: list[int]
    terms: list[list[str]]
    #: Natural logarithm of examples per example with the term.
    rarity: dict[str, float]


def evidence(toxic_with: Column, all_with: Column, toxic: int, total: int) -> Column:
    """Log-likelihood ratio of a term and toxicity; 0 unless most texts with it are toxic."""
    def part(seen: Column, share: float) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / share)).otherwise(0.0)

    ratio = sum(
        (part(seen, share) for seen, share in (
            (toxic_with, all_with * (toxic / total)),
            (all_with - toxic_with, all_with * (1 - toxic / total)),
            (toxic - toxic_with, (total - all_with) * (toxic / total)),
            (total - toxic - all_with + toxic_with, (total - all_with) * (1 - toxic / total)))),
        F.lit(0.0))
    return F.when(2 * toxic_with > all_with, ratio).otherwise(0.0)


def learn_examples(labelled: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", examples: int = EXAMPLES) -> Examples:
    """Choose terms and examples from texts labelled 1 (toxic) or 0.

    Rows with a null text or label are passed over. Texts that share their least hash of two
    neighbouring words are mostly copies; one of them stands for all, so that a text with
    many copies doesn't make its words look telling. That is done with ``SKETCHES`` hashes
    in turn, as each misses some copies. Only the chosen terms of about ``examples`` texts
    reach the caller. Without labelled rows there are no examples.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                           F.col(label_col).cast("int").alias("toxic")).dropna()
    share = min(1.0, examples / max(1, rows.count()))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    chosen = (
        rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
        .select(F.xxhash64("text").alias("order"), "id", "toxic", words.alias("words"))
        .where(F.size("words") > 0))
    for sketch in range(SKETCHES):
        neighbours = F.zip_with(
            "words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
            lambda word, following: F.xxhash64(F.lit(sketch), word, following))
        chosen = (chosen.groupBy(F.array_min(neighbours).alias("copies"))
                  .agg(F.min(F.struct("order", "id", "toxic", "words")).alias("one"))
                  .select("one.*"))
    chosen = stored(chosen, "labelled-examples")
    total, toxic = chosen.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not total:
        return Examples([], [], [], {})
    telling = (
        chosen.select("toxic", F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
        .withColumn("evidence", evidence(F.col("toxic"), F.col("all"), toxic, total))
        .where(F.col("evidence") >= 4 + 2 * log(total))  # more texts try more words
        .orderBy(F.desc("evidence"), "term").limit(TERMS).collect())
    rarity = {row.term: log(total / row.all) + 1 for row in telling}
    held = chosen.select("id", "toxic", F.filter(
        "words", lambda word: word.isin(*rarity)).alias("terms")).orderBy("id").collect()
    return Examples([row.id for row in held], [row.toxic for row in held],
                    [row.terms for row in held], rarity)


class BlockIndex:
    """Finds the examples with the largest cosine to a bag of terms."""

    def __init__(self, examples: Examples):
        self.rarity = examples.rarity
        vectors = [self.vector(Counter(terms)) for terms in examples.terms]
        plain = [toxic for toxic, vector in zip(examples.toxic, vectors) if not vector]
        #: Share of toxic examples among those without any of the terms.
        self.base = (sum(plain) + 0.5) / (len(plain) + 10)
        # like vectors side by side, so that a block's largest weights are close to all others
        order = sorted((k for k, vector in enumerate(vectors) if vector),
                       key=lambda k: (sorted(vectors[k], key=vectors[k].get, reverse=True), k))
        self.ids = np.array([examples.ids[k] for k in order], np.int64)
        self.toxic = np.array([examples.toxic[k] for k in order], float)
        self.blocks = -(-len(order) // BLOCK)
        postings: dict[str, list[tuple[int, float]]] = {}
        for at, k in enumerate(order):
            for term, weight in vectors[k].items():
                postings.setdefault(term, []).append((at, weight))
        #: For each term its examples, their weights, where blocks begin, and largest weights.
        self.postings = {}
        for term, entries in postings.items():
            places, weights = map(np.array, zip(*entries))
            begins = np.searchsorted(places, np.arange(self.blocks + 1) * BLOCK)
            most = np.zeros(self.blocks)
            np.maximum.at(most, places // BLOCK, weights)
            self.postings[term] = places, weights, begins, most

    def vector(self, counts: Counter[str]) -> dict[str, float]:
        """The TF-IDF weights of a bag of terms, of length one."""
        weights = {term: (1 + log(n)) * self.rarity[term] for term, n in counts.items()}
        size = sum(weight ** 2 for weight in weights.values()) ** 0.5
        return {term: weight / size for term, weight in weights.items()}

    def nearest(self, query: dict[str, float], count: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """Cosine and place of the nearest examples; of equal ones the first places."""
        lists = [(weight, *self.postings[term]) for term, weight in query.items()
                 if term in self.postings]
        bounds = sum((weight * most for weight, *_, most in lists), np.zeros(self.blocks))
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if not bounds[block] or len(best) == count and bounds[block] < best[0][0] - 1e-9:
                break
            cosines = np.zeros(BLOCK)
            for weight, places, weights, begins, _ in lists:
                inside = slice(begins[block], begins[block + 1])
                cosines[places[inside] - block * BLOCK] += weight * weights[inside]
            for at in np.flatnonzero(cosines).tolist():
                # rounded, so that equal vectors tie whatever the order of their terms
                entry = round(float(cosines[at]), 12), -(block * BLOCK + at)
                if len(best) < count:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(cosine, -place) for cosine, place in sorted(best, reverse=True)]

    def judge(self, terms: Counter[str]) -> tuple[float, list[int]]:
        """The score of a bag of terms, and the examples on the side that won the vote."""
        found = self.nearest(self.vector(terms)) if terms else []
        votes = np.array([1 / (SOFTENING + 2 - 2 * cosine) for cosine, _ in found])
        places = np.array([place for _, place in found], int)
        toxic = self.toxic[places]
        score = float((self.base + votes @ toxic) / (1 + votes.sum()))
        return min(1.0, score), self.ids[places[(toxic > 0) == (score >= 0.5)]].tolist()


def score_toxicity(text: Column | str, examples: Examples) -> Column:
    """Struct of ``score`` (0 to 1) and ``evidence`` (ids of examples) for each text.

    Whole texts count, whatever their length. A text without any telling term, an empty or a
    null one gets the share of toxic examples among such texts, and no evidence.
    """
    @F.pandas_udf("score double, evidence array<long>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = BlockIndex(examples)
        words = re.compile(WORD).findall
        known = index.rarity

        @lru_cache(maxsize=1 << 14)  # most texts have few telling terms, and the same ones
        def judged(terms: tuple[tuple[str, int], ...]) -> tuple[float, list[int]]:
            return index.judge(Counter(dict(terms)))

        for batch in batches:
            found = []
            for one in batch:
                terms = Counter(word for word in words((one or "").lower()) if word in known)
                found.append(judged(tuple(sorted(terms.items()))))
            yield pd.DataFrame(found, columns=["score", "evidence"])

    return scores(text)
