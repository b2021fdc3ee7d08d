"""Near-duplicate detection with Order MinHash and banded alignment.

A text's five-word shingles are labelled by occurrence, so that a repeated one counts each
time. A sketch takes the few shingles that a random order puts first and keeps them in the
order of the text; texts of small edit distance agree on some of their sketches. Texts
that share a sketch are candidates, and an alignment of their shingles within a band
decides. Groups are the connected components of confirmed links.

Texts that share a sketch make a bucket. Each text is compared with the best connected one
of its bucket, the likely original, which finds most links. Then all pairs that share a
bucket but no group yet are compared, too.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.bloom import split_by_key
from gateflow.llm.components import components
from gateflow.llm.exact_dedup import text_hash
from gateflow.llm.working import remembered, stored

#: Words in a shingle, and the least share of common shingles of near duplicates.
SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Sketches of a text and shingles in each: of texts at the least similarity, about one
#: pair in a million shares no sketch.
SKETCHES = 20
SKETCH_SHINGLES = 3
#: Shingles of the texts that a block compares with each other, on either side.
BLOCK_SHINGLES = 1 << 17
#: Counters in a text's profile.
PROFILE = 256

_SEEDS = np.random.default_rng(7_919).integers(1, 2**63, SKETCHES, np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


class WordHashes(dict):
    """64-bit hashes of the words a worker has met."""

    def __missing__(self, word: str) -> int:
        if len(self) > 1 << 18:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> _SHIFT)) * _STEP
    return values ^ (values >> _SHIFT)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the labelled shingles in text order; a shorter text is one shingle."""
    words = (text or "").lower().split()
    hashes = np.fromiter(map(remembered(WordHashes).__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return hashes
    found = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        found = mixed(found + hashes[k:k + len(found)])
    order = np.argsort(found, kind="stable")
    ranked = found[order]
    places = np.arange(len(found))
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], places, 0))
    labels = np.empty(len(found), np.uint64)
    labels[order] = places - first
    return mixed(found + labels * _STEP)


def sketches(found: np.ndarray) -> np.ndarray:
    """One number for each sketch: its shingles in text order."""
    size = min(SKETCH_SHINGLES, len(found))
    if not size:
        return np.zeros(0, np.int64)
    ranks = mixed(found[None, :] ^ _SEEDS[:, None]) * _SEEDS[:, None]
    chosen = np.argpartition(ranks, size - 1, axis=1)[:, :size]
    chosen.sort(axis=1)
    sketch = _SEEDS.copy()
    for k in range(size):
        sketch = mixed(sketch + found[chosen[:, k]])
    return sketch.view(np.int64)


def longest_rising(values: list[int]) -> int:
    """Length of the longest strictly rising subsequence."""
    ends: list[int] = []
    for value in values:
        at = bisect_left(ends, value)
        ends[at:at + 1] = [value]
    return len(ends)


def alignment_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of shingles that an alignment within the band matches, of those in either text.

    The band is as wide as two texts of the least similarity can drift apart.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - SIMILARITY) * (len(a) + len(b))
    near = np.abs(at_a - at_b) <= band
    at_b = at_b[near][np.argsort(at_a[near])]
    common = len(at_b)
    if common >= SIMILARITY * max(len(a), len(b)) and (np.diff(at_b) < 0).any():
        common = longest_rising(at_b.tolist())
    return common / (len(a) + len(b) - common)


def sketch_batches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([(len(one), sketches(one)) for one in map(shingles, batch)],
                           columns=["shingles", "sketches"])


def compare_batches(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for left, right in pairs:
        yield pd.Series([alignment_similarity(shingles(a), shingles(b))
                         for a, b in zip(left, right)], dtype="float64")


def sketch_text(text: Column | str) -> Column:
    """Struct of the number of ``shingles`` and the ``sketches`` of each text."""
    return F.pandas_udf(sketch_batches, "shingles int, sketches array<long>")(text)


def text_similarity(left: Column | str, right: Column | str) -> Column:
    """Similarity of two texts by alignment, from 0 to 1."""
    return F.pandas_udf(compare_batches, "double")(left, right)


def profiles(found: list[np.ndarray]) -> np.ndarray:
    """How many shingles of each text fall to each counter.

    Two profiles differ by no more than the shingles that only one of the texts has.
    """
    return np.array([np.bincount((one % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE)
                     for one in found], np.int32)


def link_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links of a block's asking texts to its texts of other classes.

    Texts that a link has joined are of one class from then on.
    """
    rows = rows.sort_values("asks", ascending=False, kind="stable")
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy().copy()
    found = [shingles(text) for text in rows["text"]]
    sizes, counts = np.array([len(one) for one in found]), profiles(found)
    links = []
    for k in range(int(rows["asks"].sum())):
        others = k + 1 + np.flatnonzero(labels[k + 1:] != labels[k])
        apart = np.abs(counts[others] - counts[k]).sum(axis=1)
        most = (1 - SIMILARITY) / (1 + SIMILARITY) * (sizes[others] + sizes[k])
        for other in others[apart <= most + 1e-6].tolist():
            if labels[other] != labels[k] and (
                    alignment_similarity(found[k], found[other]) >= SIMILARITY):
                links.append((max(ids[k], ids[other]), min(ids[k], ids[other])))
                labels[labels == labels[other]] = labels[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def by_length(buckets: DataFrame) -> DataFrame:
    """The buckets parted by text length; near duplicates still share one.

    Lengths of near duplicates differ by less than a step, and each text is in the parts of
    two steps.
    """
    step = F.floor(F.log("size") / (-1.01 * math.log(SIMILARITY)))
    parts = buckets.withColumn("step", F.explode(F.array(step, step + 1)))
    return parts.select(F.xxhash64("bucket", "step").alias("bucket"), "id", "size")


def neighbours(buckets: DataFrame) -> DataFrame:
    """For each hub (``hub``) the other texts of its buckets (``id``, ``size``).

    The hub of a bucket is the text that has most company in all buckets: the original of
    many copies shares more sketches with them than they do with each other. Two texts of a
    bucket are both neighbours of its hub, or one is the hub.
    """
    counted = stored(buckets.groupBy("bucket").agg(F.count("*").alias("count"))
                     .where("count > 1"), "bucket-counts")
    shared = stored(buckets.join(counted, "bucket"), "parted-buckets")
    company = shared.groupBy("id").agg(F.sum("count").alias("company"))
    hubs = stored(shared.join(company, "id").groupBy("bucket").agg(
        F.min(F.struct(-F.col("company"), "id")).alias("hub")), "hubs")
    return (shared.join(hubs, "bucket").where(F.col("id") != F.col("hub.id"))
            .select(F.col("hub.id").alias("hub"), "id", "size").distinct())


def remaining_links(near: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed links between neighbours of one hub that are of different classes.

    ``near`` has columns ``hub``, ``id``, ``size`` and ``label``, the class. All texts
    outside a hub's largest class ask all its other neighbours. Both sides are dealt to
    blocks of bounded size, so that a large group is spread over many tasks, and only
    confirmed links leave a task.
    """
    classes = near.groupBy("hub", "label").agg(F.sum("size").alias("size"))
    mixed_hubs = stored(
        classes.groupBy("hub").agg(
            F.sum("size").alias("total"), F.max(F.struct("size", "label")).alias("main"),
            F.count("*").alias("classes"))
        .where("classes > 1").select(
            "hub", F.col("main.label").alias("main"),
            F.ceil(F.col("total") / BLOCK_SHINGLES).alias("cells"),
            F.ceil((F.col("total") - F.col("main.size")) / BLOCK_SHINGLES).alias("ask_cells")),
        "mixed-hubs")
    members = stored(
        near.join(mixed_hubs, "hub").select(
            "hub", "id", "label", "cells", "ask_cells",
            (F.col("label") != F.col("main")).alias("asks"),
            F.pmod(F.xxhash64("id"), "cells").alias("cell"),
            F.pmod(F.xxhash64("id", F.lit("asks")), "ask_cells").alias("ask_cell")),
        "mixed-neighbours")
    named, _ = split_by_key(texts, members.select("id"), "id")
    read = members.join(named, "id")
    asking = read.where("asks").withColumn(
        "cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
    asked = (
        read.withColumn("asker", F.explode(F.sequence(F.lit(0), F.col("ask_cells") - 1)))
        .where("not asks or asker != ask_cell")
        .withColumns({"ask_cell": F.col("asker"), "asks": F.lit(False)}))
    columns = ["hub", "cell", "ask_cell", "id", "label", "asks", "text"]
    return (
        asking.select(columns).union(asked.select(columns))
        .groupBy("hub", "cell", "ask_cell").applyInPandas(link_block, "a long, b long")
        .distinct()
    )


def confirmed(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The links whose texts (``id``, ``text``) are similar enough.

    Only texts that a link names are shuffled; a Bloom filter holds back most others.
    """
    ends = links.select(F.col("a").alias("id")).union(links.select("b"))
    named, _ = split_by_key(texts, ends, "id")
    left = named.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = named.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return (
        links.join(left, "a").join(right, "b")
        .where(text_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row: id, ``class_id`` (the smallest id of its group) and ``links``.

    Two texts are linked if their alignment matches at least four fifths of their five-word
    shingles, lower case and split at white space; groups are connected components.
    ``links`` counts the confirmed links of the row's text to different texts. Equal texts
    always share a group; null and empty texts are equal. Texts of fewer than five words
    are compared whole. Ids must be integers; rows with a null id are left out, and other
    columns are not read.

    Every pair of texts that shares a sketch is compared unless other links join it already.
    A group around an original takes work in proportion to its texts; only different texts
    that share a sketch without being near duplicates are compared pair by pair.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        "id is not null")
    read = stored(texts.select("id", text_hash("text").alias("hash"),
                               sketch_text("text").alias("found")), "sketches")
    # one row for each different text, under its smallest id
    different = stored(read.groupBy("hash").agg(
        F.min("id").alias("id"), F.min("found.shingles").alias("size"),
        F.min("found.sketches").alias("sketches")), "different-texts")
    entries = different.select("id", "size", F.posexplode("sketches").alias("turn", "sketch"))
    entries = entries.select("id", "size", F.xxhash64("turn", "sketch").alias("bucket"))
    shared = stored(entries.groupBy("bucket").count().where("count > 1").select("bucket"),
                    "shared-buckets")
    near = stored(neighbours(stored(by_length(entries.join(shared, "bucket")), "buckets")),
                  "neighbours")
    to_hubs = stored(confirmed(near.select(F.greatest("hub", "id").alias("a"),
                                           F.least("hub", "id").alias("b")).distinct(), texts),
                     "confirmed")
    classes = near.join(components(to_hubs), "id", "left").withColumn(
        "label", F.coalesce("label", "id"))
    others = stored(remaining_links(stored(classes, "labelled"), texts), "confirmed")
    confirmed_links = to_hubs.union(others)
    labels = components(confirmed_links)
    degrees = confirmed_links.select(F.explode(F.array("a", "b")).alias("id")).groupBy(
        "id").agg(F.count("*").alias("links"))
    classes = stored(
        different.select("hash", "id").join(labels, "id", "left").join(degrees, "id", "left")
        .select("hash", F.coalesce("label", "id").alias("class_id"),
                F.coalesce("links", F.lit(0)).cast("long").alias("links")), "classes")
    return read.select("id", "hash").join(classes, "hash").select(
        F.col("id").alias(id_col), "class_id", "links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The documents with their own columns, one text of each group of near duplicates.

    The row with the smallest id stays. Rows with a null id stay, too. Only rows that are
    likely to go are shuffled.
    """
    gone = stored(near_duplicates(docs, id_col, text_col).where(F.col(id_col) != F.col("class_id"))
                  .select(id_col), "near-duplicates")
    suspects, others = split_by_key(docs, gone, id_col)
    return others.unionByName(suspects.join(gone, id_col, "left_anti")).select(*docs.columns)
