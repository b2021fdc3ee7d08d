"""Group the spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A
rare word next to a much more frequent one is taken for a variant of it. Near words are found
with k-d trees over letter counts, one set of trees for each length: the upper part of the
trees deals the words to shards, the lower part is grown in each shard. A word is sent to
every shard that can hold a near word, and only the letters of words in the boxes that its
counts reach are compared, in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.llm.letter_tree import LetterTree, grow, letter_codes, letter_counts
from gateflow.llm.working import stored

#: Anything that separates words: all but Latin letters with and without accents.
NOT_A_LETTER = "[^A-Za-zÀ-ÿ]+"
#: About so many words are kept in one shard; about so many are read to lay the shards out.
SHARD, SAMPLE = 20_000, 50_000
#: Words in a leaf of a shard's tree, and pairs of words compared together.
LEAF, COMPARED = 8, 1 << 18
#: Bytes of text that are split into words together; bounds a worker's memory.
SPLIT_BYTES = 1 << 21

#: Letters added to and taken from a word to make one longer by -1, 0 or 1.
EDITS = {-1: (0, 1), 0: (1, 1), 1: (1, 0)}


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in arrays of bounded size; a longer text is alone in one."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + SPLIT_BYTES, "right")))
        yield texts[first:last]
        first = last


def count_words(docs: DataFrame, text_col: str = "text", letters: int = 6,
                times: int = 5) -> DataFrame:
    """The words (``word``, ``n``) with so many letters and occurrences in all texts.

    A to Z are lower-cased. Null texts have no words. Each task sums up slices of its texts
    before the words are shuffled.
    """
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                words = pc.ascii_lower(pc.split_pattern_regex(texts, NOT_A_LETTER).flatten())
                words = words.filter(pc.greater_equal(pc.utf8_length(words), letters))
                found = words.value_counts()
                yield pa.RecordBatch.from_arrays(list(found.flatten()), ["word", "n"])

    return (docs.select(text_col).mapInArrow(split, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= times))


def near(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by exactly one edit; right is at least as long."""
    if left.shape[1] == right.shape[1]:
        return (left != right).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(left == right[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((left == right[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= left.shape[1]


def near_pairs(words: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of near words, the first among ``words``, the second among ``held``.

    Each of the two has words of one length; the lengths differ by one at most.
    """
    tree, home = grow(letter_counts(held), LEAF)
    members = np.argsort(home, kind="stable")
    begins = np.searchsorted(home[members], np.arange(tree.leaves + 1))
    for found, leaf in tree.reached(letter_counts(words),
                                    *EDITS[held.shape[1] - words.shape[1]]):
        sizes = begins[leaf + 1] - begins[leaf]
        ends = np.cumsum(sizes)
        for first in range(0, int(sizes.sum()), COMPARED):
            pair = np.arange(first, min(first + COMPARED, ends[-1]))
            box = np.searchsorted(ends, pair, "right")
            one, other = found[box], members[begins[leaf[box]] + pair - ends[box] + sizes[box]]
            both = words[one], held[other]
            ok = near(*(both if words.shape[1] <= held.shape[1] else both[::-1]))
            yield one[ok], other[ok]


def by_length(words: pd.Series) -> dict[int, np.ndarray]:
    """The places of the words of each length."""
    return words.groupby(words.str.len()).indices


def match_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """For the words sent to a shard, how many near words it holds and the most frequent one.

    Words that the shard itself holds have a ``home`` of true and always get a row.
    """
    rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    held = rows.index[rows["home"]].to_numpy()
    count = np.zeros(len(rows), np.int64)
    best = np.full(len(rows), len(rows))
    asking = by_length(rows["word"])
    codes = {length: letter_codes(rows["word"].iloc[places].tolist())
             for length, places in asking.items()}
    for length, places in asking.items():
        home = np.isin(places, held)
        if not home.any():
            continue
        for other in set(asking) & {length - 1, length, length + 1}:
            for one, two in near_pairs(codes[other], codes[length][home]):
                one, two = asking[other][one], places[home][two]
                count += np.bincount(one, minlength=len(rows))
                np.minimum.at(best, one, two)  # rows are sorted by frequency
    known = np.append(rows["word"].to_numpy(object), None)
    rows = rows.assign(n_near=count, near_n=np.append(rows["n"], 0)[best], near=known[best],
                       n=rows["n"].where(rows["home"]))
    return rows.loc[rows["home"] | (count > 0), ["word", "n", "n_near", "near_n", "near"]]


def lay_out(words: DataFrame, total: int) -> dict[int, tuple[LetterTree, int]]:
    """For each length the tree whose leaves are its shards, and its first shard's number."""
    share = min(1.0, SAMPLE / max(1, total))
    some = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < share * (1 << 20))
    some = pd.Series([row.word for row in some.select("word").collect()], dtype=object)
    trees, shards = {}, 0
    for length, places in by_length(some).items():
        tree, _ = grow(letter_counts(letter_codes(some.iloc[places].tolist())),
                       max(1, round(SHARD * share)))
        trees[length] = tree, shards
        shards += tree.leaves
    return trees


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """For each word its more frequent spelling, if it has one.

    ``words`` has the distinct words (``word``) and how often each occurs (``n``); rows with a
    null are passed over. Columns: ``word``; ``n``; ``n_near``, the number of near words;
    ``form``, the most frequent near word if it occurs at least ``factor`` times as often
    (of equals the one that sorts first by code points), and its ``form_n``; ``root``, where
    following the forms ends, the word itself if it has none. An empty table gives an empty
    one. Words of any length are compared whole.
    """
    words = stored(words.select("word", F.col("n").cast("long").alias("n")).dropna(), "words")
    trees = lay_out(words, words.count())

    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, places in by_length(batch["word"]).items():
                rows = batch.iloc[places]
                counts = letter_counts(letter_codes(rows["word"].tolist()))
                for change, edits in EDITS.items():
                    if length + change not in trees:  # too rare to be met in the sample
                        yield rows.assign(shard=-1 - (length + change) % SAMPLE, home=not change)
                        continue
                    tree, first = trees[length + change]
                    own = np.full(len(rows), -1)
                    if not change:
                        for at, leaf in tree.reached(counts, 0, 0):
                            own[at] = leaf
                    for at, leaf in tree.reached(counts, *edits):
                        yield rows.iloc[at].assign(shard=first + leaf, home=own[at] == leaf)

    partial = (
        words.mapInPandas(deal, "word string, n long, shard long, home boolean")
        .groupBy("shard").applyInPandas(
            match_shard, "word string, n double, n_near long, near_n long, near string"))
    nearest = F.min(F.when(F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near")))
    found = partial.groupBy("word").agg(
        F.max("n").cast("long").alias("n"), F.sum("n_near").alias("n_near"),
        nearest.alias("nearest"))
    form_n = -F.col("nearest.col1")
    formed = F.col("nearest").isNotNull() & (form_n >= factor * F.col("n"))
    found = stored(found.select(
        "word", "n", "n_near", F.when(formed, F.col("nearest.near")).alias("form"),
        F.when(formed, form_n).alias("form_n")), "forms")
    return found.join(follow(found.where("form is not null")), "word", "left").withColumn(
        "root", F.coalesce("root", "word"))


def follow(forms: DataFrame) -> DataFrame:
    """Where the forms of each word end (``word``, ``root``).

    Every step doubles the length of the way that is known; frequencies grow along it, so it
    is short and has no loop.
    """
    ways = forms.select("word", F.col("form").alias("root"))
    while True:
        ways = stored(ways, "roots")
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ways.join(onward, "root", "left_semi").isEmpty():
            return ways
        ways = ways.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"))
