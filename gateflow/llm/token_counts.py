"""Count the byte-level BPE tokens of texts without producing token ids.

Each word starts as single-byte symbols in a linked list. A heap holds the adjacent pairs
that have a merge rule; the lowest-ranked pair is popped and joined until none is left.
The count is the number of initial symbols minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.pretokens import pieces, space_chunks

#: Words whose counts each Python worker remembers (least recently used ones go first).
REMEMBERED_WORDS = 1 << 18


def printable_bytes() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte, and that byte.

    Printable bytes stand for themselves; the others take characters from U+0100 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


#: Bits that hold a symbol's number, and those that hold a place in a word.
_SYMBOL, _PLACE = 20, 32


def merge_rules(vocabulary: str) -> dict[int, tuple[int, int]]:
    """From the JSON text of a byte-level BPE tokenizer: pair -> (rank, merged symbol).

    Symbols are numbered, bytes first; a pair is both numbers in one integer, and the rank
    is shifted so that a place in a word fits below it.
    """
    symbols = printable_bytes()
    rules = {}
    for rank, rule in enumerate(json.loads(vocabulary)["model"]["merges"]):
        left, right = rule.split(" ") if isinstance(rule, str) else rule
        merged = symbols.setdefault(left + right, 256 + rank)
        rules[symbols[left] << _SYMBOL | symbols[right]] = rank << _PLACE, merged
    return rules


def count_merged(word: bytes, rules: dict[int, tuple[int, int]]) -> int:
    """Tokens that one word ends up with."""
    find = rules.get
    symbols = list(word)
    heap = [rule[0] | at for at, (left, right) in enumerate(pairwise(symbols))
            if (rule := find(left << _SYMBOL | right))]
    count = size = len(symbols)
    if not heap:
        return count
    heapq.heapify(heap)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    symbols.append(-1)
    while heap:
        lowest = heapq.heappop(heap)
        at = lowest & ((1 << _PLACE) - 1)
        gone = after[at]
        if symbols[at] < 0 or symbols[gone] < 0:
            continue
        rule = find(symbols[at] << _SYMBOL | symbols[gone])
        if rule is None or rule[0] | at != lowest:
            continue  # one of the two was merged since
        merged = symbols[at] = rule[1]
        symbols[gone] = -1
        count -= 1
        following = after[at] = after[gone]
        if following < size:
            before[following] = at
            if rule := find(merged << _SYMBOL | symbols[following]):
                heapq.heappush(heap, rule[0] | at)
        if (previous := before[at]) >= 0:
            if rule := find(symbols[previous] << _SYMBOL | merged):
                heapq.heappush(heap, rule[0] | previous)
    return count


class TokenCounter:
    """Counts tokens of whole texts; it remembers the words it has met."""

    def __init__(self, vocabulary: str):
        rules = merge_rules(vocabulary)
        special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

        @lru_cache(REMEMBERED_WORDS)
        def of_piece(piece: str) -> int:
            return count_merged(piece.encode(), rules)

        @lru_cache(REMEMBERED_WORDS)
        def after_space(chunk: str) -> int:
            return sum(map(of_piece, pieces(" " + chunk)))

        self.of_piece, self.after_space = of_piece, after_space

    def plain(self, text: str) -> int:
        """Tokens of a text without special tokens."""
        chunks = space_chunks(text)
        if chunks is None:
            return sum(map(self.of_piece, pieces(text)))
        first = sum(map(self.of_piece, pieces(chunks[0])))
        return first + sum(map(self.after_space, chunks[1:]))

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if self.special is None:
            return self.plain(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain, parts))


@cache
def counter_for(vocabulary: str) -> TokenCounter:
    """One counter per worker process, so that later tasks know the words of earlier ones."""
    return TokenCounter(vocabulary)


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Number of tokens of each text (long); null and empty texts have 0.

    ``vocabulary_path`` is the JSON file of a byte-level BPE tokenizer. It is read once,
    where the query is built; executors need no access to it. Special tokens written
    out in a text count as one token each, as the tokenizer treats them by default.
    """
    vocabulary = Path(vocabulary_path).read_text(encoding="utf-8")

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = counter_for(vocabulary)
        for batch in texts:
            yield pd.Series([counter(t) for t in batch], dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, vocabulary_path: str, limit: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null text counts as empty. Repeated rows and null ids are kept as they come; other
    columns are not read, so their names can't clash. An empty table gives an empty one.
    """
    return docs.select(
        F.col(id_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col(text_col), vocabulary_path).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
