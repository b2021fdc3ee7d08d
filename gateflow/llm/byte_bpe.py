"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The words of a batch of texts are laid out side by side as byte symbols. An inverted
index leads from each merged token to the positions where its two halves are adjacent.
Tokens are taken in rank order; each one is applied at all its positions, and only the
neighbours of a merged position enter the index anew. Words repeat, so every worker
remembers the encoded form of those it has met and replays merges for unseen words only.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gateflow.llm.pretokens import pieces, space_chunks
from gateflow.llm.working import Recent, remembered

#: Encoded chunks that a Python worker adds before it forgets unused ones.
REMEMBERED_CHUNKS = 1 << 18
#: Words laid out side by side in one replay; bounds a worker's memory.
REPLAYED_WORDS = 20_000
#: Texts whose unseen words are replayed together.
REPLAYED_TEXTS = 500


def read_ranks(text: str) -> dict[bytes, int]:
    """Token bytes and their rank, from a rank file's lines ``base64 rank``."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(str.split, filter(None, text.splitlines()))}


#: Bits that hold a token's rank, and marks for the end of a word and a merged-away symbol.
_RANK, _END, _GONE = 20, -1, -2


def pair_ranks(ranks: dict[bytes, int]) -> dict[int, int]:
    """Rank of the token that two adjacent tokens make, by both ranks in one integer."""
    return {
        ranks[token[:cut]] << _RANK | ranks[token[cut:]]: rank
        for token, rank in ranks.items() for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }


def replay_merges(words: list[bytes], first: list[int], pairs: dict[int, int]) -> list[bytes]:
    """Ids of each word, as little-endian unsigned 32-bit integers.

    ``first`` gives the rank of every single byte, ``pairs`` comes from ``pair_ranks``.
    """
    find = pairs.get
    symbols = [symbol for word in words for symbol in (*map(first.__getitem__, word), _END)]
    after = list(range(1, len(symbols) + 1))
    before = list(range(-1, len(symbols) - 1))
    places: dict[int, list[int]] = defaultdict(list)
    for at, (left, right) in enumerate(pairwise(symbols)):
        if left >= 0 and right >= 0 and (rank := find(left << _RANK | right)) is not None:
            places[rank].append(at)
    waiting = list(places)
    heapq.heapify(waiting)

    while waiting:
        rank = heapq.heappop(waiting)
        found = sorted(places.pop(rank))
        for k, at in enumerate(found):
            left, gone = symbols[at], after[at]
            if left < 0 or symbols[gone] < 0 or find(left << _RANK | symbols[gone]) != rank:
                continue  # a neighbour was merged since
            symbols[at], symbols[gone] = rank, _GONE
            following = after[at] = after[gone]
            before[following] = at
            previous = before[at]
            lowest = rank
            if (right := symbols[following]) >= 0:
                if (new := find(rank << _RANK | right)) is not None:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(at)
                    lowest = min(lowest, new)
            if previous >= 0 and (left := symbols[previous]) >= 0:
                if (new := find(left << _RANK | rank)) is not None:
                    if new not in places:
                        heapq.heappush(waiting, new)
                    places[new].append(previous)
                    lowest = min(lowest, new)
            if lowest < rank and found[k + 1:]:  # that merge comes before the rest of this one
                places[rank] = found[k + 1:]
                heapq.heappush(waiting, rank)
                break

    left_over = np.array(symbols, np.int64)
    left_over = left_over[left_over != _GONE]
    ends = np.flatnonzero(left_over == _END)
    ids = left_over.astype("<u4").tobytes()
    return [ids[4 * begin:4 * end] for begin, end in zip([0, *(ends[:-1] + 1)], ends)]


class Encoder:
    """Encodes batches of texts; it remembers the chunks it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.first = [ranks[bytes([byte])] for byte in range(256)]
        self.pairs = pair_ranks(ranks)
        self.token = {rank: token for token, rank in ranks.items()}
        self.recent = Recent(REMEMBERED_CHUNKS)

    def learn(self, chunks: Iterable[str]) -> None:
        """Replay the merges of unseen chunks and remember their ids."""
        unseen = self.recent.unknown(set(chunks))
        for first in range(0, len(unseen), REPLAYED_WORDS):
            block = unseen[first:first + REPLAYED_WORDS]
            cut = [pieces(chunk) for chunk in block]
            words = self.recent.unknown({piece for found in cut for piece in found})
            known = self.recent.known
            known.update(zip(words, replay_merges(
                [word.encode() for word in words], self.first, self.pairs)))
            for chunk, found in zip(block, cut):
                if len(found) != 1:
                    known[chunk] = b"".join(map(known.__getitem__, found))

    def chunks(self, text: str | None) -> list[str]:
        if not text:
            return []
        cut = space_chunks(text)
        if cut is None:
            return pieces(text)
        return [cut[0], *[" " + chunk for chunk in cut[1:]]]

    def batch(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for block in batched(texts, REPLAYED_TEXTS):
            self.recent.forget()
            cut = [self.chunks(text) for text in block]
            self.learn(chunk for found in cut for chunk in found)
            for found in cut:
                yield b"".join(map(self.recent.known.__getitem__, found))

    def text(self, ids: bytes | None) -> bytes | None:
        """The bytes that a text's ids stand for."""
        if ids is None:
            return None
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder_for(rank_lines: str) -> Encoder:
    """An encoder for a rank file's lines; see ``remembered``."""
    return Encoder(read_ranks(rank_lines))


def encode(text: Column | str, rank_path: str) -> Column:
    """Token ids of each text, as binary little-endian unsigned 32-bit integers.

    ``rank_path`` is a file of lines ``base64 rank``, read where the query is built.
    Strings that look like special tokens are ordinary text. A null text is encoded as
    an empty one.
    """
    lines = Path(rank_path).read_text(encoding="ascii")

    @F.pandas_udf("binary")
    def ids(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = remembered(encoder_for, lines)
        for batch in texts:
            yield pd.Series(list(encoder.batch(batch)), dtype=object)

    return ids(text)


def decode(ids: Column | str, rank_path: str) -> Column:
    """The bytes that ids from ``encode`` stand for; null ids give null."""
    lines = Path(rank_path).read_text(encoding="ascii")

    @F.pandas_udf("binary")
    def text(encoded: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = remembered(encoder_for, lines)
        for batch in encoded:
            yield pd.Series(list(map(encoder.text, batch)), dtype=object)

    return text(ids)


def round_trip(text: Column | str, rank_path: str) -> Column:
    """Struct of a text's ``ids``, as from ``encode``, and of the bytes ``decoded`` from them.

    One worker does both, where two columns would keep two workers for each task.
    """
    lines = Path(rank_path).read_text(encoding="ascii")

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = remembered(encoder_for, lines)
        for batch in texts:
            ids = list(encoder.batch(batch))
            yield pd.DataFrame({"ids": ids, "decoded": list(map(encoder.text, ids))})

    return both(text)
