"""Pack tokenised documents into fixed-size training sequences with little padding.

Documents longer than a window give whole windows first. What remains of each document
is dealt to windows by multiway differencing (Karmarkar-Karp): every remainder starts as
a partition of its own, and the two partitions with the largest imbalance are merged so
that full windows of one meet empty windows of the other, until one partition with
near-equal windows is left. Where a window exceeds its capacity, the surplus is cut off
and the window count rises by what no other window has room for.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gateflow.llm.working import Recent, remembered

#: Encoded words that a Python worker adds before it forgets unused ones.
REMEMBERED_WORDS = 1 << 18
#: Texts that are Python objects at a time, of the thousands in one batch.
READ_TOGETHER = 256
#: Characters of text that are cut into words in one go; bounds the arrays this takes.
CUT_TOGETHER = 1 << 18
#: Characters of text whose distinct words are looked up together.
TOGETHER = 1 << 22
#: Unseen words that are encoded in one go; bounds what the tokenizer holds of them.
ENCODED_TOGETHER = 10_000
#: Windows balanced against each other; bounds the tokens a worker holds.
GROUP_WINDOWS = 256

#: Anything but Latin, Cyrillic, dashes, quotes and Han. Those characters have no marks to
#: combine with, and their lower case doesn't depend on their neighbours.
_ODD_CHARACTER = re.compile(
    "[^\x00-\u012f\u0131-\u02ff\u0400-\u0481\u048a-\u052f\u2010-\u2027\u4e00-\u9fa5]")

_SPACE, _LETTER, _OTHER, _APOSTROPHE = range(4)


def _kind(character: str) -> int:
    if character.isspace() and character not in "\x1c\x1d\x1e\x1f":
        return _SPACE  # those four are ordinary characters to the tokenizers library
    if character.isalnum():
        return _LETTER
    return _APOSTROPHE if character == "'" else _OTHER


@cache
def _kinds() -> np.ndarray:
    """The kind of each UTF-16 unit."""
    return np.array([_kind(chr(unit)) for unit in range(1 << 16)], np.uint8)


#: By the kinds of two neighbours: whether the second begins a word. Letters after an
#: apostrophe don't, as both may be a contraction.
_BEGINS = np.zeros((4, 4), bool)
_BEGINS[_SPACE, 1:] = _BEGINS[_LETTER, _OTHER:] = _BEGINS[_OTHER, _LETTER] = True


def strings(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column, a few of them in memory at a time."""
    for at in range(0, len(column), READ_TOGETHER):
        yield from column.slice(at, READ_TOGETHER).to_pylist()


def blocks(texts: Iterable[str | None], characters: int) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of bounded total length."""
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= characters:
            yield block
            block, size = [], 0
    if block:
        yield block


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and case.

    It must merge neither across white space nor between letters or digits and other
    characters, but for contractions. Then words are encoded once without the
    punctuation around them and joined from memory. Many texts are cut, and their words
    looked up, as one column: only distinct words become Python objects.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in
                        self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        if suffix:
            self.ends_word[[k for token, k in vocabulary.items() if token.endswith(suffix)]] = True
        # Spark runs a task on every core already
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.recent = Recent(REMEMBERED_WORDS)

    def is_odd(self, text: str) -> bool:
        """Whether a text may only be cut at white space, and keeps its case."""
        return (not text.isascii() and _ODD_CHARACTER.search(text) is not None
                or any(special in text for special in self.special))

    def words(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The words of all texts in UTF-16, and where each text's words begin and end."""
        odd = [self.is_odd(text) for text in texts]
        coded = [(text if keep else text.lower()).encode("utf-16-le")
                 for text, keep in zip(texts, odd)]
        ends = np.cumsum([len(text) // 2 + 1 for text in coded])
        units = np.frombuffer(b"\n\0".join([*coded, b""]), "<u2")
        kinds = _kinds()[units]
        for k in np.flatnonzero(odd):
            text = kinds[ends[k] - len(coded[k]) // 2 - 1:ends[k]]
            np.minimum(text, _LETTER, out=text)
        pairs = kinds.copy()
        pairs[1:] += kinds[:-1] * 4
        begins = _BEGINS.ravel()[pairs]
        inside = kinds != _SPACE
        units = units[inside]
        offsets = 2 * np.append(np.flatnonzero(begins[inside]), len(units))
        words = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(units)])
        return words, np.searchsorted(np.flatnonzero(begins), [0, *ends])

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode unseen words and remember the ids of each.

        Words of letters alone are encoded in one go, and found again by the tokens that
        only stand at the end of a word. Others may be several words to the tokenizer.
        """
        texts = {word: word.decode("utf-16-le") for word in words}
        letters = [word for word, text in texts.items() if text.lower().isalpha()]
        joined = " ".join(map(texts.__getitem__, letters))
        found = self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0]
        ids = np.array(found.ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1
        if len(ends) == len(letters):
            cuts = (4 * ends).tolist()
            self.recent.known.update(
                zip(letters, map(ids.tobytes().__getitem__, map(slice, [0, *cuts], cuts))))
            for word in letters:
                del texts[word]
        for word, text in texts.items():
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            self.recent.known[word] = np.array(ids, "<u4").tobytes()

    def encode(self, cut: list[tuple[pa.LargeBinaryArray, np.ndarray]]) -> Iterator[bytes]:
        """The token ids of texts that are cut into words already."""
        self.recent.forget()
        words = pa.concat_arrays([words for words, _ in cut]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        known = self.recent.known
        found = list(map(known.get, distinct))
        if absent := {word for word, ids in zip(distinct, found) if ids is None}:
            for unseen in batched(self.recent.unknown(absent), ENCODED_TOGETHER):
                self.learn(unseen)
            found = [known[word] if ids is None else ids for word, ids in zip(distinct, found)]
        ids, places = pa.array(found, pa.large_binary()), words.indices
        for _, ends in cut:
            by_text = pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), ids.take(places[:ends[-1]]))
            places = places[ends[-1]:]
            yield from pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())).to_pylist()

    def batch(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Each text's token ids as little-endian unsigned 32-bit integers; null has none."""
        cut, total = [], 0
        for block in blocks(texts, CUT_TOGETHER):
            cut.append(self.words(block))
            total += sum(map(len, block))
            if total >= TOGETHER:
                yield from self.encode(cut)
                cut, total = [], 0
                pa.default_memory_pool().release_unused()  # else it keeps its largest size
        if cut:
            yield from self.encode(cut)


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal the sizes to ``windows`` near-equal windows; gives the indexes in each window.

    A partition is its windows' sums in falling order, without the empty ones, and for
    each window the first and last index of a linked list of what it holds.
    """
    following = np.full(len(sizes), -1)
    heap = []
    for k, size in enumerate(sizes):
        one = np.array([k])
        heap.append((-size, k, np.array([size]), one, one))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a, a_first, a_last = heapq.heappop(heap)
        _, order, b, b_first, b_last = heapq.heappop(heap)
        b, b_first, b_last = b[::-1], b_first[::-1], b_last[::-1]
        shared = max(0, len(a) + len(b) - windows)  # windows of a that are not empty for b
        alone = len(a) - shared
        following[a_last[alone:]] = b_first[:shared]
        sums = np.concatenate([a[:alone], a[alone:] + b[:shared], b[shared:]])
        first = np.concatenate([a_first, b_first[shared:]])
        last = np.concatenate([a_last[:alone], b_last])
        falling = np.argsort(-sums, kind="stable")
        sums, first, last = sums[falling], first[falling], last[falling]
        least = sums[-1] if len(sums) == windows else 0
        heapq.heappush(heap, (int(least - sums[0]), order, sums, first, last))
    held = []
    for at in heap[0][3].tolist() if heap else []:
        held.append([])
        while at >= 0:
            held[-1].append(at)
            at = int(following[at])
    return held


class Piece(NamedTuple):
    """A run of one document's tokens."""

    doc: int
    start: int
    length: int


def take(pieces: list[Piece], tokens: int) -> list[Piece]:
    """Remove ``tokens`` tokens from the end of the pieces, cutting one if need be."""
    taken = []
    while tokens:
        last = pieces.pop()
        if last.length > tokens:
            pieces.append(Piece(last.doc, last.start, last.length - tokens))
            last = Piece(last.doc, last.start + last.length - tokens, tokens)
        taken.append(last)
        tokens -= last.length
    return taken


def fill_windows(rest: list[Piece], window: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows from the pieces, and what is too little for one more window."""
    total = sum(p.length for p in rest)
    count = total // window
    left = take(rest, total - count * window)
    if not count:
        return [], left
    held = [[rest[k] for k in one] for one in balance([p.length for p in rest], count)]
    held += [[] for _ in range(count - len(held))]
    surplus = [cut for one in held
               for cut in take(one, max(0, sum(p.length for p in one) - window))]
    for one in held:
        one += take(surplus, window - sum(p.length for p in one))
    return held, left


def last_windows(rest: list[Piece]) -> Iterator[list[Piece]]:
    """Windows for less than one window of tokens, each a power of two long."""
    total = sum(p.length for p in rest)
    while total:
        size = 1 << (total.bit_length() - 1)
        yield take(rest, size)
        total -= size


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 4096,
                   end_id: int = 2, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it lies in its document and its sequence.

    Columns: the id column, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (place in the sequence). Each document is its token
    ids and then ``end_id``; a null or empty text is ``end_id`` alone. Sequences are full
    but for at most log2(window) per input partition, whose lengths are powers of two.

    Every partition packs its own documents as they stream by, so nothing is shuffled and
    a lost task is repeated with the same result. Sequence ids carry the partition number.
    ``tokenizer_path`` is read where the query is built and must be the JSON file of a
    tokenizer as ``WordEncoder`` describes. Other columns are not read. Repeated rows are
    packed once per row.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(WordEncoder, tokenizer_json)
        sequence = TaskContext.get().partitionId() << 40
        ids: dict[int, tuple[object, bytes]] = {}
        rest: list[Piece] = []
        waiting = read = 0
        id_type = pa.null()

        def rows(windows: Iterable[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in windows:
                offset = 0
                for doc, start, length in pieces:
                    name, tokens = ids[doc]
                    out.append((name, start, length, tokens[4 * start:4 * (start + length)],
                                len(tokens) // 4, sequence, offset))
                    offset += length
                sequence += 1
            long = pa.int64()
            types = {"id": id_type, "start": long, "length": long, "ids": pa.binary(),
                     "doc_tokens": long, "sequence_id": long, "offset": long}
            return pa.record_batch(list(map(pa.array, zip(*out), types.values())), list(types))

        for batch in batches:
            id_type = batch["id"].type
            for name, tokens in zip(batch["id"].to_pylist(), encoder.batch(strings(batch["text"]))):
                tokens += end
                ids[read] = name, tokens
                size = len(tokens) // 4
                whole = size - size % window
                if whole:
                    yield rows([Piece(read, at, window)] for at in range(0, whole, window))
                if size > whole:
                    rest.append(Piece(read, whole, size - whole))
                    waiting += size - whole
                else:
                    del ids[read]
                read += 1
                if waiting >= GROUP_WINDOWS * window:
                    full, rest = fill_windows(rest, window)
                    yield rows(full)
                    waiting = sum(p.length for p in rest)
                    ids = {p.doc: ids[p.doc] for p in rest}
        full, rest = fill_windows(rest, window)
        if last := [*full, *last_windows(rest)]:
            yield rows(last)

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_col)
