"""Remove passages that an earlier document already has, byte by byte.

Windows of the length that counts as a repeat are grouped by hashes, coarse ones first, so
equal groups are exactly the repeated windows:

1. The anchor of a window is the least of its 16-byte strings by hash. Neighbouring windows
   mostly share one, so runs of them travel as one segment. Segments are dealt to buckets
   by anchor.
2. Segments of one anchor are compared whole. Equal segments repeat all their windows, and
   an anchor with a single segment is done.
3. Only where different segments share an anchor is their text fetched and are the windows
   themselves compared. Where those are too many for a task, each travels on its own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gateflow.llm.bloom import split_by_key
from gateflow.llm.working import stored

#: Bytes of text that fill a bucket, and that a task sorts into buckets at a time.
BUCKET_BYTES = 8 << 20
SLICE_BYTES = 8 << 20
#: Most windows that a single task compares.
TASK_WINDOWS = 8 << 20
_ANCHOR = 16
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


def string_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash for every string of ``size`` bytes (8 or more) in the data."""
    count = len(data) - size + 1
    words = np.ndarray(len(data) - 7, "<u8", data, 0, (1,))
    found = mixed(words[:count])
    for at in [*range(8, size - 8, 8), size - 8]:
        found = mixed(found + words[at:at + count])
    return found


def segments(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each run with one anchor."""
    least = string_hashes(data, _ANCHOR)
    reach, span = window - _ANCHOR + 1, 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if reach > span:
        least = np.minimum(least[:span - reach], least[reach - span:])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[starts], starts, np.diff(np.r_[starts, len(least)])


def packed(values: np.ndarray, size: int) -> bytes:
    """The low bytes of non-negative integers, byte by byte, so that zeros compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def unpacked(parts: Iterable[bytes], size: int) -> np.ndarray:
    """The integers of several packed columns."""
    found = []
    for part in parts:
        wide = np.zeros((len(part) // size, 8), np.uint8)
        wide[:, :size] = np.frombuffer(part, np.uint8).reshape(size, -1).T
        found.append(wide.reshape(-1).view("<u8"))
    return np.concatenate(found).astype(np.int64)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each sorted row differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = False
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def slices(batches: Iterable[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Rows with their text as bytes, in lists of bounded total size."""
    rows, size = [], 0
    for batch in batches:
        for row in batch.itertuples(index=False, name=None):
            rows.append((row[0], row[1].encode(), *row[2:]))
            size += len(rows[-1][1])
            if size >= SLICE_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket and its rows, in their old order."""
    order = np.argsort(buckets, kind="stable")
    ends = np.flatnonzero(np.r_[np.diff(buckets[order]) != 0, True]) + 1
    for begin, end in zip([0, *ends[:-1]], ends):
        yield int(buckets[order[begin]]), order[begin:end]


def first_owner(docs: np.ndarray, new: np.ndarray) -> np.ndarray:
    """For rows sorted by group and document, the smallest document of each row's group."""
    return docs[new][np.cumsum(new) - 1]


SEGMENTS = "bucket int, anchor binary, content binary, doc binary, start binary, size binary"
#: Runs of repeated windows have bucket -1, segments still to be compared their own bucket.
MATCHES = "doc long, start int, size int, bucket int"


def deal_segments(window: int, buckets: int):
    """Step 1: one row per slice of texts and bucket, with the bucket's segments."""
    def deal(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            found = []
            for doc, data in rows:
                anchors, starts, sizes = segments(data, window)
                ends = starts + sizes + window - 1
                content = np.fromiter(
                    (xxhash.xxh3_64_intdigest(data[a:b])
                     for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
                found.append((anchors, content, np.full(len(starts), doc), starts, sizes))
            anchor, content, doc, start, size = map(np.concatenate, zip(*found))
            # of equal segments in this slice, only the smallest document has to ask others
            order = np.lexsort((doc, content, anchor))
            new = group_starts(anchor[order], content[order])
            repeated = np.empty(len(doc), bool)
            repeated[order] = doc[order] > first_owner(doc[order], new)
            out = []
            for bucket, own in by_bucket((mixed(anchor) % np.uint64(buckets)).astype(np.int64)):
                asks, known = own[~repeated[own]], own[repeated[own]]
                own = np.r_[asks, known]
                out.append((bucket, packed(anchor[asks], 6), packed(content[asks], 6),
                            packed(doc[own], 8), packed(start[own], 4), packed(size[own], 4)))
            yield pd.DataFrame(out, columns=["bucket", "anchor", "content", "doc", "start", "size"])
    return deal


def match_segments(rows: pd.DataFrame) -> pd.DataFrame:
    """Step 2: repeated segments of a bucket (bucket -1) and those still to be compared."""
    asking = np.concatenate([np.arange(len(doc) // 8) < len(anchor) // 6
                             for doc, anchor in zip(rows["doc"], rows["anchor"])])
    doc, start, size = (unpacked(rows[name], width)
                        for name, width in (("doc", 8), ("start", 4), ("size", 4)))
    known = np.flatnonzero(~asking)
    own = np.flatnonzero(asking)
    anchor, content = unpacked(rows["anchor"], 6), unpacked(rows["content"], 6)
    order = np.lexsort((doc[own], content, anchor))
    own, anchor, content = own[order], anchor[order], content[order]
    new = group_starts(anchor, content)
    repeated = doc[own] > first_owner(doc[own], new)
    group = np.cumsum(group_starts(anchor)) - 1
    several = np.bincount(group, new)[group] > 1
    done = np.r_[known, own[repeated]]
    open_ = own[~repeated & several]
    rest = np.r_[done, open_]
    return pd.DataFrame({
        "doc": doc[rest], "start": start[rest], "size": size[rest],
        "bucket": np.repeat([-1, rows["bucket"].iloc[0]], [len(done), len(open_)])})


def fetch_segments(window: int):
    """Step 3, first half: the text of open segments, one row per slice and bucket."""
    def fetch(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            doc = np.repeat([row[0] for row in rows], [len(row[2]) for row in rows])
            start, size, bucket = (np.concatenate([row[k] for row in rows]).astype(np.int64)
                                   for k in (2, 3, 4))
            text = [data[a:b] for _, data, starts, sizes, _ in rows
                    for a, b in zip(starts.tolist(), (starts + sizes + window - 1).tolist())]
            yield pd.DataFrame(
                [(key, b"".join(text[k] for k in own), packed(doc[own], 8),
                  packed(start[own], 4), packed(size[own], 4))
                 for key, own in by_bucket(bucket)],
                columns=["bucket", "text", "doc", "start", "size"])
    return fetch


def match_windows(window: int):
    """Step 3, second half: the repeated windows among a bucket's open segments."""
    def match(rows: pd.DataFrame) -> pd.DataFrame:
        doc, start, size = (unpacked(rows[name], width)
                            for name, width in (("doc", 8), ("start", 4), ("size", 4)))
        hashes = string_hashes(b"".join(rows["text"]), window)
        lengths = size + window - 1
        begins = np.cumsum(lengths) - lengths
        segment = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(segment)) - np.repeat(np.cumsum(size) - size, size)
        hashes, doc, start = hashes[begins[segment] + place], doc[segment], start[segment] + place
        order = np.lexsort((doc, hashes))
        new = group_starts(hashes[order])
        own = np.sort(order[doc[order] > first_owner(doc[order], new)])
        doc, start, segment = doc[own], start[own], segment[own]
        if not len(own):
            return pd.DataFrame({"doc": [], "start": [], "size": [], "bucket": []})
        run = group_starts(segment, start - np.arange(len(start)))
        return pd.DataFrame({"doc": doc[run], "start": start[run],
                             "size": np.diff(np.r_[np.flatnonzero(run), len(run)]), "bucket": -1})
    return match


def hash_windows(window: int):
    """One row for each window of the open segments."""
    def each(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in slices(batches):
            for doc, data, starts, sizes, _ in rows:
                hashes = string_hashes(data, window)
                places = np.concatenate([np.arange(start, start + size) for start, size
                                         in zip(starts.tolist(), sizes.tolist())])
                places = places[places < len(hashes)]
                yield pd.DataFrame({"hash": hashes[places].view(np.int64), "doc": doc,
                                    "start": places})
    return each


def segments_by_text(matches: DataFrame) -> DataFrame:
    return matches.groupBy("doc").agg(
        *(F.collect_list(name).alias(name) for name in ("start", "size", "bucket")))


def match_many_windows(texts: DataFrame, matches: DataFrame, window: int) -> DataFrame:
    """Repeated windows of open segments, however many share a bucket.

    The smallest document of each window is found by an aggregate that combines before the
    shuffle.
    """
    found = stored(texts.join(segments_by_text(matches), "doc").mapInPandas(
        hash_windows(window), "hash long, doc long, start int"), "many-windows")
    first = stored(found.groupBy("hash").agg(F.min("doc").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").drop("n"), "first-documents")
    return found.join(first, "hash").where("doc > first").select(
        "doc", "start", F.lit(1).alias("size"), F.lit(-1).alias("bucket"))


def cut_batches(window: int):
    """Merge each text's repeated windows to spans and cut them out."""
    def cut(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for texts, starts, sizes in batches:
            out = []
            for text, start, size in zip(texts, starts, sizes):
                data, order = text.encode(), np.argsort(start)
                start, end = start[order], (start + size + window - 1)[order]
                reach = np.maximum.accumulate(end)
                first = np.r_[True, start[1:] > reach[:-1]]
                last = np.r_[np.flatnonzero(first)[1:] - 1, len(start) - 1]
                begins, ends = start[first].tolist(), reach[last].tolist()
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
                out.append(([{"start": a, "end": b} for a, b in zip(begins, ends)], kept))
            yield pd.DataFrame(out, columns=["removed", "kept"])
    return cut


def remove_repeats(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes``, ``removed`` (spans of bytes, ends exclusive) and ``kept``.

    A byte goes if a string of ``window`` bytes that covers it also starts in a document
    with a smaller id; texts are judged as they came in, in UTF-8. ``kept`` is binary, as a
    cut may fall inside a character. Null texts count as empty. Ids must be integers, 0 or
    more; rows that share one count as one document, and rows with a null id stay whole.
    ``window`` must be 24 or more. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    long = texts.where((F.octet_length("text") >= window) & F.col("doc").isNotNull())
    total = long.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    matches = stored(
        long.mapInPandas(deal_segments(window, buckets), SEGMENTS)
        .groupBy("bucket").applyInPandas(match_segments, MATCHES), "segment-matches")
    still_open = matches.where("bucket >= 0")
    large = F.broadcast(stored(
        still_open.groupBy("bucket").agg(F.sum("size").alias("windows"))
        .where(F.col("windows") > TASK_WINDOWS).select("bucket"), "large-buckets"))
    open_segments = segments_by_text(still_open.join(large, "bucket", "left_anti"))
    many = match_many_windows(long, still_open.join(large, "bucket", "left_semi"), window)
    windows = (
        long.join(open_segments, "doc")
        .mapInPandas(fetch_segments(window),
                     "bucket int, text binary, doc binary, start binary, size binary")
        .groupBy("bucket").applyInPandas(match_windows(window), MATCHES)
    )
    repeats = stored(
        matches.where("bucket < 0").union(windows).union(many).groupBy("doc").agg(
            F.collect_list("start").alias("start"), F.collect_list("size").alias("size")),
        "repeated-windows")
    suspects, others = split_by_key(texts, repeats.select("doc"), "doc")
    found = suspects.join(repeats, "doc", "left")
    cut = F.pandas_udf(cut_batches(window),
                       "removed array<struct<start:int,end:int>>, kept binary")
    whole = F.struct(F.array().cast("array<struct<start:int,end:int>>").alias("removed"),
                     F.col("text").cast("binary").alias("kept"))
    untouched = others.unionByName(found.where("start is null").select("doc", "text"))
    changed = found.where("start is not null")
    return (
        untouched.withColumn("cut", whole)
        .unionByName(changed.select("doc", "text", cut("text", "start", "size").alias("cut")))
        .select(F.col("doc").alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"),
                "cut.removed", "cut.kept")
    )
