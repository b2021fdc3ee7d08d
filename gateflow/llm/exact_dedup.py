"""Exact deduplication that shuffles only rows which may have a copy.

The first pass counts text hashes by slot; slots met twice make a small Bloom filter.
The second pass tests every row against it: a row whose slot was met once has no copy and
passes straight through. Only the others are grouped by hash. Everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.bloom import MOST_BLOCKS, bit, probe
from gateflow.llm.working import stored, unused


def text_hash(text: Column | str) -> Column:
    """SHA-256 of a text's UTF-8 bytes (binary); a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def slot_of(hash_col: str, slots: int) -> tuple[Column, Column]:
    """Block and bit of a hash's slot in a filter of so many slots."""
    slot = F.xxhash64(hash_col).bitwiseAND(slots - 1)
    return F.shiftright(slot, 6), bit(slot.bitwiseAND(63))


def repeated_slots(hashes: DataFrame, hash_col: str, slots: int) -> DataFrame:
    """First pass: filter words with a bit for every slot that two or more rows fall in."""
    block, mask = slot_of(hash_col, slots)
    return (
        hashes.groupBy(block.alias("block"), mask.alias("mask")).count()
        .where("count > 1")
        .groupBy("block").agg(F.bit_or("mask").alias("word"))
    )


def slots_for(rows: int) -> int:
    """At least 16 slots a row, as far as the filter's size bound allows."""
    return min(64 * MOST_BLOCKS, 1 << max(10, (16 * rows).bit_length()))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``keep_id``, ``group_size``, ``kept`` and ``text_hash`` (SHA-256).

    Rows with the same text form a group; the largest id stays. A null text equals an
    empty one. Null ids never win against others. Rows that repeat both text and id
    count in ``group_size`` and share one verdict. Other columns are not read.
    """
    hashes = stored(docs.select(F.col(id_col).alias("id"), text_hash(text_col).alias("hash")),
                    "text-hashes")
    slots = slots_for(hashes.count())
    probed = probe(hashes, repeated_slots(hashes, "hash", slots), *slot_of("hash", slots),
                   "may_repeat")
    alone = probed.where("not may_repeat").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "hash")
    suspects = probed.where("may_repeat").select("id", "hash")
    # stored, so that the join below can split a hash that very many rows share
    groups = stored(suspects.groupBy("hash").agg(F.max("id").alias("keep_id"),
                                                 F.count("*").alias("group_size")),
                    "text-groups")
    grouped = suspects.join(groups, "hash").select("id", "keep_id", "group_size", "hash")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("hash").alias("text_hash"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with their own columns, one for each different text.

    Which row stays is as in ``mark_copies``; of rows that repeat text and id, one stays.
    Whole rows are shuffled only if their text may occur again.
    """
    hashes = stored(docs.select(F.col(id_col).alias("id"), text_hash(text_col).alias("hash")),
                    "text-hashes")
    slots = slots_for(hashes.count())
    words = stored(repeated_slots(hashes, "hash", slots), "repeated-slots")
    own, repeats, won, winner = (unused(docs, name) for name in (
        "_hash", "_may_repeat", "_won", "_winner"))
    probed = probe(docs.withColumn(own, text_hash(text_col)), words,
                   *slot_of(own, slots), repeats)
    winners = (
        probe(hashes, words, *slot_of("hash", slots), "may_repeat").where("may_repeat")
        .groupBy("hash").agg(F.max("id").alias("id"))
    )
    winners = stored(winners, "winners").select(F.col("hash").alias(won),
                                                F.col("id").alias(winner))
    stay = (
        probed.where(F.col(repeats))
        .join(winners, (F.col(own) == F.col(won))
              & F.col(id_col).eqNullSafe(F.col(winner)), "left_semi")
        .dropDuplicates([own])
    )
    return probed.where(~F.col(repeats)).unionByName(stay).select(*docs.columns)
