"""Blocked Bloom filters as small tables, built and probed with SQL functions.

A filter is a table of 64-bit words, one per block that holds anything. A key sets a few
bits of a single word, so that probing is one broadcast hash join on the block number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.llm.working import unused

#: Most blocks a filter may have: the broadcast table stays below about 50 MB.
MOST_BLOCKS = 1 << 20


def blocks_for(keys: int, keys_per_block: int = 4) -> int:
    """A power of two of blocks for so many keys, at most ``MOST_BLOCKS``.

    Beyond that bound the filter lets more keys through; it never loses one.
    """
    return min(MOST_BLOCKS, 1 << max(4, (keys // keys_per_block).bit_length()))


def bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def block_and_mask(key: Column, blocks: int, bits: int = 4) -> tuple[Column, Column]:
    """The block of a key and the bits it sets there."""
    spread = F.xxhash64(F.lit("bits"), key)
    mask = bit(spread.bitwiseAND(63))
    for k in range(1, bits):
        mask = mask.bitwiseOR(bit(F.shiftrightunsigned(spread, 6 * k).bitwiseAND(63)))
    return F.xxhash64(key).bitwiseAND(blocks - 1), mask


def build_filter(keys: DataFrame, key: Column, blocks: int) -> DataFrame:
    """The filter's words (``block``, ``word``) for a table of keys."""
    block, mask = block_and_mask(key, blocks)
    return (keys.where(key.isNotNull()).select(block.alias("block"), mask.alias("mask"))
            .groupBy("block").agg(F.bit_or("mask").alias("word")))


def probe(rows: DataFrame, words: DataFrame, block: Column, mask: Column,
          name: str) -> DataFrame:
    """The rows with a boolean column ``name``: whether all bits of the mask are set.

    The words are broadcast; there are at most ``MOST_BLOCKS``.
    """
    at, held, probed, bits = (unused(rows, n) for n in ("_block", "_word", "_probed", "_mask"))
    words = words.select(F.col("block").alias(at), F.col("word").alias(held))
    return (
        rows.withColumns({probed: block, bits: mask})
        .join(F.broadcast(words), F.col(probed) == F.col(at), "left")
        .withColumn(name, F.coalesce(
            F.col(held).bitwiseAND(F.col(bits)) == F.col(bits), F.lit(False)))
        .drop(at, held, probed, bits)
    )


def split_by_key(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` may be among ``keys``, and those where it surely isn't.

    ``keys`` has one column of that name. Lets a join with few keys shuffle few rows.
    """
    blocks, named = blocks_for(keys.count()), unused(rows, "_named")
    probed = probe(rows, build_filter(keys, F.col(key), blocks),
                   *block_and_mask(F.col(key), blocks), named)
    return probed.where(F.col(named)).drop(named), probed.where(~F.col(named)).drop(named)
