"""Jobs that apply the corpus operators to the landed tables.

Each job takes ``(spark, data_dir)``, reads the whole of its table (``documents``,
``pages`` or ``embeddings``, Parquet under ``data_dir``) and returns one row per input row
or per result of the operator. Where an operator returns texts, ids or spans, the job adds
digests by which results can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    repeated_text,
    secret_scan,
    token_counts,
    toxicity,
    vector_search,
)
from gateflow.llm.shipping import ship_package

#: Texts with more tokens than this are flagged by ``count_tokens``.
TOKEN_LIMIT = 1024


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole landed table; also makes the operators available to the workers."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    return token_counts.with_token_counts(
        table(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.json"), TOKEN_LIMIT)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack_documents(
        table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the ids.

    Documents whose id has remainder 2 (CRC-32 of its text, modulo 4) are held out of
    training, so that accuracy can be measured on them.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"),
        language_id.identify(F.col("text"), prototypes).alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
             F.col("found.score").alias("score"))


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    return (
        table(spark, data_dir, "documents")
        .select("doc_id", byte_bpe.round_trip("text", ranks).alias("coded"))
        .select("doc_id", "coded.ids", "coded.decoded")
        .select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                F.sha2("ids", 256).alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"))
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans as ``kind:start:end``.

    ``base_sha256`` covers the spans of the patterns that always report. ``n_live`` counts
    spans whose value only one source has.
    """
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    secrets = F.col("secrets")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter(secrets, lambda s: s["kind"].isin(*kinds))

    def count(spans: Column) -> Column:
        return F.size(spans).cast("long")

    return found.select(
        "doc_id",
        *(count(of(kind)).alias(f"n_{kind}") for kind in secret_scan.ALWAYS),
        F.sha2(joined(of(*secret_scan.ALWAYS)), 256).alias("base_sha256"), joined(secrets).alias("spans"),
        count(F.filter(secrets, lambda s: s["live"])).alias("n_live"))


def mark_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    marked = exact_dedup.mark_copies(table(spark, data_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("text_hash")).alias("text_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate texts that every document belongs to."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth embedding."""
    return vector_search.nearest_vectors(
        table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def remove_repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    found = repeated_text.remove_repeats(table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"),
                          lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from four fifths of the labelled ids.

    Documents whose id is divisible by 5 (CRC-32 of its text) are held out of training, so
    that accuracy can be measured on them.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    examples = toxicity.learn_examples(docs.where(~held_out).join(labels, "doc_id"))
    return docs.select(
        "doc_id", held_out.alias("held_out"),
        toxicity.score_toxicity("text", examples).alias("found"),
    ).select("doc_id", "held_out", F.col("found.score").alias("score"),
             (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
             F.col("found.evidence").alias("evidence"))
