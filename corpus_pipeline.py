"""Turn a table of documents into packed training sequences.

The stages run in this order; each one works on what its predecessor kept:

1. language: every document gets its predicted language; those without a letter go
2. copies: of equal texts, one document stays
3. near copies: of texts that share four fifths of their five-word shingles, one stays
4. secrets: credentials that few sources have are replaced in the text
5. packing: the rest is tokenised and cut into sequences of 4096 tokens
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm import exact_dedup, language_id, near_dedup, packing, secret_scan
from gateflow.llm.jobs import vocabulary
from gateflow.llm.shipping import ship_package
from gateflow.llm.working import stored


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn from the documents' own labels, relabel all, and drop those without letters."""
    ship_package(spark)
    found = language_id.identify(F.col("text"), language_id.learn_prototypes(docs))
    labelled = docs.withColumn("lang", found["lang"])
    return labelled.where(F.col("lang") != language_id.UNDETERMINED).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document for each different text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return near_dedup.drop_near_duplicates(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace live-looking secrets and count the characters of the new texts."""
    clean = secret_scan.redact_secrets(docs)
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", length).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each piece of a document in a training sequence, with its token ids."""
    ship_package(spark)
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("language", label_languages),
    ("copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("secrets", replace_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filters, (_, last) = STAGES
    for name, stage in filters:
        docs = stored(stage(spark, docs, sf_dir), name)
    return last(spark, docs, sf_dir)
