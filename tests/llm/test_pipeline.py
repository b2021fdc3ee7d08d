"""The corpus pipeline on made-up documents with known copies and secrets."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

#: Columns that helper columns of the stages are named like.
ODD_COLUMNS = ["_key", "_secrets", "_hash", "_may_repeat", "_won", "_winner", "_named", "_block",
               "_word", "_probed", "_mask", "ID", "hash", "label", "found"]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts: 0-19 differ, 20-24 are copies, 25-29 near copies, then odd ones."""
    chosen = Random(12)
    vocabulary = ["".join(chosen.choices("aeinorst", k=6)) for _ in range(500)]
    texts = [" ".join(chosen.choices(vocabulary, k=120)) for _ in range(20)]
    texts += texts[:5] + [text + " and one more" for text in texts[5:10]]
    texts += [None, "", "12 34", "password = hunter2hunter2 " + texts[0][:80]]
    rows = [(k, text, "en", f"source {k}", len(text or ""), *["x"] * len(ODD_COLUMNS))
            for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                 "n_chars long, " + ", ".join(f"`{c}` string" for c in ODD_COLUMNS))


def test_stages_keep_one_of_each_text_without_its_secrets(spark, documents, vocabularies, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    ids = defaultdict(bytes)
    for row in sorted(packed, key=lambda row: (row.doc_id, row.start)):
        assert len(ids[row.doc_id]) == 4 * row.start
        ids[row.doc_id] += row.ids
    assert set(ids) == {*range(5, 25), 33}  # of equal texts the last, of near ones the first
    tokenizer = Tokenizer.from_file(f"{vocabularies}/word_bpe_49k.json")
    texts = {row.doc_id: row.text for row in documents.collect()}
    texts[33] = texts[33].replace("password = hunter2hunter2", "[secret]")
    for doc, found in ids.items():
        want = tokenizer.encode(texts[doc], add_special_tokens=False).ids
        found = np.frombuffer(found, "<u4").tolist()
        assert found == [*want, 2]


def test_language_is_predicted_once(spark, documents):
    labelled = corpus_pipeline.label_languages(spark, documents, "")
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and labelled.columns == documents.columns


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filters_keep_empty_tables_and_all_columns(spark, documents, stage):
    assert stage(spark, documents, "").columns == documents.columns
    assert stage(spark, documents.limit(0), "").isEmpty()
