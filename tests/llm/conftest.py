"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest

from gateflow.llm.shipping import ship_package


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: null, empty, repeated, one very long word, odd spaces, extra columns."""
    texts = [None, "", " ", "  two  spaces \n x", "a" * 5000, "tab\tand\x1cmark  \n\n end ",
             "It's <|endoftext|> 12 naïve Ωmega 東京 🙂", "same words here", "same words here"]
    rows = [(k, text, "en", None, k) for k, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, size int")
