"""Spelling variants against comparisons of all words."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from gateflow.llm import spelling
from gateflow.llm.letter_tree import grow, letter_codes, letter_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def variants(words: dict[str, int]) -> dict[str, tuple]:
    """word -> (n, near words, form, its n, root)"""
    found, forms = {}, {}
    for word, n in words.items():
        close = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        if close and -close[0][0] >= 5 * n:
            forms[word] = close[0][1]
        found[word] = n, len(close), forms.get(word), words.get(forms.get(word))
    for word in words:
        root = word
        while root in forms:
            root = forms[root]
        found[word] += (root,)
    return found


@pytest.fixture(scope="module")
def some_words() -> dict[str, int]:
    """Made-up words of two scripts with many near ones, ties and a very long word."""
    chosen = Random(3)
    words = {"".join(chosen.choices("abcé", k=chosen.randint(5, 7))): chosen.choice([1, 5, 5, 30, 200])
             for _ in range(900)}
    return words | {"a" * 3000: 7, "a" * 3001: 70, "ab": 400, "b": 1, "Ωabc": 1, "Ωabd": 9}


@pytest.mark.parametrize("shard", [spelling.SHARD, 40])
def test_variants_match_brute_force(spark, monkeypatch, some_words, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)
    table = spark.createDataFrame([*some_words.items(), (None, 5), ("x", None)], "word string, n int")
    found = {row.word: (row.n, row.n_near, row.form, row.form_n, row.root)
             for row in spelling.spelling_variants(table).collect()}
    assert found == variants(some_words)
    assert spelling.spelling_variants(table.limit(0)).isEmpty()


def test_words_are_counted_over_whole_texts(spark, odd_texts):
    more = spark.createDataFrame([("Naïveté É-NAÏVETÉ naïveté " * 3000,)], "text string")
    texts = [row.text for row in odd_texts.select("text").union(more).collect()]
    want = Counter(re.sub("[A-Z]", lambda c: c[0].lower(), word) for text in texts
                   for word in re.findall("[A-Za-zÀ-ÿ]{4,}", text or ""))
    found = spelling.count_words(odd_texts.select("text").union(more), letters=4, times=2)
    assert {row.word: row.n for row in found.collect()} == {w: n for w, n in want.items() if n > 1}


def test_tree_reaches_every_near_vector():
    chosen = Random(4)
    words = ["".join(chosen.choices("abcdef", k=7)) for _ in range(500)]
    counts = letter_counts(letter_codes(words)).astype(int)
    tree, home = grow(counts, 5)
    reached = np.zeros((len(words), tree.leaves), bool)
    for one, leaf in tree.reached(counts, 1, 1):
        reached[one, leaf] = True
    assert reached.mean() < 0.6
    for k, own in enumerate(counts):
        change = counts - own
        near = (change.clip(0).sum(axis=1) <= 1) & ((-change).clip(0).sum(axis=1) <= 1)
        assert reached[k, home[near]].all()
