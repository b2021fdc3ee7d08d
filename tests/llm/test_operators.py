"""Corpus operators against the libraries they must agree with and brute-force versions."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gateflow.llm import (
    byte_bpe,
    components,
    exact_dedup,
    language_id,
    near_dedup,
    packing,
    repeated_text,
    secret_scan,
    token_counts,
    url_filter,
    vector_search,
)
from gateflow.llm.pretokens import PATTERN


def words(seed: int, count: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghij", k=6)) for _ in range(count))


def test_token_counts_match_tokenizer(odd_texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.json"
    found = token_counts.with_token_counts(odd_texts, path, 10).collect()
    tokenizer = Tokenizer.from_file(path)
    texts = {row.doc_id: row.text or "" for row in odd_texts.collect()}
    for row in found:
        expected = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes) == (expected, len(texts[row.doc_id].encode()))
        assert row.over_limit == (expected > 10)
    assert token_counts.with_token_counts(odd_texts.limit(0), path, 10).isEmpty()


def test_byte_bpe_matches_tiktoken_and_round_trips(odd_texts, vocabularies):
    path = f"{vocabularies}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = odd_texts.withColumn("ids", byte_bpe.encode("text", path))
    for row in coded.withColumn("back", byte_bpe.decode("ids", path)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_packing_places_every_token_once(spark, odd_texts, vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    long = spark.createDataFrame([(100 + k, words(k, 40 * k)) for k in range(12)],
                                 "doc_id long, text string")
    docs = odd_texts.select("doc_id", "text").union(long)
    pieces = packing.pack_documents(docs, path, window=64).collect()
    tokenizer = Tokenizer.from_file(path)
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        documents[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
    for row in docs.collect():
        ids = [i for _, part in sorted(documents[row.doc_id]) for i in part]
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_words_encoded_apart_match_the_whole_text(vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read()).batch
    tokenizer = Tokenizer.from_file(path)
    chosen = random.Random(3)
    parts = [*"abS'TtLre  ..,_-12½ÉñŉßЙ–’中İΣσς\u0301\n\x85\xa0\x1f\x00", "'s", "'LL", "don't",
             "<|endoftext|>", "<|startoftext|>"]
    for _ in range(5000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 12)))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(next(encoder([text])), "<u4").tolist() == expected, text


def test_unseen_words_of_many_texts_are_encoded_together(vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read())
    tokenizer = Tokenizer.from_file(path)
    learn, learned = encoder.learn, []
    encoder.learn = lambda words: (learned.append(len(words)), learn(words))
    texts = [f"{words(k, 20)}, İ's 1{k}! Ωmega isn't" for k in range(400)]
    for text, ids in zip(texts, encoder.batch(texts), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
    assert len(learned) == 1


def test_encoding_many_texts_takes_little_memory(vocabularies):
    path = f"{vocabularies}/word_bpe_49k.json"
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read())
    text = words(1, 600)
    next(encoder.batch([text]))
    tracemalloc.start()
    assert len(set(encoder.batch(text for _ in range(1500)))) == 1
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 24e6, most


def test_balance_gives_near_equal_windows():
    sizes = [random.Random(k).randint(1, 900) for k in range(400)]
    held = packing.balance(sizes, 20)
    assert sorted(k for one in held for k in one) == list(range(400))
    sums = [sum(sizes[k] for k in one) for one in held]
    assert max(sums) - min(sums) <= 5


def test_language_accuracy_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    found = docs.where(held_out).select("lang", language_id.identify("text", prototypes).alias("f"))
    assert found.agg(F.avg((F.col("lang") == F.col("f.lang")).cast("int"))).first()[0] > 0.95


def test_language_of_odd_texts(odd_texts):
    prototypes = language_id.learn_prototypes(odd_texts)
    found = {r.doc_id: r.f for r in odd_texts.select(
        "doc_id", language_id.identify("text", prototypes).alias("f")).collect()}
    assert [found[k].lang for k in range(4)] == ["und", "und", "und", "en"]
    assert all(0 <= f.score <= 1 for f in found.values())


def test_secrets_match_plain_search_and_split_by_owner(spark):
    # made-up credentials for the test
    example, live = "AKIA" + "EXAMPLE0" * 3, "AKIA" + "Q7R2M9X4" * 3
    texts = [f"é key {example}", f"{example}; token: abc password=token: abcdefg", None, "",
             f"api_key = '{live}' and {'0a' * 15}", *(f"manual {k}: {example}" for k in range(3))]
    docs = spark.createDataFrame([(k, t, f"owner{k}") for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)")
    for k, text in enumerate(texts):
        plain = [(m.start(), m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        assert [(s.start, s.end) for s in found[k] if s.kind == "assign"] == plain
    assert [s.live for s in found[0]] == [False]
    assert all(s.live for s in found[4]) and len(found[4]) >= 3
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[0] == texts[0] and clean[2] is None and clean[4] == "[secret]' and [secret]"


def test_secrets_of_copied_texts_and_of_two_owners_are_live(spark):
    # made-up credentials for the test
    copied, shared = "0a1b2c3d" * 5, "AKIA" + "Z8K3W5T1" * 3
    texts = [*[f"commit {copied}"] * 6, f"first {shared}", f"second {shared}"]
    docs = spark.createDataFrame([(k, t, f"owner{k}") for k, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    found = {r.doc_id: r.secrets for r in secret_scan.find_secrets(docs).collect()}
    assert all(found[k] and all(s.live for s in found[k]) for k in range(8))
    assert {(s.documents, s.owners) for s in found[0]} == {(6, 1)}
    assert {(s.documents, s.owners) for s in found[6]} == {(2, 2)}


def test_urls_by_rule_then_list(spark):
    rules = [url_filter.Rule("block", "net", "/"), url_filter.Rule("allow", "a.net", "/en/")]
    urls = [None, "no scheme", "http://X.A.net/en/1", "http://a.net/fr", "http://net",
            "https://www.shop.org/x/?utm_source=f#top", "http://shop.org/y"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("http://shop.org/x",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in url_filter.judge_urls(pages, listed, rules).collect()}
    assert found == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"),
        2: ("x.a.net", "/en/1", "a.net/en/", "allow"), 3: ("a.net", "/fr", "net/", "block"),
        4: ("net", "", None, "allow"), 5: ("www.shop.org", "/x/", None, "block"),
        6: ("shop.org", "/y", None, "allow")}


def test_exact_copies_keep_the_largest_id(odd_texts):
    found = {r.doc_id: r for r in exact_dedup.mark_copies(odd_texts).collect()}
    assert [found[k].keep_id for k in range(9)] == [1, 1, 2, 3, 4, 5, 6, 8, 8]
    assert found[7].group_size == 2 and not found[7].kept and found[8].kept
    assert bytes(found[0].text_hash) == hashlib.sha256(b"").digest()
    kept = exact_dedup.drop_copies(odd_texts)
    assert kept.columns == odd_texts.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 8]


def test_near_duplicates_are_grouped(spark, odd_texts):
    base = words(1, 300).split()
    edited = [*base[:150], "changed", *base[151:]]
    other = [*words(2, 250).split(), *base[:50]]
    rows = [(20, " ".join(base)), (21, " ".join(edited)), (22, " ".join(other)), (23, words(3, 3))]
    docs = odd_texts.select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found[20] == found[21] == 20 and found[22] == 22 and found[23] == 23
    assert found[7] == found[8] == 7 and found[0] == found[1] == 0
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == ["doc_id", "text"] and 21 not in {r.doc_id for r in left.collect()}


def replaced(text: str, places: list[int], seed: int) -> str:
    """The text with new words at some places."""
    found = text.split()
    for place, word in zip(places, words(seed, len(places)).split()):
        found[place] = word
    return " ".join(found)


def test_copies_of_one_original_are_one_group(spark):
    # each copy is 0.81 similar to the original, but most are only 0.66 similar to each other
    original = words(1, 100)
    rows = [(500, original)]
    for k in range(1000):
        first = random.Random(k).randint(4, 85)
        places = [first, random.Random(-k).randint(first + 5, 95)]
        rows.append((1000 + k, replaced(original, places, 10 + k)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == 1001 and {r.class_id for r in found} == {500}


def test_neighbours_of_a_hub_are_all_compared(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    rows = []
    for family in range(6):
        parent = replaced(words(1, 100), [10, 40, 70], 100 + family)
        rows += [(10 * family + k, replaced(parent, [15 + 10 * k], 200 + 10 * family + k))
                 for k in range(6)]
    texts = spark.createDataFrame(rows, "id long, text string")
    near = texts.select(F.lit(99).cast("long").alias("hub"), "id", F.lit(96).alias("size"),
                        F.col("id").alias("label"))
    links = near_dedup.remaining_links(near, texts)
    found = {r.id: r.label for r in components.components(links).collect()}
    assert found == {k: k // 10 * 10 for k, _ in rows if k % 10}


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(100, k) for k in range(101, 120)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.label for r in found} == (
        dict.fromkeys(range(11, 31), 10) | dict.fromkeys(range(101, 120), 100))


@pytest.mark.parametrize("task_windows", [repeated_text.TASK_WINDOWS, 0])
def test_repeated_bytes_match_brute_force(spark, odd_texts, monkeypatch, task_windows):
    monkeypatch.setattr(repeated_text, "TASK_WINDOWS", task_windows)
    passage = words(9, 30)
    rows = [(30, words(4, 40) + passage), (31, passage[5:] + words(5, 9)), (32, "-" * 200),
            (33, "x" + "-" * 120 + passage[:70]), (34, passage)]
    docs = odd_texts.select("doc_id", "text").union(
        spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for row in sorted(docs.collect()):
        data = (row.text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert bytes(found[row.doc_id].kept) == bytes(
            c for k, c in enumerate(data) if k not in gone)
        assert sum(s.end - s.start for s in found[row.doc_id].removed) == len(gone)


@pytest.mark.parametrize(("slack", "least"), [(1.0, 1.0), (0.7, 0.9)])
def test_nearest_vectors(spark, slack, least):
    vectors = np.random.default_rng(3).normal(size=(600, 8))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(900, None), (1000, [0.0] * 8), (1100, [float("nan")] * 8), (1200, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.nearest_vectors(table, F.col("vec_id") % 50 == 0, slack=slack).orderBy(
            "query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert set(found) == set(range(0, 600, 50))
    hits = 0
    for query, ids in found.items():
        away = np.sqrt(np.square(vectors - vectors[query]).sum(axis=1))
        away[query] = np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(600), away))[:10].tolist()))
    assert hits >= least * 10 * len(found)


def test_thousands_of_equal_vectors_are_compared_in_slices(monkeypatch):
    compared = []
    measure = vector_search.distances

    def distances(queries, vectors):
        compared.append((len(queries), len(vectors)))
        return measure(queries, vectors)

    monkeypatch.setattr(vector_search, "distances", distances)
    vectors, ids = np.ones((3000, 4)), np.arange(3000)
    tree = vector_search.build_tree(vectors, ids, np.random.default_rng(0))
    search = vector_search.Search(vectors[:500], ids[:500], vectors, ids, 3, 1.0)
    search.visit(tree, np.arange(500))
    assert max(b for a, b in compared if a > 1) <= vector_search.LEAF_VECTORS
    assert search.found[0].tolist() == [1, 2, 3] and search.found[9].tolist() == [0, 1, 2]
    assert not search.distance.any()
