import math
import re
from collections import Counter

import numpy as np
import pytest

from cimeter.llm import lexical_search, postings
from tests.llm.corpus import as_rows, documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(texts, query, k=10):
    """(doc_id, score) of the best texts, every text scored for itself."""
    counts = [Counter(plain_terms(text)) for text in texts]
    n_documents, n_words = sum(map(bool, counts)), sum(c.total() for c in counts)
    scores = []
    for doc_id, found in enumerate(counts):
        factor = 25 + 75 * found.total() * n_documents // max(n_words, 1)
        score = 0
        for term in plain_terms(query):
            holding = sum(term in c for c in counts)
            rare = math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))
            score += rare * (1_000_000_000 * found[term] // (1000 * found[term] + 8 * factor))
        if score:
            scores.append((-score, doc_id))
    return [(doc_id, -score) for score, doc_id in sorted(scores)[:k]]


def made_up_texts(n=700, seed=3):
    """Texts in which some words are common and most are rare, so that lists have one to several blocks."""
    random = np.random.default_rng(seed)
    return [" ".join(f"w{i}" for i in random.zipf(1.3, random.integers(1, 60)) if i < 5000) for _ in range(n)]


@pytest.mark.parametrize("shard_words", [2_000_000, 900])
def test_search_matches_scoring_every_document(spark, monkeypatch, shard_words):
    texts = made_up_texts() + odd_texts()
    items = [texts[5], texts[17] + " " + texts[40], "w1 w2 w1", "W3; w77 w78-w79", "nothing here", "İ ß œuvre 😀 don", "", None]
    monkeypatch.setattr(postings, "SHARD_WORDS", shard_words)
    queries = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = lexical_search.search(documents(spark, texts), queries.union(queries))
    expected = [(item, rank, doc_id, score) for item, query in enumerate(items)
                for rank, (doc_id, score) in enumerate(plain_search(texts, query), 1)]
    assert as_rows(found) == sorted(expected, key=lambda row: [(False, str(v)) for v in row])


def test_blocks_are_dropped_without_changing_the_result():
    """One rare and one very common term: the common list is read only where the rare one left a chance."""
    texts = ["rare common"] * 12 + ["common"] * 5000
    table = postings.index_shard(0, list(range(len(texts))), [len(t.split()) for t in texts],
                                 np.array([0, 1] * 12 + [1] * 5000), [b"rare", b"common"])
    unpacked = []
    original = lexical_search.unpack
    try:
        lexical_search.unpack = lambda packed: unpacked.append(len(packed)) or original(packed)
        found = lexical_search.search_shard(table, {0: Counter(["rare", "common"])}, {"rare": 9000, "common": 10},
                                            len(texts), 5024, 10)
    finally:
        lexical_search.unpack = original
    assert found.column("doc_id").to_pylist() == list(range(10))
    assert sum(unpacked) < 2 * 12 + 2 * 128 + 2


def test_numbers_survive_packing():
    values = np.array([0, 1, 127, 128, 300, 16_383, 16_384, 2**31, 5])
    packed, starts = postings.pack(values)
    assert postings.unpack(packed).tolist() == values.tolist()
    assert postings.unpack(packed[starts[3]:starts[5]]).tolist() == [128, 300]


def test_empty_tables_and_queries_in_blocks(spark, monkeypatch):
    docs = documents(spark, ["one two", "two three", None])
    queries = spark.createDataFrame([(1, "two"), (None, "three"), (1, "one")], "item_id long, text string")
    whole = as_rows(lexical_search.search(docs, queries))
    assert [row[:3] for row in whole] == [(1, 1, 0), (1, 1, 0), (1, 2, 1), (None, 1, 1)]
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 4)
    assert as_rows(lexical_search.search(docs, queries)) == whole
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
