import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from cimeter.llm import backoff
from tests.llm.corpus import documents, odd_texts


def plain_scores(texts):
    tokens = {i: (t or "").lower().encode().split() for i, t in enumerate(texts)}
    grams = {i: Counter([(w,) for w in words] + list(zip(words, words[1:]))) for i, words in tokens.items()}
    total, count = sum(map(len, tokens.values())), sum(grams.values(), Counter())

    def score(words, i, own):
        pair = tuple(words[i - 1:i + 1]) if i else None
        if pair and count[pair] > own[pair]:
            return math.log((count[pair] - own[pair]) / (count[pair[:1]] - own[pair[:1]]))
        return math.log(0.4 * max(count[words[i],] - own[words[i],], 1) / max(total - len(words), 1))

    return {i: sum(score(words, k, grams[i]) for k in range(len(words))) for i, words in tokens.items()}


@pytest.mark.parametrize("block_chars", [12_000_000, 60_000])
def test_scores_match_word_by_word_backoff(spark, monkeypatch, block_chars):
    monkeypatch.setattr(backoff, "BLOCK_CHARS", block_chars)
    texts = ["the cat sat on the mat", "The dog sat on the mat again", "zebra", "the the the the", "on the roof sat a cat"] + odd_texts()
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in backoff.score(docs).collect()}
    expected = plain_scores(texts)
    assert got.keys() == expected.keys()
    assert all(abs(got[i]["log_score"] - s) <= 1e-6 * (1 + abs(s)) for i, s in expected.items())
    assert got[texts.index(None)]["mean_log_score"] is None


def test_repeated_and_missing_ids(spark):
    docs = documents(spark, ["one two three", "two three four"])
    twice = backoff.score(docs.union(docs))
    assert twice.count() == 4
    many = spark.createDataFrame([(None, f"word{i} and more")for i in range(3000)], "doc_id long, text string")
    assert backoff.score(many).filter("n_words = 3 AND doc_id IS NULL").count() == 3000
    assert backoff.score(docs.limit(0)).count() == 0


def test_words_with_equal_checksums_differ():
    """These two words have the same CRC-32."""
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    words, text = backoff.block_words(pa.chunked_array([["a plumless a buckeroo a"]]))
    assert words[1] != words[3]
    assert len(set(backoff.block_grams(words, text)[0].tolist())) == 3 + 4
