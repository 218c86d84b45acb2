import random

import numpy as np
import pytest

from cimeter.llm import byte_bpe
from tests.llm.corpus import documents, odd_texts


@pytest.fixture(scope="module")
def encoding():
    with open(byte_bpe.rank_file(), "rb") as file:
        return byte_bpe._encoding(file.read())


def test_cut_texts_encode_as_whole_ones(encoding, monkeypatch):
    monkeypatch.setattr(byte_bpe, "LONG_TEXT", 7)
    rng = random.Random(6)
    pieces = ["a", "é", "1", " ", "  ", "\n", "'s", "'", "!", "漢", "<|endoftext|>", "\x85"]
    for _ in range(3000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 50)))
        assert np.frombuffer(byte_bpe.encode_text(encoding, text), "<u4").tolist() == encoding.encode_ordinary(text)


def test_round_trip_of_odd_texts(spark):
    texts = odd_texts() + [" " * 1_200_000 + "x"]
    docs = documents(spark, texts)
    encoded = byte_bpe.with_tokens(docs)
    assert set(docs.columns) < set(encoded.columns)
    rows = encoded.select("doc_id", "n_tokens", byte_bpe.decoder(spark)("tokens").alias("bytes")).collect()
    assert {r["doc_id"]: bytes(r["bytes"]) for r in rows} == {i: (t or "").encode() for i, t in enumerate(texts)}
    assert [r["n_tokens"] for r in rows if r["doc_id"] in (0, 1)] == [0, 0]
    assert byte_bpe.with_tokens(docs.limit(0)).count() == 0
