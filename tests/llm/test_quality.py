import numpy as np

from cimeter.llm import quality
from tests.llm.corpus import documents, odd_texts

PROSE = "The cat of the house sat on a mat, and it was warm in the sun. "


def plain_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_repeated_words_match_brute_force():
    rng = np.random.default_rng(3)
    for n in range(0, 60):
        words = [b"ab"[i:i + 1] for i in rng.integers(0, 2, n)]
        assert quality.repeated_words(words) == plain_repeats(words)


def test_counts_of_odd_texts(spark):
    docs = documents(spark, odd_texts() + ["a # b\n\x1c\n \na # b\n\x1c\n| <x>"])
    got = [r["quality"] for r in quality.with_verdict(docs).orderBy("doc_id").collect()]
    assert [(g["n_words"], g["word_chars"]) for g in got[:7]] == [(0, 0), (0, 0), (0, 0), (1, 3), (1, 3), (2, 8), (5, 9)]
    assert (got[7]["n_words"], got[7]["n_repeat_words"]) == (30_000, 30_000)
    assert got[9]["n_dup_lines"] == 4
    assert (got[-1]["n_symbols"], got[-1]["n_dup_lines"]) == (5, 2)  # a file separator is a word here
    assert got[0]["base_failed"] and not got[0]["kept"]


def test_noise_lies_far_from_prose(spark):
    prose = [PROSE * k + " ".join(f"w{i}" for i in range(k * 7)) for k in range(5, 12)]
    noise = ["x$$$ ### y%%% " + " ".join(f"w{'abcdef'[i % 6]}{'ghijkl'[i // 6 % 6]}$$$###%%%" for i in range(300))]
    docs = documents(spark, prose + noise).selectExpr("doc_id", "text", "'en' lang")
    references = quality.language_references(docs.filter(f"doc_id < {len(prose)}"))
    far = {r["doc_id"]: r["quality"] for r in quality.with_verdict(docs, references).collect()}
    assert far[len(prose)]["char_distance"] > quality.MAX_CHAR_DISTANCE
    assert all(far[i]["char_distance"] < 0.2 and far[i]["word_distance"] < 0.2 for i in range(len(prose)))


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    p, q = np.array([3, 1, 0]), np.array([0, 0, 5])
    assert quality.js_distance(p, 2 * p) == 0
    assert abs(quality.js_distance(p, q) - 1) < 1e-12
    assert quality.js_distance(p, 0 * p) == 0


def test_other_columns_stay_and_empty_tables_pass(spark):
    docs = documents(spark, ["a b"])
    assert quality.with_verdict(docs).drop("quality").columns == [c for c in docs.columns if c != "quality"]
    assert quality.with_verdict(docs.limit(0)).count() == 0
