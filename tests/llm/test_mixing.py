import random

from cimeter.llm import mixing
from tests.llm.corpus import as_rows, documents, odd_texts


def plain_targets(sizes):
    """Share by weight and reshare the excess until no source is above twice its size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > 2 * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_targets_match_repeated_resharing(spark):
    rng = random.Random(1)
    for _ in range(4):
        sizes = {s: rng.choice([0, 5, 90, 4000, 100_000]) for s in ["b", "a", None, "é", "Z", "😀", "￮"]}
        rows = spark.createDataFrame([(s, float(n)) for s, n in sizes.items()], "source string, source_size double")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        expected = plain_targets(sizes)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) <= 1e-6 * (1 + expected[s]) for s in got)


def test_settling_keeps_words_and_expected_copies():
    runs, mean = 3000, [0.0] * 5
    words, start = [3, 100, 20, 7, 50], [0.2, 0.9, 0.5, 0.35, 0.6]
    rng = random.Random(2)
    for _ in range(runs):
        parts = list(start)
        held = mixing.settle(parts, words, [rng.random() for _ in words])
        assert abs(sum(p * w for p, w in zip(parts, words)) - sum(p * w for p, w in zip(start, words))) < 1e-6
        assert all(p in (0, 1) for i, p in enumerate(parts) if i != held)
        mean = [m + p / runs for m, p in zip(mean, parts)]
    assert all(abs(m - p) < 0.04 for m, p in zip(mean, start))


def test_each_source_ends_within_one_document_of_its_target(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 8)  # several levels of the tree
    rng = random.Random(4)
    docs = documents(spark, ["w " * rng.randint(0, 40) for _ in range(900)], sources=("a", "a", "a", "b", None))
    mix = mixing.mix(docs)
    rows = mix.collect()
    assert len(rows) == 900 and {r["copies"] for r in rows} <= {0, 1, 2}
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["copies"] * r["size"] for r in own) - own[0]["target"]) <= 41
    assert as_rows(mix) == as_rows(mixing.mix(docs.repartition(7)))
    taken = mixing.take_mix(docs)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r["copies"] for r in rows)


def test_odd_rows_repeats_and_empty_tables(spark):
    docs = documents(spark, odd_texts())
    nameless = docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    rows = mixing.mix(docs.union(docs).union(nameless)).collect()
    assert sum(r["n_rows"] for r in rows) == 3 * docs.count()
    assert {r["size"] for r in rows if r["doc_id"] in (0, 1, 2)} == {0}
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.take_mix(docs.limit(0)).count() == 0
