import random

from cimeter.llm import vector_search as vs


def plain_top(rows, query_id, query, k):
    scored = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != query_id)
    return [(i, -s) for s, i in scored[:k]]


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vs, "BLOCK_ROWS", 90)
    monkeypatch.setattr(vs, "QUERY_ROWS", 7)
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.5, -0.25, rng.uniform(-3, 3)]) for _ in range(6)]) for i in range(300)]
    rows += [(300 + i, rows[i % 3][1]) for i in range(100)]  # ties
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    ready = vs.quantised(table)
    vectors = [(r["vec_id"], r["vector"]) for r in ready.collect()]
    got = vs.top_k(ready.filter("vec_id % 10 = 0"), ready, 5).orderBy("query_id", "rank").collect()
    for query_id, query in vectors:
        if query_id % 10 == 0:
            assert [(r["vec_id"], r["score"]) for r in got if r["query_id"] == query_id] == plain_top(vectors, query_id, query, 5)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, None), (2, [None, 1.0]), (3, [float("nan")]), (4, [float("inf"), 1.0]), (5, []),
            (6, [0.001, -0.001]), (None, [1.0, 1.0])]
    ready = vs.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS vector", "2 AS block"))
    assert {r["vec_id"]: r["vector"] for r in ready.collect()} == {0: [256, 0], 5: [], 6: [0, -1]}
    found = vs.top_k(ready, ready, 5)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 5, 0), (0, 2, 6, 0), (5, 1, 0, 0), (5, 2, 6, 0), (6, 1, 0, 0), (6, 2, 5, 0)]
    assert vs.top_k(ready.limit(0), ready.limit(0)).count() == 0
