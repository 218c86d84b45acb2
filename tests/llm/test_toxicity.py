import random

import numpy as np

from cimeter.llm import recurrent, toxicity
from tests.llm.corpus import documents, odd_texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {k: w.astype(np.float64) for k, w in recurrent.new_weights(3, 4, rng).items()}
    x, labels, importance = rng.normal(size=(6, 5, 3)), np.array([0, 1, 1, 0, 1.0]), np.array([1, 2, 1, 1, 3.0])

    def loss():
        p = recurrent.forward(weights, x).astype(np.float64)
        return -(importance * (labels * np.log(p) + (1 - labels) * np.log(1 - p))).sum() / importance.sum()

    slope = recurrent.gradients(weights, x, labels, importance)
    for name, w in weights.items():
        place = tuple(rng.integers(0, n) for n in w.shape)
        kept, step = w[place], 1e-2
        w[place] = kept + step
        above = loss()
        w[place] = kept - step
        numeric = (above - loss()) / (2 * step)
        w[place] = kept
        assert abs(numeric - slope[name][place]) < 1e-3 + 0.02 * abs(numeric)


def corpus(n, seed):
    """Made-up texts; toxic ones hold one of a few insults, some in forms never trained on."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 8))) for _ in range(400)]
    texts, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 200))
        if i % 5 == 0:
            text.insert(rng.randint(0, len(text)), "blockhead" + rng.choice(["", "s", "ed", f"{i}x", "!!"]))
        texts.append(" ".join(text))
        labels.append(int(i % 5 == 0))
    return texts, labels


def test_held_out_accuracy_and_whole_texts(spark):
    texts, labels = corpus(900, 1)
    model = toxicity.train_model(texts[:600], labels[:600])
    found = model.scores(texts[600:]) >= 0.7
    assert (found == np.array(labels[600:], bool)).mean() > 0.95
    end = "calm " * 50_000 + "blockheads"
    docs = documents(spark, [end, "calm " * 50_000] + odd_texts())
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] >= 0.7 > scores[1]
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_passages_of_half_a_window_lie_whole_in_one():
    weights = recurrent.new_weights(toxicity.INPUTS, toxicity.HIDDEN, np.random.default_rng(1))
    model = toxicity.ToxicityModel({f"w{i}": 4.0 * i for i in range(300)}, {}, weights)
    x, _ = model.windows([" ".join(f"w{i}" for i in range(300))])
    windows = [set(window.tolist()) for window in x[..., 0].T]
    assert all(any(window.issuperset(range(i, i + 17)) for window in windows) for i in range(300 - 16))


def test_training_takes_ten_thousand_documents(spark):
    docs = spark.range(10_500).selectExpr("id AS doc_id", "'a' AS text", "CAST(id % 2 AS int) AS toxic")
    texts, labels = toxicity.training_sample(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert len(texts) == len(labels) == 10_000


def test_without_both_labels_there_is_no_model(spark):
    assert toxicity.train_model(["a", "b"], [0, 0]) is None
    labels = spark.createDataFrame([(0, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    assert toxicity.training_sample(documents(spark, [None, "b"]), labels) == ([""], [1])
    assert {r["score"] for r in toxicity.score(documents(spark, ["a"]), None).collect()} == {0.0}
