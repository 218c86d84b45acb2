import random

import numpy as np

from cimeter.llm import repetition
from tests.llm.corpus import documents, odd_texts


def plain_runs(words):
    """Runs found by trying every period at every place."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            smallest = not any(part[q:] == part[:-q] for q in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                runs.append((start, length, period))
            start = max(end, start + 1) if end > start else start + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def test_runs_match_trying_every_period():
    choose = random.Random(5)
    for size in range(400):
        alphabet = choose.choice([1, 2, 3, 8])
        words = [choose.randrange(alphabet) for _ in range(choose.randrange(60))]
        if size % 2:
            passage = [choose.randrange(3) for _ in range(choose.randrange(1, 40))]
            words = words[:20] + passage * choose.randrange(3, 9) + passage[:3] + words[20:]
        assert repetition.find_runs(np.array(words, np.int64)) == plain_runs(words), words


def test_long_periods_and_collapsed_text(spark):
    passage = " ".join(f"w{i}" for i in range(5000))
    texts = [*odd_texts(), f"start  {passage}\n{passage} {passage} {passage} end", "a b a b a b a b c", "a a a a a"]
    docs = documents(spark, texts)
    rows = repetition.with_runs(docs).orderBy("doc_id").collect()
    assert repetition.with_runs(docs).columns == [*docs.columns, "repetition"]
    found = {text: ([tuple(run) for run in row["repetition"]["runs"]], row["repetition"]["collapsed"])
             for text, row in zip(texts, rows)}
    assert found[None] == found[""] == found[" \t\n\x0b"] == ([], "")
    assert found["word " * 30_000] == ([(0, 30_000, 1)], "word")
    assert found["\n".join(["same line here"] * 5)] == ([(0, 15, 3)], "same line here")
    assert found[texts[-3]] == ([(1, 20_000, 5000)], f"start {passage} end")
    assert found["a b a b a b a b c"] == ([(0, 8, 2)], "a b c")
    assert found["a a a a a"] == ([], "a a a a a")
    assert repetition.with_runs(docs.limit(0)).count() == 0
    assert repetition.with_runs(docs.union(docs)).count() == 2 * len(texts)
