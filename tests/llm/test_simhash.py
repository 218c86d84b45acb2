import random

import pytest
import xxhash

from cimeter.llm import simhash
from cimeter.llm.components import connected_components
from tests.llm.corpus import as_rows, documents, odd_texts


def plain_fingerprint(text):
    """Word by word and bit by bit."""
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        lower = lower.replace(c, " ")
    words = [w for w in lower.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable id by repeated passes over all pairs."""
    label = dict(prints)
    label = {i: i for i in label}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if label[j] < label[i] and bin((a ^ b) & (1 << 64) - 1).count("1") <= 2:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", [t for t in odd_texts() if len(t or "") < 100_000] + ["A b C d e", "a b"])
def test_fingerprint_counts_every_shingle(text):
    assert simhash.fingerprint(text) & (1 << 64) - 1 == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    near = [rng.getrandbits(64) for _ in range(6)]
    near += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for p in near for _ in range(12)]
    near += [near[0] ^ (1 << k + 1) - 1 for k in range(0, 30, 2)]  # a chain, each link two bits on
    signed = [p - (1 << 64) if p >> 63 else p for p in near]
    distinct = spark.createDataFrame([(p,) for p in set(signed)], "fingerprint long")
    roots = dict(map(tuple, connected_components(simhash.fingerprint_links(distinct)).collect()))
    label = plain_groups(list(enumerate(signed)))
    for i in range(len(signed)):
        for j in range(i):
            same = roots.get(signed[i], signed[i]) == roots.get(signed[j], signed[j])
            assert same == (label[i] == label[j])


def test_close_pairs_in_one_large_bucket():
    import numpy as np
    rng = random.Random(9)
    prints = np.array(rng.sample(range(1 << 16), 300), np.uint64)
    group = np.array([i // 170 for i in range(300)])
    expected = {(i, j) for j in range(300) for i in range(j)
                if group[i] == group[j] and bin(int(prints[i] ^ prints[j])).count("1") <= 2}
    assert set(simhash.close_pairs(prints, group, list(range(16)))) == expected


def test_odd_rows_and_repeats(spark):
    docs = documents(spark, odd_texts())
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs.union(docs)).collect()}
    assert found[0]["fingerprint"] == found[1]["fingerprint"] == 0
    assert found[2]["component_id"] == 0
    assert found[4]["component_id"] == 3
    kept = simhash.keep_one_per_group(docs.union(docs))
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(ids) == sorted(i for i, r in found.items() if r["component_id"] == i)


def test_rows_without_id_stay(spark):
    docs = documents(spark, ["a b c", "a b c"])
    nameless = docs.selectExpr("cast(null as long) doc_id", *docs.columns[1:])
    assert simhash.keep_one_per_group(nameless).count() == 2
    assert [r["component_id"] for r in simhash.near_duplicates(nameless).collect()] == [None, None]


def test_different_texts_under_one_id_both_stay(spark):
    docs = documents(spark, ["one text about cats", "another one on ships at sea", "one text about cats"])
    same_id = docs.withColumn("doc_id", docs["doc_id"] * 0 + 7)
    assert sorted(r["text"] for r in simhash.keep_one_per_group(same_id).collect()) == [
        "another one on ships at sea", "one text about cats"]


def test_empty_table(spark):
    docs = documents(spark, ["a"]).limit(0)
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.keep_one_per_group(docs).count() == 0


def test_component_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)]
    roots = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert as_rows(roots.groupBy("root").count()) == [(0, 50), (100, 39)]
