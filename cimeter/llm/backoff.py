"""Stupid-backoff language-model scores of every document against all the others.

A word scores the share of its context's occurrences that it follows, or, if
that pair is unknown, 0.4 times its own share of the corpus:

    known pair v w     log(count(v w) / count(v))
    any other word w   log(0.4 * count(w) / words)

A text is no evidence for itself, so its own words and pairs are taken off all
counts before it is scored.  Whatever occurs in any other document counts.

Documents are dealt into blocks, and the n-grams into partitions by hash.  Each
block lists its distinct n-grams once, so a common word costs one entry per block
and not one per document.  A partition adds these lists up to its part of the
count table and joins that back to them: every block learns how often each of its
n-grams occurs outside it, and sums up the scores of its documents.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

BACKOFF = 0.4
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Characters of text in one block, which a task holds at a time.
BLOCK_CHARS = 12_000_000
# The partition in which blocks list how many words they have.
ALL_WORDS = -1


def block_words(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts in order as 64-bit hashes, case ignored, and each word's text number."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    found, lengths = [], []
    for text in texts:
        words = (text.as_py() or "").lower().encode().split()
        lengths.append(len(words))
        found.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    hashes = np.fromiter(map(xxh64_intdigest, number), np.uint64, len(number))
    return hashes[np.concatenate(found)] if number else hashes, np.repeat(np.arange(len(lengths)), lengths)


def block_grams(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and pairs, the text of each, and where each pair begins.  Pairs follow the words."""
    first = np.flatnonzero(text[1:] == text[:-1])
    pairs = words[first] * PAIR_FACTOR + words[first + 1]
    return np.concatenate([words, pairs]), np.concatenate([text, text[first]]), first


def to_bytes(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes, all highest bytes first and so on: those of small numbers are zero and compress well."""
    return values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(">i8").ravel().astype(np.int64)


def list_grams(rows: pa.Table, partition_bits: int) -> pa.Table:
    """The distinct words and pairs of one block with their counts, one row for each partition that has any."""
    words, text = block_words(rows.column("text"))
    grams, counts = np.unique(block_grams(words, text)[0], return_counts=True)
    partition = (grams >> np.uint64(1) >> np.uint64(63 - partition_bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(partition, prepend=-1))
    listed = [(ALL_WORDS, to_bytes(np.zeros(1, np.int64)), to_bytes(np.array([len(words)])))]
    for start, end in zip(starts, np.append(starts[1:], len(grams))):
        gaps = np.diff(grams[start:end].view(np.int64), prepend=0)
        listed.append((int(partition[start]), to_bytes(gaps), to_bytes(counts[start:end])))
    partitions, gaps, counts = zip(*listed)
    return pa.table({"block": pa.array([rows.column("block")[0].as_py()] * len(listed), pa.int32()),
                     "partition": pa.array(partitions, pa.int64()), "grams": pa.array(gaps, pa.binary()),
                     "counts": pa.array(counts, pa.binary())})


def count_outside(rows: pa.Table) -> pa.Table:
    """For each block's list in one partition, how often its n-grams occur in the other blocks."""
    lists = [np.cumsum(from_bytes(gaps.as_py())) for gaps in rows.column("grams")]
    counts = np.concatenate([from_bytes(n.as_py()) for n in rows.column("counts")])
    grams, place = np.unique(np.concatenate(lists), return_inverse=True)
    total = np.zeros(len(grams), np.int64)
    np.add.at(total, place, counts)
    outside = np.split(total[place] - counts, np.cumsum([len(part) for part in lists])[:-1])
    return pa.table({"block": rows.column("block"), "partition": rows.column("partition"),
                     "outside": pa.array([to_bytes(part) for part in outside], pa.binary())})


def score_block(rows: pa.Table, counted: pa.Table) -> pa.Table:
    """Scores of one block's documents, given what ``count_outside`` tells of its n-grams."""
    if not len(rows):
        return pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "log_score": pa.array([], pa.float64())})
    words, text = block_words(rows.column("text"))
    grams, of_text, first = block_grams(words, text)
    known, place, inside = np.unique(grams, return_inverse=True, return_counts=True)
    # The lists of the partitions in turn name the n-grams in the order of their hashes, after the number of words.
    outside = np.concatenate([from_bytes(part.as_py()) for part in counted.sort_by("partition").column("outside")])
    all_words, total = len(words) + int(outside[0]), inside + outside[1:]
    _, same, own = np.unique(of_text * len(known) + place, return_inverse=True, return_counts=True)
    elsewhere = total[place] - own[same]
    single, pairs = elsewhere[:len(words)], elsewhere[len(words):]
    n_words = np.bincount(text, minlength=len(rows))
    values = np.log(BACKOFF * np.maximum(single, 1) / np.maximum(all_words - n_words, 1)[text])
    seen = pairs > 0
    values[first[seen] + 1] = np.log(pairs[seen] / single[first[seen]])
    scores = np.bincount(text, values, minlength=len(rows)).astype(np.float64)
    return pa.table({"doc_id": rows.column("doc_id"), "n_words": pa.array(n_words), "log_score": pa.array(scores)})


def score(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, log_score and mean_log_score of every document against all others.

    Each row is a document of its own, whether its doc_id repeats or is missing.
    Texts without words, null ones included, have log_score 0 and no mean.
    """
    blocks = 1 + (documents.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    partition_bits = (2 * blocks - 1).bit_length()
    # Both the lists and the scores start from this exchange.
    dealt = documents.select(F.col("doc_id").cast("long"), "text", block.alias("block")).repartition(2 * blocks, "block")
    outside = (dealt.groupBy("block")
               .applyInArrow(lambda rows: list_grams(rows, partition_bits), "block int, partition long, grams binary, counts binary")
               .repartition(2 * blocks, "partition").groupBy("partition")
               .applyInArrow(count_outside, "block int, partition long, outside binary"))
    return (dealt.groupBy("block").cogroup(outside.groupBy("block"))
            .applyInArrow(score_block, "doc_id long, n_words long, log_score double")
            .withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words"))))
