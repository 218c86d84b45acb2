"""Finding passages that repeat themselves word for word, several times in a row.

A periodic run is a stretch of words in which every word equals the one
``period`` places on, for at least four periods.  Boilerplate, stuck generators
and copied table rows look like this, whatever the repeated passage says.

A run of period q repeats every short passage in it q words later.  So each text
is indexed by its passages of k words, for k = 5, 15, 45 and so on, and each
passage is paired with its next occurrence.  Length k finds the periods from
k / 3 to k: a run of four such periods is sure to hold a passage of k words
twice, and the next occurrence is exactly one period away.  Each pair is a seed
that is extended in both directions as far as the words agree; a table of how
far each distance is covered keeps the other seeds of a run from being extended
again.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_PERIODS = 4
MIN_WORDS = 6
FIRST_SEED = 5
# Odd numbers without a pattern, to tell most passages apart by one sum.
FACTORS = (0x1B873593CC9E2D51, 0x27D4EB2F165667C5, 0x165667919E3779F9, 0x2545F4914F6CDD1D, 0x369DEA0F31A53F85)

RUN = "struct<start: long, length: long, period: long>"
RUNS = f"struct<runs: array<{RUN}>, collapsed: string>"


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each two numbers side by side; equal pairs get equal numbers, below the array's size."""
    return np.unique(left * (right.max(initial=0) + 1) + right, return_inverse=True)[1]


def passages(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths k and, for each, one number per passage of k words; equal passages have equal numbers.

    Stops when no passage occurs twice, as then no longer one does.
    """
    k = FIRST_SEED
    if len(words) <= k:
        return
    sums = np.sort(sum(words[i:len(words) - k + 1 + i] * factor for i, factor in enumerate(FACTORS)))
    if not (sums[1:] == sums[:-1]).any():  # equal passages have equal sums
        return
    two = _pairs(words[:-1], words[1:])
    names = _pairs(_pairs(two[:-2], two[2:])[:-1], words[4:])
    while True:
        yield k, names
        if len(names) <= 2 * k or names.max() + 1 == len(names):
            return
        names = _pairs(_pairs(names[:-2 * k], names[k:-k]), names[2 * k:])
        k *= 3


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays are equal."""
    n, done, step = min(len(a), len(b)), 0, 32
    while done < n:
        end = min(done + step, n)
        different = np.flatnonzero(a[done:end] != b[done:end])
        if different.size:
            return done + int(different[0])
        done, step = end, 2 * step
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text, whose words are given as numbers, by start and period."""
    runs, shorter = [], 0
    for k, names in passages(words):
        order = np.argsort(names, kind="stable")
        distance = np.diff(order)
        seeds = np.flatnonzero((names[order[1:]] == names[order[:-1]]) & (distance > shorter) & (distance <= k))
        covered: dict[int, int] = {}
        for i, period in sorted(zip(order[seeds].tolist(), distance[seeds].tolist())):
            if i < covered.get(period, 0):
                continue
            covered[period] = i + agreeing(words[i:], words[i + period:])
            start = i - agreeing(words[:i][::-1], words[period:i + period][::-1])
            length = covered[period] + period - start
            if length >= max(MIN_WORDS, MIN_PERIODS * period):
                runs.append((start, length, period))
        shorter = k
    return sorted(runs, key=lambda run: (run[0], run[2]))


def read_text(text: str | None) -> tuple[list[tuple[int, int, int]], str]:
    """Runs of a text, and the text with each run cut down to its first period and one space between words."""
    words = (text or "").encode().split()
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode()


def with_runs(documents: DataFrame, column: str = "repetition") -> DataFrame:
    """``documents`` with a struct column of the periodic runs in ``text`` and the text without them.

    ``runs`` lists start, length and period in words, by start and period.
    ``collapsed`` keeps the first period of each run.  Words are separated by
    ASCII white space and compared exactly.  A null or blank text has no runs
    and collapses to an empty text.  Repeated rows and all other columns stay; a
    column of the name ``column`` is replaced.
    """
    @F.arrow_udf(RUNS)
    def found(texts: pa.Array) -> pa.Array:
        read = [read_text(text.as_py()) for text in texts]
        offsets = np.cumsum([0, *(len(runs) for runs, _ in read)], dtype=np.int32)
        parts = np.array([run for runs, _ in read for run in runs], np.int64).reshape(-1, 3)
        runs = pa.StructArray.from_arrays([pa.array(part) for part in parts.T], ["start", "length", "period"])
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array([text for _, text in read], pa.string())],
            ["runs", "collapsed"])

    return documents.withColumn(column, found("text"))
