"""Exact top-k search by inner product over a bit-sliced index.

Vectors are stored in blocks, each dimension as bitmaps: one per binary digit,
with one bit per row.  A query adds up bitmaps instead of reading rows.  The
sum is again bit-sliced, and the best rows are found from its highest digit
down; rows that tie at the boundary are settled by their ids.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048


def _bitmap(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _rows(bitmap: int, n: int) -> np.ndarray:
    raw = np.frombuffer(bitmap.to_bytes((n + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little"))


def _add(columns: list[list[int]]) -> list[int]:
    """The binary digits of the sum of all bitmaps, those in ``columns[k]`` counting 2 ** k per row."""
    total, k = [], 0
    while k < len(columns):
        column = columns[k]
        while len(column) > 1:
            a, b, c = column.pop(), column.pop(), column.pop() if column else 0
            either = a ^ b
            column.append(either ^ c)
            carry = a & b | either & c
            if carry:
                if k + 1 == len(columns):
                    columns.append([])
                columns[k + 1].append(carry)
        total.append(column[0] if column else 0)
        k += 1
    return total


class SlicedBlock:
    """Bit slices of some rows; ``ids`` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.n = ids, vectors, len(ids)
        raised = vectors - vectors.min(initial=0)
        digits = int(raised.max(initial=0)).bit_length()
        self.all = (1 << self.n) - 1
        self.slices = [[_bitmap(column >> k & 1) for k in range(digits)] for column in raised.T]
        # A negative weight counts how far a row lies below the top instead.
        self.inverse = [[self.all ^ bits for bits in slices] for slices in self.slices]

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k highest (score, id) for a query among rows of other ids, ties to the smaller id."""
        digits = int(np.abs(query).max(initial=0)).bit_length() + max(map(len, self.slices), default=0)
        columns = [[] for _ in range(digits)]
        for i, weight in enumerate(query.tolist()):
            for shift in range(abs(weight).bit_length()):
                if abs(weight) >> shift & 1:
                    for digit, bits in enumerate(self.slices[i] if weight > 0 else self.inverse[i]):
                        columns[shift + digit].append(bits)
        same = np.searchsorted(self.ids, [query_id, query_id + 1])
        tied = self.all ^ ((1 << int(same[1])) - (1 << int(same[0])))
        sure = 0
        for bits in reversed(_add(columns)):
            higher = tied & bits
            if (sure | higher).bit_count() <= k:
                sure, tied = sure | higher, tied & ~bits
            else:
                tied = higher
        rows = [*_rows(sure, self.n), *_rows(tied, self.n)[:max(0, k - sure.bit_count())]]
        return [(int(self.vectors[row] @ query), int(self.ids[row])) for row in rows]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of equal width; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _search(k: int):
    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            width = max(queries["vector"].str.len().max(), rows["vector"].str.len().max())
            rows = rows.sort_values("vec_id")
            block = SlicedBlock(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width))
            for query_id, query in zip(queries["vec_id"].to_list(), _matrix(queries["vector"], width)):
                found += [(query_id, vec_id, score) for score, vec_id in block.top(query_id, query, k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def quantised(embeddings: DataFrame) -> DataFrame:
    """vec_id and ``vector``, each component x as floor(256 x).

    Vectors that are null or hold a null or non-finite component are left out, as are rows without vec_id.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k rows with the highest inner product for each query.

    Both tables hold vec_id and an integer ``vector``.  A row of the query's own
    id is no candidate; repeated rows are candidates each.  If a query id
    repeats, its smallest vector is taken.  Blocks of rows meet blocks of
    queries, so no task holds more than one of each, and a query's results
    are ranked from k rows per block.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    every_block, every_query_block = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, query_blocks))
    placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).cast("int")).withColumn(
        "query_block", every_query_block)
    asked = queries.withColumn("query_block", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int")).withColumn(
        "block", every_block)
    found = asked.groupBy("block", "query_block").cogroup(placed.groupBy("block", "query_block")).applyInPandas(
        _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
