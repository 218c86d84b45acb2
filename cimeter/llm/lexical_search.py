"""Ranked search for words: the best documents for each query text, exactly.

A document scores the sum of the query's terms, each weighted by how rare it is
and by how often it stands in the document for its length.  The documents are
indexed in shards (see ``postings``), and every shard finds its own best ones:

1. The lists of the query's terms are added up from the one with the highest
   possible score downwards, until the lists that remain can't lift a document
   seen nowhere yet among the best.  Those added so far are the essential lists.
2. The remaining lists only matter to documents found by then.  The bounds of
   their blocks tell which of these can still get among the best; the others
   are dropped before a block is unpacked.

The shards' best are then merged.
"""

import math
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cimeter.llm.postings import INDEX_DDL, NO_ID, index, terms_of, unpack
from cimeter.llm.storage import staged

# Queries are answered in blocks of about this many characters, which is what each task gets to hold.
QUERY_CHARS = 20_000_000
FOUND = "query long, doc_id long, score long"


def weight(n_documents: int, holding: int) -> int:
    """How much a term says that ``holding`` of all documents have."""
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * holding + 1)))


def length_factor(lengths: np.ndarray, n_documents: int, n_words: int) -> np.ndarray:
    """100 for a document of average length, more for longer ones."""
    return 25 + 75 * lengths * n_documents // max(n_words, 1)


@dataclass
class TermList:
    """One term's documents in a shard, packed in blocks."""

    weight: int
    first: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    packed: np.ndarray
    factors: np.ndarray
    whole: tuple[np.ndarray, np.ndarray] | None = field(default=None)

    def gain(self, often: np.ndarray, factors: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * often // (1000 * often + 8 * factors))

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, and what the term adds to their scores."""
        if self.whole is not None:
            return self.whole
        ends = np.append(self.offsets[1:], len(self.packed))
        gaps, often = unpack(np.concatenate([self.packed[self.offsets[b]:ends[b]] for b in blocks])).reshape(-1, 2).T
        # All blocks but a list's last are full, so each starts 128 places after the one before.
        starts = np.arange(len(blocks)) * 128
        run = np.cumsum(gaps)
        documents = run + np.repeat(self.first[blocks] - run[starts], np.diff(np.append(starts, len(gaps))))
        found = documents, self.gain(often + 1, self.factors[documents])
        if len(blocks) == len(self.first):
            self.whole = found
        return found


def best_documents(query: list[tuple[TermList, int]], doc_ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(doc_id, score) of a shard's ``k`` best documents for (list, occurrences in the query) pairs.

    Ties go to the smaller id.  Documents that score 0 are left out.
    """
    query = sorted(query, key=lambda q: -q[0].bounds.max() * q[1])
    bounds = [int(terms.bounds.max()) * times for terms, times in query]
    rest = sum(bounds)
    scores, limit = np.zeros(len(doc_ids), np.int64), 1
    essential = 0
    while essential < len(query) and rest >= limit:
        terms, times = query[essential]
        documents, gains = terms.unpacked(np.arange(len(terms.first)))
        scores[documents] += times * gains
        rest -= bounds[essential]
        essential += 1
        if len(scores) >= k:
            limit = max(limit, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
    open_ = np.flatnonzero(scores + rest >= limit)
    for (terms, times), bound in zip(query[essential:], bounds[essential:]):
        rest -= bound
        block = np.searchsorted(terms.first, open_, side="right") - 1
        possible = scores[open_] + rest + np.where(block >= 0, times * terms.bounds[block], 0)
        open_, block = open_[possible >= limit], block[possible >= limit]
        wanted = np.unique(block[block >= 0])
        if len(wanted):
            documents, gains = terms.unpacked(wanted)
            at = np.minimum(np.searchsorted(documents, open_), len(documents) - 1)
            scores[open_] += np.where(documents[at] == open_, times * gains[at], 0)
        if len(open_) >= k:
            limit = max(limit, int(np.partition(scores[open_], len(open_) - k)[len(open_) - k]))
    open_ = open_[scores[open_] >= limit]
    order = np.lexsort((doc_ids[open_], -scores[open_]))[:k]
    return list(zip(doc_ids[open_][order].tolist(), scores[open_][order].tolist()))


def search_shard(rows: pa.Table, queries: dict[int, Counter], weights: dict[str, int], n_documents: int, n_words: int,
                 k: int) -> pa.Table:
    """The best documents of one shard for every query, as rows of ``FOUND``."""
    own, lists = None, {}
    for row in rows.to_batches():
        for i, term in enumerate(row.column("term").to_pylist()):
            if term is None:
                own = [np.array(row.column(c)[i].values) for c in ("doc_ids", "lengths")]
    doc_ids, lengths = own
    factors = length_factor(lengths, n_documents, n_words)
    for batch in rows.to_batches():
        columns = [batch.column(c) for c in ("term", "first", "most", "shortest", "offsets", "packed")]
        for term, first, most, shortest, offsets, packed in zip(*columns):
            if term.is_valid and weights[term.as_py()] > 0:
                first, most, shortest, offsets = (np.array(c.values) for c in (first, most, shortest, offsets))
                made = TermList(weights[term.as_py()], first, most, offsets, np.frombuffer(packed.as_buffer(), np.uint8), factors)
                made.bounds = made.gain(most, length_factor(shortest, n_documents, n_words))
                lists[term.as_py()] = made
    found = [(query, doc_id, score) for query, terms in queries.items()
             for doc_id, score in best_documents([(lists[t], n) for t, n in terms.items() if t in lists], doc_ids, k)]
    query, doc_id, score = zip(*found) if found else ((), (), ())
    return pa.table({"query": pa.array(query, pa.int64()), "doc_id": pa.array(doc_id, pa.int64()),
                     "score": pa.array(score, pa.int64())})


def _search_block(spark: SparkSession, indexed: DataFrame, queries: dict[int, Counter], totals: tuple, k: int) -> DataFrame:
    """The shards' best documents for one block of queries."""
    n_shards, n_documents, n_words = totals
    terms = spark.createDataFrame([(t,) for t in sorted(set().union(*queries.values()))], "term string")
    # Bounded by the block of queries, so both may be held by every task.
    lists = indexed.join(F.broadcast(terms), "term", "left_semi")
    holding = {r["term"]: r["n"] for r in lists.groupBy("term").agg(F.sum("n_documents").alias("n")).collect()}
    weights = {term: weight(n_documents, n) for term, n in holding.items()}

    def run(rows: pa.Table) -> pa.Table:
        return search_shard(rows, queries, weights, n_documents, n_words, k)

    tasks = min(4 * n_shards + 1, 20_000)
    return (indexed.filter(F.col("term").isNull()).unionByName(lists.select(*indexed.columns))
            .repartition(tasks, "shard").groupBy("shard").applyInArrow(run, FOUND))


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best ``documents`` for each row of ``queries`` (item_id, text).

    Only documents that share a term with the query are listed, ties by doc_id.
    Null and empty texts match nothing.  Query rows that are equal count once;
    different texts under one item_id are ranked each on its own.  Documents
    whose doc_id repeats are ranked as often as they occur, and those without
    one come last among equals.  Other columns of both tables are ignored.
    """
    spark = documents.sparkSession
    indexed = staged(index(documents), "search-index")
    totals = tuple(indexed.filter(F.col("term").isNull()).agg(
        F.count("*"), F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first())
    asked = staged(queries.select("item_id", "text").distinct()
                   .withColumn("query", F.monotonically_increasing_id()), "search-queries")
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        terms = {r["query"]: Counter(term.decode() for term in terms_of(r["text"])) for r in rows}
        found = found.unionByName(_search_block(spark, indexed, terms, totals, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(asked.select("query", "item_id"), "query")
            .select("item_id", "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score"))
