"""Mixing sources to target weights with whole copies of documents.

Every source gets a target of words.  Each of its documents would have to be
taken target / size times, which is seldom a whole number; pivotal rounding
makes it one at no cost in words.  Two documents with fractional copies trade
words until one of them has a whole number, in the direction drawn by lot so
that every document keeps its expected copies.  What the pair holds together
never changes, so a source ends within one document of its target.

The trades run in a reduction tree: each bucket of a source's documents
settles all but one, and those left over meet in the next, much smaller level.
"""

import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cimeter.llm.storage import as_struct, from_struct, staged

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2.0
BUCKET_ROWS = 2048
NEARLY = 1e-9

SETTLED = ("doc_id long, source string, size long, n_rows long, source_size double, target double, "
           "bucket long, buckets long, whole long, part double, copies long")


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` of all sizes.  No target exceeds ``most`` times its source; the
    excess goes to the others by weight.  That is filling vessels to one common
    level: with the vessels in order of the level at which they are full, the
    level is the highest of those each would reach if all before it were full.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    by_level = everywhere.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    level = ((F.sum("source_size").over(everywhere) * share
              - F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
             / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight.cast("double")).withColumn("most", most * F.col("source_size"))
            .withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
            .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
            .drop("weight", "most", "level"))


def settle(parts: list[float], words: list[float], draws: list[float]) -> int | None:
    """Round ``parts`` to 0 or 1 in place, keeping the sum of parts times words; the index left open, if any."""
    held = None
    for i, part in enumerate(parts):
        if not words[i]:
            parts[i] = float(draws[i] < part)
        elif held is None:
            held = i if NEARLY < part < 1 - NEARLY else None
        elif NEARLY < part < 1 - NEARLY:
            up = min((1 - parts[held]) * words[held], part * words[i])
            down = min(parts[held] * words[held], (1 - part) * words[i])
            moved = up if draws[i] * (up + down) < down else -down
            parts[held] += moved / words[held]
            parts[i] -= moved / words[i]
            done = held if not NEARLY < parts[held] < 1 - NEARLY else i
            parts[done] = float(round(parts[done]))
            held = i if done == held else held
            if not NEARLY < parts[held] < 1 - NEARLY:
                parts[held] = float(round(parts[held]))
                held = None
    return held


def _settle_bucket(bucket: pa.Table) -> pa.Table:
    """Fill in ``copies``, null for the one document that stays open with its ``part``.

    Long documents are settled first, so the open one is short and its rounding
    hardly moves the source off its target.
    """
    bucket = bucket.sort_by([("size", "descending"), ("draw", "ascending"), ("doc_id", "ascending")])
    column = {name: bucket[name].to_pylist() for name in ("part", "whole", "size", "n_rows", "draw", "buckets")}
    parts = column["part"]
    held = settle(parts, [size * n for size, n in zip(column["size"], column["n_rows"])], column["draw"])
    if held is not None and column["buckets"][0] == 1:
        parts[held], held = float(column["draw"][held] < parts[held]), None
    copies = [None if i == held else whole + round(part) for i, (whole, part) in enumerate(zip(column["whole"], parts))]
    return (bucket.drop_columns(["part", "draw"]).append_column("part", pa.array(parts, pa.float64()))
            .append_column("copies", pa.array(copies, pa.int64())))


def mix(documents: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words), n_rows, source_size, target and
    copies.  Rows that agree in doc_id, source and size get one decision;
    n_rows counts them.  A null text has size 0, a null source is a source of
    its own, and texts without words are taken about as often as others.
    The same rows give the same mix, however they are partitioned.
    """
    items = staged(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                    word_count().alias("size"))
                   .groupBy("doc_id", "source", "size").agg(F.count("*").alias("n_rows")), "mix-items")
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).cast("double").alias("source_size"),
                                        F.ceil(F.count("*") / BUCKET_ROWS).alias("buckets"))
    targets = staged(source_targets(sizes, weights, share, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    level = (items.alias("i").join(targets.alias("t"), F.expr("i.source <=> t.source"))
             .select("i.*", "source_size", "target",
                     F.pmod(F.xxhash64("doc_id", "size", F.lit("bucket")), "buckets").alias("bucket"), "buckets",
                     F.floor(rate + NEARLY).alias("whole"), F.greatest(F.lit(0.0), rate - F.floor(rate + NEARLY)).alias("part")))
    most_buckets = targets.agg(F.max("buckets")).first()[0] or 1
    settled = []
    while True:
        draw = F.pmod(F.xxhash64("doc_id", "size", F.lit(len(settled))), F.lit(1 << 52)) / float(1 << 52)
        out = staged(level.withColumn("draw", draw).groupBy("source", "bucket").applyInArrow(_settle_bucket, SETTLED),
                     "mix-level")
        settled.append(out.filter("copies IS NOT NULL"))
        if most_buckets == 1:
            break
        level = (out.filter("copies IS NULL").drop("copies")
                 .withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS))
                 .withColumn("buckets", F.ceil(F.col("buckets") / BUCKET_ROWS)))
        most_buckets = math.ceil(most_buckets / BUCKET_ROWS)
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id", "source", "size", "n_rows", F.col("source_size").cast("long"), "target", "copies")


def take_mix(documents: DataFrame, **options) -> DataFrame:
    """``documents`` with each row as often as the mix takes it; the columns stay as they are.

    The decisions are as many as the documents, so they are merged, never broadcast.
    """
    decisions = mix(documents, **options).filter("copies > 0").select("doc_id", "source", "size", "copies")
    rows = documents.select(as_struct(documents), F.col("doc_id").cast("long").alias("id"),
                            F.col("source").cast("string").alias("origin"), word_count().alias("words"))
    taken = rows.join(decisions.hint("merge"), F.expr("id <=> doc_id AND origin <=> source AND words = size"))
    return (taken.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*from_struct(documents)))
