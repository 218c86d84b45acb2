"""Connected components of a large graph by alternating star operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.llm.storage import staged


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node it reaches) of every node in ``links`` (a, b).

    Each step hangs neighbours onto the smallest node known to them: first the
    larger neighbours of a node, then the smaller ones with the node itself.
    Both are an aggregate and a join, so no node's neighbours are gathered in
    one place, and a chain of n links needs about log n rounds.  Each round is
    written out, which keeps plans short.
    """
    edges = staged(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                   "links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        hung = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = staged(hung.join(lowest, "a")
                       .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                 F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                       .select("e.a", "e.b").filter("a != b").distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
