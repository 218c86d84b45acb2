"""Finding secrets in texts by who else has them, in DataFrame and SQL functions only.

Three patterns with their length checks always count: a value assigned to a name
such as ``password``, a cloud access key, and a long hexadecimal number.  A looser
pattern proposes any other long key.  Whether a value is in use is told by the
whole corpus: a key in a tutorial or a test is copied from owner to owner, while
a real one leaks from a single place.  So the hash of each value is counted by
the documents and the owners that hold it, and a value is live if it looks random
and few owners have it.  Live proposals are added to what the patterns found.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cimeter.llm.spans import in_order, matches, outside
from cimeter.llm.storage import as_struct, staged

KINDS = ("assign", "access", "hex", "key")

# Possessive repeats keep the patterns linear without changing what they match.
STRICT = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+[A-Za-z0-9+/_.=-]++""",
    "access": r"AKIA[A-Z0-9]++",
    "hex": r"(?<![0-9a-f])[0-9a-f]{16,}+",
}
ASSIGNED = r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
MIN_ASSIGNED = 12
MIN_ACCESS = 18

# A long key of letters and digits; the look-behind lets each be tried once.
LOOSE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+"

# Random keys change between letters and digits all the time, names and dates don't.
MIN_CHANGES = 3
UUID = r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
# A value that more owners hold is an example.
MAX_OWNERS = 2


def _values(text: Column, kind: str) -> Column:
    """Spans of a strict pattern as (kind, start, end, value), failing ones dropped."""
    def value(match: Column) -> Column:
        return F.regexp_extract(match, ASSIGNED, 1) if kind == "assign" else match

    shortest = {"assign": MIN_ASSIGNED, "access": MIN_ACCESS}.get(kind, 0)
    valid = F.filter(matches(text, STRICT[kind]), lambda s: F.length(value(s["match"])) >= shortest)
    return F.transform(valid, lambda s: _span(kind, s, value(s["match"])))


def _span(kind: str, s: Column, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), value.alias("value"))


def looks_random(value: Column) -> Column:
    """Whether a key changes from letter to digit as often as random ones do, and is no UUID."""
    changes = F.regexp_count(value, F.lit("[A-Za-z][0-9]"))
    return (changes >= MIN_CHANGES) & ~value.rlike(UUID)


def with_candidates(documents: DataFrame) -> DataFrame:
    """``documents`` with ``base_spans`` (kind, start, end) and ``candidates``: those and the proposed keys.

    A candidate also has the ``hash`` of its value and whether it looks
    ``random``.  A null text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    strict = F.concat(*[_values(text, kind) for kind in STRICT])
    loose = F.transform(matches(text, LOOSE), lambda s: _span("key", s, s["match"]))
    judged = F.transform(F.concat("strict", outside(F.col("loose"), F.col("strict"))), lambda s: F.struct(
        s["kind"], s["start"], s["end"], F.xxhash64(s["value"]).alias("hash"), looks_random(s["value"]).alias("random")))
    found = documents.select(as_struct(documents), strict.alias("strict"), loose.alias("loose"))
    return found.select("document", in_order(F.col("strict"), KINDS).alias("base_spans"), judged.alias("candidates"))


def find_secrets(documents: DataFrame, owner: str = "source") -> DataFrame:
    """doc_id, ``base_spans``, ``spans``, ``n_live`` and ``n_copied`` of every document.

    ``spans`` holds the base spans and the live proposals; ``n_live`` counts the
    live ones of both and ``n_copied`` those that too many owners share.
    ``owner`` names the column that says whom a document belongs to; documents
    without one share an unknown owner.  Each row is a document of its own, even
    if its id repeats.  Null and empty texts have no spans.
    """
    found = staged(with_candidates(documents).select(
        F.monotonically_increasing_id().alias("row"), F.col("document.doc_id").alias("doc_id"),
        F.col(f"document.`{owner}`").alias("owner"), "base_spans", "candidates"), "secret-candidates")
    # Counted per owner first, so that a value in a third of all documents shrinks to one row per task and owner.
    held = found.select("owner", F.explode(F.array_distinct(F.transform("candidates", lambda c: c["hash"]))).alias("hash"))
    owners = (held.groupBy("hash", "owner").agg(F.count("*").alias("documents"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents")))
    copied = F.col("owners") > MAX_OWNERS
    judged = (found.select("row", F.explode("candidates").alias("c")).join(owners, F.col("c.hash") == owners["hash"])
              .groupBy("row").agg(
                  F.collect_list(F.when(~copied & F.col("c.random") & (F.col("c.kind") == "key"),
                                        F.struct("c.kind", "c.start", "c.end"))).alias("added"),
                  F.count_if(~copied & F.col("c.random")).alias("n_live"), F.count_if(copied).alias("n_copied")))
    added = F.coalesce("added", F.array().cast("array<struct<kind:string,start:int,end:int>>"))
    return found.join(judged, "row", "left").select(
        "doc_id", "base_spans", in_order(F.concat("base_spans", added), KINDS).alias("spans"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_live", "n_copied")])
