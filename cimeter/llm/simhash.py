"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per position of a 64-bit hash: 1 where over half of
the text's word shingles have that bit set.  Documents whose fingerprints
differ in at most two bits are linked, and linked documents form groups.

No pair of documents is ever formed without evidence.  Documents with equal
fingerprints are first reduced to one row.  Each fingerprint is then cut into
eight bytes; two changed bits touch at most two of them, so close fingerprints
agree on the other six for at least one of the 28 ways to leave two bytes out.
A bucket shares 48 bits and so holds at most 65,536 fingerprints, whatever the
data.  Inside a bucket the comparison is bit-sliced.
"""

from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cimeter.llm.components import connected_components
from cimeter.llm.storage import as_struct, from_struct, staged

HASH_SEED = 42
RADIUS = 2
LEFT_OUT = list(combinations(range(8), 2))


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words, which
    is what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0] + [end + 1 for end in ends]
    set_bits, n = np.zeros(64, np.int64), len(words) - width + 1
    for first in range(0, n, 1 << 16):  # a bounded number of shingles in memory
        last = min(first + (1 << 16), n)
        digests = b"".join([xxh64_digest(joined[a:b], HASH_SEED)
                            for a, b in zip(starts[first:last], ends[first + width - 1:last + width - 1])])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        set_bits += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * set_bits > n).view(">i8")[0])


def fingerprints(documents: DataFrame, width: int = 3) -> DataFrame:
    """doc_id and fingerprint of every document; a null text counts as empty."""
    def run(batches):
        for batch in batches:
            found = [fingerprint(text.as_py(), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())],
                                             ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _bit_plane(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def close_pairs(prints: np.ndarray, group: np.ndarray, positions: list[int], radius: int = RADIUS):
    """Index pairs of one group whose fingerprints differ in at most ``radius`` of the bit positions.

    Bit ``i`` of a plane is that bit of the ``i``-th fingerprint, so one XOR of
    a plane with itself shifted by ``r`` compares every fingerprint with the one
    ``r`` places on.  The distances are kept in bit-sliced counters, updated by
    carry-save addition; a pair leaves once its counter passes the radius, and
    the remaining planes are skipped when no pair is left.
    """
    planes = [_bit_plane((prints >> np.uint64(p)) & np.uint64(1)) for p in positions]
    too_far, n = radius + 1, len(prints)
    for r in range(1, n):
        same_group = group[r:] == group[:-r]
        if not same_group.any():
            return
        near = _bit_plane(same_group)
        counter = [0] * too_far.bit_length()
        for plane in planes:
            carry = (plane ^ (plane >> r)) & near
            for k, digit in enumerate(counter):
                counter[k], carry = digit ^ carry, digit & carry
            passed = near
            for k, digit in enumerate(counter):
                passed &= digit if too_far >> k & 1 else ~digit
            near &= ~passed
            if not near:
                break
        if near:
            bits = np.unpackbits(np.frombuffer(near.to_bytes((n + 7) // 8, "little"), np.uint8), bitorder="little")
            for i in np.flatnonzero(bits):
                yield int(i), int(i) + r


def _spanning_links(pairs) -> list[tuple[int, int]]:
    """The pairs needed to keep connected what ``pairs`` connect."""
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    kept = []
    for a, b in pairs:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[rb] = ra
            kept.append((a, b))
    return kept


def fingerprint_links(distinct_prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints within two bits of each other."""
    keys = F.array(*[
        F.struct(F.lit(k).alias("left_out"),
                 F.col("fingerprint").bitwiseAND(F.lit(_mask(k))).alias("key"))
        for k in range(len(LEFT_OUT))])
    # One fingerprint becomes 28 rows here, so even few of them are worth spreading first.
    tasks = int(distinct_prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (distinct_prints.repartition(tasks, "fingerprint").select("fingerprint", F.explode(keys).alias("k"))
               .groupBy("k.left_out", "k.key").agg(F.collect_list("fingerprint").alias("members"))
               .filter(F.size("members") > 1).select("left_out", "members"))

    def run(frames):
        for frame in frames:
            for left_out, part in frame.groupby("left_out"):
                prints = np.concatenate(part["members"].to_list()).astype(np.int64).view(np.uint64)
                group = np.repeat(np.arange(len(part)), part["members"].str.len())
                positions = [8 * byte + bit for byte in LEFT_OUT[left_out] for bit in range(8)]
                links = _spanning_links(close_pairs(prints, group, positions))
                signed = prints.view(np.int64)
                yield pd.DataFrame({"a": [signed[a] for a, _ in links], "b": [signed[b] for _, b in links]},
                                   dtype="int64")

    return buckets.mapInPandas(run, "a long, b long").distinct()


def _mask(left_out: int) -> int:
    """A signed 64-bit mask of all bits but those of the two bytes left out."""
    mask = (1 << 64) - 1 - sum(0xFF << 8 * byte for byte in LEFT_OUT[left_out])
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(documents: DataFrame, width: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``documents``.

    component_id is the smallest doc_id of the linked group, the row's own
    included; it is null only where no member has a doc_id.  Texts without
    words have fingerprint 0 and are linked like any other.  Repeated rows get
    equal results; other columns are ignored.
    """
    prints = staged(fingerprints(documents, width), "fingerprints")
    member = _members(prints)
    groups = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = member.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _members(prints: DataFrame) -> DataFrame:
    """Every distinct fingerprint with its smallest doc_id and the root of its linked group."""
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = connected_components(fingerprint_links(smallest.select("fingerprint")))
    return smallest.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))


def keep_one_per_group(documents: DataFrame, width: int = 3) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest doc_id, all columns kept.

    Different texts under one doc_id belong to different groups, so a row is
    found again by its doc_id and fingerprint.  Rows without a doc_id can't be
    told apart, so they all stay.
    """
    print_of = F.udf(lambda text: fingerprint(text, width), "long", useArrow=True)
    # Kept beside the documents, so that no text is hashed twice.
    marked = staged(documents.select(as_struct(documents), F.col("doc_id").cast("long").alias("doc_id"),
                                     print_of("text").alias("fingerprint")), "fingerprinted")
    kept = (_members(marked.select("doc_id", "fingerprint")).filter("doc_id IS NOT NULL")
            .groupBy("root").agg(F.min(F.struct("doc_id", "fingerprint")).alias("first")).select("first.*"))
    first = marked.join(kept, ["doc_id", "fingerprint"], "left_semi").dropDuplicates(["doc_id", "fingerprint"])
    return first.unionByName(marked.filter("doc_id IS NULL")).select(*from_struct(documents))
