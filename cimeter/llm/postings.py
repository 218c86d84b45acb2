"""An inverted index of texts in compressed blocks.

The documents are indexed in shards.  A shard holds, for each of its terms, the
documents that contain it and how often.  Such a list is cut into blocks of 128
documents, and the highest number of occurrences and the shortest document of a
block are kept beside it: together they bound every score in the block without
unpacking it.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 128
# A shard is closed once it has this many words, so its lists fit in a task's memory.
SHARD_WORDS = 2_000_000
NO_ID = np.iinfo(np.int64).max

# One row per term of a shard, and one without a term for the shard's documents.
INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.string()), ("n_documents", pa.int64()), ("n_words", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("first", pa.list_(pa.int64())), ("most", pa.list_(pa.int64())), ("shortest", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("packed", pa.binary())])
INDEX_DDL = ("shard long, term string, n_documents long, n_words long, doc_ids array<long>, lengths array<long>, "
             "first array<long>, most array<long>, shortest array<long>, offsets array<long>, packed binary")

# Letters, digits and everything beyond ASCII belong to terms.
_SEPARATED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z lower-cased."""
    return (text or "").encode().lower().translate(_SEPARATED).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, lowest first, the last byte of each below 128; and where each number starts."""
    sizes = 1 + sum((values >> 7 * k > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    starts, packed = ends - sizes, np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        held = sizes > k
        packed[starts[held] + k] = values[held] >> 7 * k & 127 | 128 * (sizes[held] > k + 1)
    return packed, starts


def unpack(packed: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(packed < 128) + 1
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    place = np.arange(len(packed)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((packed & 127).astype(np.int64) << 7 * place, starts)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def index_shard(shard: int, doc_ids: list[int], lengths: list[int], words: np.ndarray, terms: list[bytes]) -> pa.Table:
    """The rows of one shard; ``words`` are its documents' words in order, as places in ``terms``."""
    n, size = len(doc_ids), np.array(lengths, np.int64)
    keys, often = np.unique(words * n + np.repeat(np.arange(n), size), return_counts=True)
    term, doc = np.divmod(keys, max(n, 1))
    lists = np.searchsorted(term, np.arange(len(terms)))
    place = np.arange(len(doc)) - lists[term]
    blocks = np.flatnonzero(place % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[blocks] = 0
    packed, at = pack(np.stack([gaps, often - 1], axis=1).ravel())
    at = np.append(at[::2], len(packed))
    block_lists = np.searchsorted(blocks, lists)
    of_list = {
        "first": doc[blocks], "most": np.maximum.reduceat(often, blocks) if len(blocks) else often,
        "shortest": np.minimum.reduceat(size[doc], blocks) if len(blocks) else often,
        "offsets": at[blocks] - at[lists[term[blocks]]]}
    held = np.diff(np.append(lists, len(doc)))
    rows = {"shard": pa.array(np.full(len(terms), shard)), "term": pa.array(terms, pa.binary()).cast(pa.string()),
            "n_documents": pa.array(held), **{name: _lists(v, block_lists) for name, v in of_list.items()},
            "packed": pa.Array.from_buffers(pa.binary(), len(terms), [
                None, pa.py_buffer(np.append(at[lists], len(packed)).astype(np.int32)), pa.py_buffer(packed)])}
    own = {"shard": [shard], "n_documents": [int((size > 0).sum())], "n_words": [int(size.sum())],
           "doc_ids": [doc_ids], "lengths": [lengths]}
    return pa.concat_tables([
        pa.table([part.get(f.name, pa.nulls(length, f.type)) for f in INDEX], INDEX)
        for part, length in (({k: pa.array(v, INDEX.field(k).type) for k, v in own.items()}, 1), (rows, len(terms)))])


def index(documents: DataFrame) -> DataFrame:
    """The index of all documents (doc_id, text), as rows of ``INDEX``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        doc_ids, lengths, words, total = [], [], [], 0
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                terms = terms_of(text.as_py())
                doc_ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(len(terms))
                words.append(np.fromiter(map(number.__getitem__, terms), np.int64, len(terms)))
                total += len(terms)
                if total >= SHARD_WORDS:
                    yield from index_shard(shard, doc_ids, lengths, np.concatenate(words), list(number)).to_batches(50_000)
                    doc_ids, lengths, words, total, shard = [], [], [], 0, shard + 1
                    number = defaultdict(count().__next__)
        if doc_ids:
            yield from index_shard(shard, doc_ids, lengths, np.concatenate(words), list(number)).to_batches(50_000)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_DDL)
