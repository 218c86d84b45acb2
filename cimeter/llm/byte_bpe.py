"""Byte-level BPE encoding and decoding with a local rank file.

Token ids are stored as one binary value per text: little-endian unsigned
32-bit integers, the layout that training loaders map into memory.
"""

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, built once per process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(hashlib.sha1(ranks).hexdigest(), pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


# No match of the split pattern crosses from a word or mark into white space,
# or between a letter and a digit, and none looks back: texts may be cut there.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\p{N})|(?<=\p{N})(?=\p{L})")
_PIECES = regex.compile(SPLIT_PATTERN)


def _parts(text: str):
    """``text`` in parts of about LONG_TEXT characters, cut only at safe places."""
    start = 0
    while len(text) - start > LONG_TEXT:
        cut = _SAFE_CUT.search(text, start + LONG_TEXT)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a whole text.

    A part can stay long only inside one unbroken run, such as a megabyte of
    spaces, on which the library's own splitter overflows its stack.  There the
    pattern is applied here and the library merges each piece.
    """
    ids = []
    for part in _parts(text):
        if len(part) <= 2 * LONG_TEXT:
            ids += encoding.encode_ordinary(part)
        else:
            for piece in _PIECES.findall(part):
                ids += encoding._encode_single_piece(piece)
    return np.array(ids, "<u4").tobytes()


def _shared_ranks(spark: SparkSession, path: str):
    """The rank file, which only this process needs to see, sent once to each executor."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encoder(spark: SparkSession, path: str | None = None):
    """A function from a text column to a binary column of token ids; null counts as empty."""
    ranks = _shared_ranks(spark, path or rank_file())

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([encode_text(encoding, text or "") for text in texts], dtype=object)

    return encode


def decoder(spark: SparkSession, path: str | None = None):
    """A function from a column of token ids to the bytes they stand for; null counts as no ids."""
    ranks = _shared_ranks(spark, path or rank_file())

    @F.pandas_udf("binary")
    def decode(tokens: pd.Series) -> pd.Series:
        encoding = _encoding(ranks.value)
        return pd.Series([encoding.decode_bytes(np.frombuffer(ids or b"", "<u4").tolist()) for ids in tokens],
                         dtype=object)

    return decode


def token_count(tokens: Column) -> Column:
    return (F.octet_length(tokens) / 4).cast("long")


def with_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """``documents`` with the token ids of their whole ``text`` as ``tokens`` and their number as ``n_tokens``.

    No special tokens are recognised or added.  Columns of these two names are replaced.
    """
    encode = encoder(documents.sparkSession, path)
    return documents.withColumn("tokens", encode("text")).withColumn("n_tokens", token_count(F.col("tokens")))
