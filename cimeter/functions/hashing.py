"""Row fingerprints for grouping whole rows without shuffling them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _null_mask(columns) -> Column:
    mask = F.lit(0).cast("long")
    for i, c in enumerate(columns):
        mask = mask + F.when(F.col(c).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return mask


def row_fingerprint(columns) -> tuple:
    """Two independent 64-bit hashes of the listed columns, NULLs included positionally.

    Grouping by both (128 bits) identifies equal rows: the chance that two
    different rows among 10^12 collide is below 10^-14.  A bit mask of NULL
    positions is hashed too, because a NULL alone contributes nothing to the
    hash and (NULL, 'x') would otherwise equal ('x', NULL).
    """
    mask = _null_mask(columns)
    cols = [F.col(c) for c in columns]
    return (F.xxhash64(mask, *cols), F.xxhash64(F.lit("second"), mask, *cols))
