"""Rounding helpers with the report conventions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, places: int) -> Column:
    """Round half away from zero to ``places`` decimals (doubles and decimals)."""
    return F.round(_col(c), places)


def round_half_even_int(c) -> Column:
    """Round to the nearest integer, ties to even (30.5 -> 30, 45.5 -> 46), as int."""
    return F.bround(_col(c), 0).cast("int")


def pct_change(new, base, places: int = 1) -> Column:
    """Change from ``base`` to ``new`` in per cent, rounded half up; NULL when base is NULL or 0.

    Multiplying comes first, so that only the division is inexact: a change of
    28.75 per cent stays on the edge and rounds to 28.8.
    """
    n, b = _col(new).cast("double"), _col(base).cast("double")
    return F.when(b.isNotNull() & (b != 0), F.round((n - b) * F.lit(100.0) / b, places))


def money(c, places: int = 2) -> Column:
    """Round an exact decimal amount to ``places`` and widen it to decimal(38, places)."""
    return F.round(_col(c), places).cast(f"decimal(38,{places})")
