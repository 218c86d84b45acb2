"""Marked places in texts, in DataFrame functions only.

A span is a struct of kind, start and end.  Positions count code points from 0,
the end exclusive.  All functions take time in proportion to the number of spans
of a text, or nearly so, since one text may hold a hundred thousand.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST_ARRAY = 31


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed and fetched once, however often and in whatever loops it occurs there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element of an array combined with all before it, such as running sums.

    Every pass combines each element with the one 1, 2, 4, ... places before it,
    so n elements take log n passes and no growing array is copied per element.
    ``combine`` must not care how its operands are grouped.
    """
    steps = F.filter(F.array(*[F.lit(1 << k) for k in range(LARGEST_ARRAY)]), lambda step: step < F.size(values))
    return F.aggregate(steps, values, lambda done, step: F.transform(
        done, lambda v, i: F.when(i >= step, combine(F.get(done, i - step), v)).otherwise(v)))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as an array of (start, end, match).

    Splitting at the pattern gives the texts between the matches; running sums
    of both lengths give the positions.
    """
    def placed(found: Column) -> Column:
        between = F.slice(F.split(text, pattern), 1, F.size(found))
        ends = running(F.zip_with(between, found, lambda gap, match: F.length(gap) + F.length(match)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, match: F.struct(
            (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))

    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    return bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))


def wide(text: Column) -> Column:
    """A text with four bytes per code point, so that ``piece`` needn't count from its beginning.

    Use it through ``bound``, as each access to a column of bytes copies them.
    """
    return F.encode(text, "UTF-32")


def piece(wide_text: Column, start: Column, end: Column) -> Column:
    """Part of a text given as ``wide``."""
    return F.decode(F.substring(wide_text, 4 * start + 1, 4 * (end - start)), "UTF-32")


def outside(proposed: Column, spans: Column) -> Column:
    """The proposed spans that don't lie inside one of ``spans``, by start."""
    rows = F.array_sort(F.concat(
        F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(-1).alias("place"), s["end"].alias("end"))),
        F.transform(proposed, lambda p, i: F.struct(p["start"].alias("start"), i.alias("place"), p["end"].alias("end")))))
    covered = running(F.transform(rows, lambda r: F.when(r["place"] < 0, r["end"]).otherwise(0)), F.greatest)
    free = F.filter(F.zip_with(rows, covered, lambda r, to: F.when(r["end"] > to, r["place"]).otherwise(-1)), lambda i: i >= 0)
    return F.when((F.size(proposed) > 0) & (F.size(spans) > 0), F.transform(free, lambda i: F.get(proposed, i))).otherwise(proposed)


def in_order(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Kind, start and end of spans by start, then kind as listed in ``kinds``, then end."""
    rank = F.array(*[F.lit(kind) for kind in kinds])
    key = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
                                                s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(key), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def count_of(kind: str, spans: str = "base_spans") -> Column:
    """How many of a text's spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
