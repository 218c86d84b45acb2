"""Parsing of the ISO 8601 UTC text the CI service returns.

Timestamps are stored as text and parsed into ``timestamp_ntz`` values that
hold the UTC wall clock, so no session time zone can shift them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DDTHH:MM:SS', an optional fraction and an optional 'Z'.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"

# A zero-padded calendar date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """ISO 8601 UTC text to ``timestamp_ntz``; anything else becomes NULL.

    The shape is checked first because a plain cast also accepts a bare date,
    a zone offset or year 0, none of which is a valid instant here.  The
    cast to ``timestamp_ntz`` itself rejects impossible dates and times and
    does not depend on the session time zone.
    """
    s = _col(c)
    well_formed = s.rlike(ISO_UTC_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(well_formed, s.try_cast("timestamp_ntz"))


def iso_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (ISO text), 0 when either does not parse."""
    a, b = parse_iso_utc(start), parse_iso_utc(end)
    return F.coalesce(F.timestamp_diff("SECOND", a, b).cast("int"), F.lit(0))


def valid_iso_date(c) -> Column:
    """Date of a zero-padded 'YYYY-MM-DD' text naming a real day, else NULL."""
    s = _col(c)
    ok = s.rlike(ISO_DATE_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, s.try_cast("date"))
