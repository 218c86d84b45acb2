"""Property: request validation and window bounds agree with Python's calendar."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cimeter.sources.requests import collection_windows

TODAY = dt.date(2025, 7, 1)
# Made-up request dates: real days, impossible days, unpadded and malformed text.
DATES = st.one_of(st.none(), st.dates(dt.date(2023, 1, 1), dt.date(2026, 12, 31)).map(lambda d: d.isoformat()),
                  st.sampled_from(["2025-02-30", "2025-1-6", "2024-02-29", "2025-02-29", "2025-13-01", "x", ""]))


def real(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def expected(day, d_from, d_to):
    day, d_from, d_to = (text or None for text in (day, d_from, d_to))  # an empty text is no date
    if day is not None and (d_from is not None or d_to is not None):
        return "both_forms", None
    if (d_from is None) != (d_to is None):
        return "one_sided", None
    given_dates = [x for x in (day, d_from, d_to) if x is not None]
    if any(real(x) is None for x in given_dates):
        return "bad_date", None
    if d_from is not None and real(d_from) > real(d_to):
        return "reversed", None
    first = real(d_from) if d_from else (real(day) if day else TODAY)
    last = real(d_to) if d_to else (real(day) if day else TODAY)
    label = first.isoformat() if first == last else f"{first.isoformat()}_{last.isoformat()}"
    return None, (dt.datetime.combine(first, dt.time()), dt.datetime.combine(last + dt.timedelta(days=1), dt.time()),
                  label)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(DATES, DATES, DATES), min_size=1, max_size=40))
def test_windows_match_calendar(spark, requests):
    rows = [(i, "a/b", d, f, t, "completed") for i, (d, f, t) in enumerate(requests)]
    df = spark.createDataFrame(rows, "request_id long, repo string, date string, date_from string, date_to string, "
                                     "status string")
    got = {r.request_id: r for r in collection_windows(df, today=TODAY).collect()}
    for i, (d, f, t) in enumerate(requests):
        error, window = expected(d, f, t)
        r = got[i]
        assert r.error == error and r.valid == (error is None)
        assert (r.since, r.until, r.snapshot) == (window if window else (None, None, None))
