"""Column expressions: timestamp parsing, billing, runner classes, rounding, patterns."""

from cimeter.functions.billing import (
    DEFAULT_RATES,
    Rates,
    billed_minutes,
    cost_per_minute,
    is_slim,
    os_category,
    runner_type,
)
from cimeter.functions.numeric import pct_change, round_half_even_int, round_half_up
from cimeter.functions.patterns import glob_regex, like_regex, sql_like
from cimeter.functions.timestamps import iso_seconds_between, parse_iso_utc, valid_iso_date

__all__ = [
    "DEFAULT_RATES", "Rates", "billed_minutes", "cost_per_minute", "is_slim",
    "os_category", "runner_type", "pct_change", "round_half_even_int", "round_half_up",
    "glob_regex", "like_regex", "sql_like", "iso_seconds_between", "parse_iso_utc",
    "valid_iso_date",
]
