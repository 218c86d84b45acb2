"""SQL LIKE and shell-glob matching as anchored Java regular expressions."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _translate(pattern: str, any_run: str, one_char: str) -> str:
    out = []
    for ch in pattern:
        if ch == any_run:
            out.append("(?s:.*)")
        elif ch == one_char:
            out.append("(?s:.)")
        else:
            out.append(re.escape(ch) if ch not in "\\" else "\\\\")
    return "^" + "".join(out) + r"\z"


def like_regex(pattern: str) -> str:
    """SQL LIKE with no escape character: '%' any run, '_' one character, rest literal."""
    return _translate(pattern, "%", "_")


def glob_regex(pattern: str) -> str:
    """Shell glob over a label: '*' any run, '?' one character, rest literal."""
    return _translate(pattern, "*", "?")


def sql_like(c, pattern: str) -> Column:
    """Case-sensitive LIKE where backslash is an ordinary character; NULL never matches.

    Without a backslash the pattern means the same to Spark's LIKE, which
    Catalyst turns into prefix, suffix or substring tests that Parquet scans
    can use to skip row groups; otherwise an anchored regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    if "\\" not in pattern:
        return col.like(pattern)
    return col.rlike(like_regex(pattern))


def glob_match(c, pattern: str) -> Column:
    """Whole-label shell glob ('*' any run, '?' one character), pushed down where possible."""
    col = F.col(c) if isinstance(c, str) else c
    if not any(ch in pattern for ch in "%_\\"):
        return col.like(pattern.replace("*", "%").replace("?", "_"))
    return col.rlike(glob_regex(pattern))
