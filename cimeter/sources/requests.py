"""Collection inputs: the repository manifest and collection requests."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cimeter.functions.timestamps import valid_iso_date


def manifest_repos(manifest: DataFrame) -> DataFrame:
    """Repositories named by raw manifest lines.

    Everything from the first '#' is a comment; all white space inside what
    remains is removed (so ' acme / web ' is 'acme/web'); empty results are
    skipped and repeats collapse.  Case is kept.
    """
    repo = F.regexp_replace(F.substring_index(F.col("line"), "#", 1), r"\s", "")
    return manifest.select(repo.alias("repo")).filter(F.col("repo") != "").distinct()


def collection_windows(requests: DataFrame, today: dt.date | Column | None = None) -> DataFrame:
    """Validate each request and derive its UTC window [since, until) and snapshot label.

    A request names one day (``date``) or a range (``date_from``, ``date_to``);
    with neither it means ``today``, a date or a column (the current UTC day by
    default).  An empty text is no date.
    """
    today = F.lit(dt.datetime.now(dt.timezone.utc).date() if today is None else today)
    day, d_from, d_to = (F.nullif(F.col(c), F.lit("")) for c in ("date", "date_from", "date_to"))
    has_day, has_from, has_to = day.isNotNull(), d_from.isNotNull(), d_to.isNotNull()
    p_day, p_from, p_to = valid_iso_date(day), valid_iso_date(d_from), valid_iso_date(d_to)
    bad = ((has_day & p_day.isNull()) | (has_from & p_from.isNull()) | (has_to & p_to.isNull()))
    error = (F.when(has_day & (has_from | has_to), F.lit("both_forms"))
             .when(has_from != has_to, F.lit("one_sided"))
             .when(bad, F.lit("bad_date"))
             .when(has_from & (p_from > p_to), F.lit("reversed")))
    first = F.coalesce(p_from, p_day, F.when(~has_day & ~has_from & ~has_to, today))
    last = F.coalesce(p_to, p_day, F.when(~has_day & ~has_from & ~has_to, today))
    ok = error.isNull()
    label = F.when(first == last, F.date_format(first, "yyyy-MM-dd")).otherwise(
        F.concat(F.date_format(first, "yyyy-MM-dd"), F.lit("_"), F.date_format(last, "yyyy-MM-dd")))
    return requests.select(
        "request_id", "repo", "status", ok.alias("valid"), error.alias("error"),
        F.when(ok, first.cast("timestamp_ntz")).alias("since"),
        F.when(ok, F.date_add(last, 1).cast("timestamp_ntz")).alias("until"),
        F.when(ok, label).alias("snapshot"))
