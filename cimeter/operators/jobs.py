"""Scope, typing and deduplication of stored job rows, and the derived job columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cimeter.functions.billing import billed_minutes, is_slim, os_category
from cimeter.functions.patterns import glob_match, sql_like
from cimeter.functions.timestamps import parse_iso_utc
from cimeter.schemas import JOBS_COLUMNS, SNAPSHOT_COLUMNS, STORED_COLUMNS, TIMESTAMP_COLUMNS
from cimeter.session import move_partitions

# Ids that differ in their last 12 bits only are near.
NEAR_BITS = 12


def repo_filter(rows: DataFrame, pattern: str = "%") -> DataFrame:
    """Rows whose repo matches a case-sensitive SQL LIKE (no escape character).

    '%' alone keeps every non-NULL repo without a regular expression, so the
    default scope costs nothing.
    """
    if pattern == "%":
        return rows.filter(F.col("repo").isNotNull())
    return rows.filter(sql_like("repo", pattern))


def snapshot_scan(rows: DataFrame, glob: str = "*", check_nonempty: bool = True) -> DataFrame:
    """Rows of the snapshots whose label matches a shell glob ('*', '?').

    The glob selects whole snapshot folders by label.  A glob that matches no
    label is an error, found with a distinct over the label column only, which
    the Parquet scan reads alone.
    """
    if glob == "*":
        selected = rows
    else:
        selected = rows.filter(glob_match("snapshot", glob))
    if check_nonempty and selected.select("snapshot").limit(1).count() == 0:
        raise ValueError(f"no snapshot label matches {glob!r}")
    return selected


def typed_jobs(rows: DataFrame) -> DataFrame:
    """Parse the three ISO timestamp columns; unparseable text becomes NULL."""
    return rows.select(*[parse_iso_utc(c).alias(c) if c in TIMESTAMP_COLUMNS else F.col(c)
                         for c in rows.columns])


def _winner(rows: DataFrame, completed: Column, together: list = None) -> DataFrame:
    """One row per job_id: latest ``completed`` (NULL last), then greatest label.

    Rows move once and are sorted once, after the move, to as many tasks as their
    size needs.  Near ids move together:
    the jobs of a run have near ids and most of their values in common, so they
    compress well side by side.  Rows without an id are one group of any size; each
    task sends only its best of them.  The remaining columns break exact ties
    deterministically.  ``together`` names other columns, derived from the job id, to
    move by.
    """
    near = together or ["_near"]
    others = [c for c in rows.columns if c not in ("job_id", "snapshot", *near)]
    order = [F.col("_completed").desc_nulls_last(), F.col("snapshot").desc_nulls_last(),
             *[F.col(c).desc_nulls_last() for c in sorted(others, key=lambda c: c != "job_completed_at")]]
    keyed = rows.withColumn("_near", F.shiftright("job_id", NEAR_BITS))
    best = Window.partitionBy(*near, "job_id").orderBy(*order)
    # The time to sort by is derived after the move, so that it needn't be moved.
    named = (keyed.filter(F.col("job_id").isNotNull()).repartition(*move_partitions(rows), *near)
             .withColumn("_completed", completed).withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1))
    unnamed = keyed.filter(F.col("job_id").isNull()).withColumn("_completed", completed).orderBy(*order).limit(1)
    return named.select(*rows.columns).unionByName(unnamed.select(*rows.columns))


def dedup_jobs(rows: DataFrame, together: dict = None) -> DataFrame:
    """Keep one stored row per job_id across overlapping snapshots, text unchanged.

    ``together`` adds columns derived from the job id; rows that agree in them end in one task.
    """
    together = together or {}
    stored = rows.select(*STORED_COLUMNS, *[column.alias(name) for name, column in together.items()])
    return _winner(stored, parse_iso_utc("job_completed_at"), list(together))


def with_job_columns(typed: DataFrame) -> DataFrame:
    """Add billed_min, os_category and is_slim to typed job rows."""
    return typed.select(
        *[F.col(c) for c in SNAPSHOT_COLUMNS],
        billed_minutes("duration_sec").alias("billed_min"),
        os_category("runner_os").alias("os_category"),
        is_slim("runner_label").alias("is_slim"),
    )


def jobs_from_rows(rows: DataFrame, repo_pattern: str = "%") -> DataFrame:
    """The jobs fact table (21 columns, one row per job_id) from stored rows.

    Scope first (the repo pattern is not the dedup key, so Catalyst cannot
    move it below the aggregate itself), then type, as parsed times take less
    room than their text, then deduplicate and derive.
    """
    typed = typed_jobs(repo_filter(rows, repo_pattern).select(*STORED_COLUMNS))
    return with_job_columns(_winner(typed, F.col("job_completed_at"))).select(*JOBS_COLUMNS)


def job_search(jobs: DataFrame, pattern: str = "%lint%") -> DataFrame:
    """Jobs whose name matches a case-sensitive SQL LIKE pattern."""
    return jobs.filter(sql_like("job_name", pattern))
