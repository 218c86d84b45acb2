"""Stored summaries: exact profiles of any days, distinct counts within their bound."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cimeter.operators.jobs import jobs_from_rows
from cimeter.plans import periods
from cimeter.sources.tables import snapshot_rows


@pytest.fixture(scope="module")
def jobs(spark, data_root):
    return jobs_from_rows(snapshot_rows(spark, f"{data_root}/sf0.01")).cache()


def test_profile_of_some_days_equals_that_of_their_rows(spark, jobs, scratch):
    daily = periods.store_daily_profile(jobs, f"{scratch}/daily")
    days = "BETWEEN DATE'2025-02-10' AND DATE'2025-03-05'"
    got = periods.profile(daily.filter(f"day {days}"))
    expected = jobs.filter(f"to_date(run_started_at) {days}").groupBy(*periods.PROFILE_KEYS).agg(
        {"*": "count", "billed_min": "sum", "duration_sec": "median"})
    assert {tuple(r)[:7] for r in got.collect()} == {tuple(r) for r in expected.select(
        *periods.PROFILE_KEYS, "count(1)", "sum(billed_min)", "median(duration_sec)").collect()}


def test_distinct_counts_stay_within_five_per_cent(spark, jobs, scratch):
    exact = defaultdict(lambda: defaultdict(lambda: (set(), set(), set())))
    for r in jobs.filter("run_started_at IS NOT NULL").collect():
        for repo in (r["repo"], None):
            runs, names, branches = exact[repo][r["run_started_at"].strftime("%Y-%m")]
            runs.add((r["repo"], r["run_id"]))
            names.add((r["repo"], r["workflow_file"], r["job_name"]))
            if r["branch"] is not None:
                branches.add((r["repo"], r["branch"]))
    months = sorted(exact[None])
    got = periods.distinct_counts_any_period(periods.store_monthly_sketches(jobs, f"{scratch}/monthly")).collect()
    seen = {(r["first_month"], r["last_month"], r["repo"]): r for r in got}
    assert len(seen) == len(got)
    expected = {(a, b, repo) for repo, by_month in exact.items() for a in months for b in months
                if a <= b and any(a <= m <= b for m in by_month)}
    assert seen.keys() == expected
    for (a, b, repo), r in seen.items():
        inside = [sets for m, sets in exact[repo].items() if a <= m <= b]
        for i, name in enumerate(("runs_est", "jobs_est", "branches_est")):
            n = len(set().union(*(sets[i] for sets in inside)))
            assert math.floor(0.95 * n) <= r[name] <= math.ceil(1.05 * n)
        first, last = (exact[repo][m][1] if m in exact[repo] else set() for m in (a, b))
        assert abs(r["shared_jobs_est"] - len(first & last)) <= math.ceil(0.05 * len(first | last))


def test_profiles_pick_periods_after_the_rows_moved(spark, jobs, scratch):
    """A month lies in many periods, so moving rows once per period would take many times their size."""
    got = periods.profile_any_period(periods.store_daily_profile(jobs, f"{scratch}/daily"))
    assert "hashpartitioning(first_month" not in got._jdf.queryExecution().executedPlan().toString()
    rows = jobs.filter("run_started_at IS NOT NULL").withColumn("month", F.date_format("run_started_at", "yyyy-MM"))
    expected = rows.join(periods.month_pairs(rows), F.expr("month BETWEEN first_month AND last_month")).groupBy(
        "first_month", "last_month", *periods.PROFILE_KEYS).agg(
        F.count("*"), F.sum("billed_min"), F.median("duration_sec"), F.max("duration_sec"))
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)


def test_distinct_counts_pick_periods_after_the_sketches_moved(spark, jobs, scratch):
    got = periods.distinct_counts_any_period(periods.store_monthly_sketches(jobs, f"{scratch}/monthly"))
    assert "hashpartitioning(first_month" not in got._jdf.queryExecution().executedPlan().toString()
