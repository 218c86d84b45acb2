"""Approximate reports stay within their stated error against exact computations."""

import math

from pyspark.sql import functions as F

from cimeter.operators.audit import approx_distinct_counts
from cimeter.plans.jobs_table import jobs_table

KEYS = ["repo", "workflow_file", "job_name"]


def test_distinct_estimates_within_five_percent(spark, sf001):
    jobs = jobs_table(spark, sf001)
    exact = {r.repo: r for r in jobs.groupBy("repo").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("run_id").alias("runs"),
        F.countDistinct("job_name").alias("names"), F.countDistinct("branch").alias("branches")).collect()}
    for r in approx_distinct_counts(jobs).collect():
        e = exact[r.repo]
        assert r.job_runs == e.n
        for est, true in ((r.runs_est, e.runs), (r.job_names_est, e.names), (r.branches_est, e.branches)):
            assert math.floor(0.95 * true) <= est <= math.ceil(1.05 * true)
