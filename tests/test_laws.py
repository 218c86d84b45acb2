"""Laws the jobs table and reports must obey whatever the input order, partitioning or repeats."""

from pyspark.sql import functions as F

from cimeter.operators import reports
from cimeter.operators.jobs import dedup_jobs, jobs_from_rows
from cimeter.sources.tables import snapshot_rows


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repeating_a_snapshot_changes_nothing(spark, sf0001):
    rows = snapshot_rows(spark, sf0001)
    again = rows.unionByName(rows.filter(F.col("snapshot") == "2025-01-01_2025-01-31"))
    assert same(dedup_jobs(rows), dedup_jobs(again))


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    rows = snapshot_rows(spark, sf0001)
    shuffled = rows.repartition(13, F.rand(7)).sortWithinPartitions(F.rand(3))
    a = dedup_jobs(rows).filter(F.col("job_id").isNotNull())
    b = dedup_jobs(shuffled).filter(F.col("job_id").isNotNull())
    assert same(a, b)
    assert same(reports.slim_candidates(jobs_from_rows(rows)), reports.slim_candidates(jobs_from_rows(shuffled)))


def test_billed_minutes_add_up(spark, sf0001):
    jobs = jobs_from_rows(snapshot_rows(spark, sf0001))
    total = reports.overview(jobs).first().total_billed_min
    assert reports.runner_usage(jobs).agg(F.sum("billed_min")).first()[0] == total
    assert jobs.filter(F.col("billed_min") * 60 < F.col("duration_sec")).count() == 0
    assert jobs.groupBy("job_id").count().filter("count > 1").count() == 0


def test_jobs_table_as_parquet_equals_cached(spark, sf0001, scratch):
    from cimeter.plans.jobs_table import build_jobs_table
    rows = snapshot_rows(spark, sf0001)
    cached = build_jobs_table(rows, view_name=None)
    written = build_jobs_table(rows, view_name=None, stored_at=f"{scratch}/jobs")
    assert same(cached, written)
