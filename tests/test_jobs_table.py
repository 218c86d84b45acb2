"""Reports see snapshot files that land after the jobs table was built."""

from cimeter import entrypoints
from cimeter.operators.jobs import dedup_jobs
from cimeter.sources.tables import snapshot_rows


def test_a_new_file_appears_in_the_next_report(spark, sf0001, scratch):
    rows, folder = snapshot_rows(spark, sf0001), f"{scratch}/snapshot_jobs.parquet"
    first, second = rows.filter("job_id % 2 = 0"), rows.filter("job_id % 2 = 1")
    first.write.parquet(folder)
    assert entrypoints.overview(spark, scratch).first().total_job_runs == dedup_jobs(first).count()
    second.write.mode("append").parquet(folder)
    assert entrypoints.overview(spark, scratch).first().total_job_runs == dedup_jobs(first.unionByName(second)).count()
