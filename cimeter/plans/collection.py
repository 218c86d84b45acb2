"""From collected pages to stored snapshots, and what a collection still lacks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.functions.timestamps import parse_iso_utc
from cimeter.operators.ingest import JOB_COLUMNS, RUN_COLUMNS, first_listing, job_listings, run_listings, window_label
from cimeter.schemas import SNAPSHOT_COLUMNS
from cimeter.sources.collect import failed_pages, parse_job_pages, parse_run_pages, run_requests
from cimeter.sources.sinks import write_repo_snapshots, write_snapshots


def snapshot_jobs(run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """Snapshot rows of landed pages: one per snapshot, run and job.

    A run belongs to every snapshot of which a request lists it, with the fields
    of its first listing there: lowest request, page and position.  A job
    repeated within its run takes its lowest page and position.
    """
    runs = first_listing(run_listings(parse_run_pages(run_pages)).withColumn("snapshot", window_label()),
                         ["snapshot", "repo", "run_id"], ["page_id", "page", "position"], RUN_COLUMNS)
    jobs = first_listing(job_listings(parse_job_pages(job_pages)).filter(F.col("job_id").isNotNull()),
                         ["repo", "run_id", "job_id"], ["page", "position"], [c for c in JOB_COLUMNS if c != "job_id"])
    return runs.drop("status", "conclusion").join(jobs, ["repo", "run_id"]).select("snapshot", *SNAPSHOT_COLUMNS)


def store_snapshots(requests: DataFrame, run_pages: DataFrame, job_pages: DataFrame, outdir: str) -> DataFrame:
    """Store the snapshots that landed pages give, and return their rows.

    Each label's snapshot under ``outdir`` is replaced, one without jobs by a
    header alone, and each repository with jobs gets a file of its own.  Pages
    that could not be had are listed under ``<outdir>/failed_pages``.
    """
    rows = snapshot_jobs(run_pages, job_pages).checkpoint()
    write_snapshots(rows, outdir, run_requests(requests).select("snapshot").distinct())
    write_repo_snapshots(rows, outdir)
    failed_pages(run_pages, job_pages).write.mode("overwrite").parquet(f"{outdir.rstrip('/')}/failed_pages")
    return rows


def request_listings(requests: DataFrame, run_pages: DataFrame) -> DataFrame:
    """Per sent request: runs announced and listed, its failed page's error, and the earliest day listed."""
    runs = parse_run_pages(run_pages).select(F.col("page_id").alias("request_id"), F.explode("workflow_runs").alias("run"))
    listed = runs.groupBy("request_id").agg(
        F.countDistinct("run.id").alias("listed_runs"), F.min(F.to_date(parse_iso_utc("run.created_at"))).alias("earliest_day"))
    total = F.get_json_object("body", "$.total_count").try_cast("bigint")
    pages = run_pages.groupBy("request_id").agg(
        F.max(F.when(F.col("page") == 1, total)).alias("announced_runs"), F.max("error").alias("run_error"))
    return (run_requests(requests).join(pages, "request_id", "left").join(listed, "request_id", "left")
            .withColumn("listed_runs", F.coalesce("listed_runs", F.lit(0)))
            .withColumn("whole", F.col("run_error").isNull() & F.coalesce(F.col("announced_runs") <= F.col("listed_runs"), F.lit(True))))


def collection_gaps(requests: DataFrame, run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """For every request sent, what it announced, listed and missed, and whether its result is complete.

    A run counts for each request that lists it.  One request's failed run
    listing says nothing about another's.
    """
    listed = (parse_run_pages(run_pages).select(F.col("page_id").alias("request_id"), "repo",
                                                F.explode("workflow_runs.id").alias("run_id")).distinct())
    failed = job_pages.filter(F.col("error").isNotNull()).select("repo", "run_id", F.lit(True).alias("failed"))
    jobs = job_listings(parse_job_pages(job_pages)).select("repo", "run_id", "job_id").distinct()
    found = (listed.join(failed.unionByName(jobs, allowMissingColumns=True), ["repo", "run_id"])
             .groupBy("request_id").agg(F.countDistinct(F.when(F.col("failed"), F.col("run_id"))).alias("failed_runs"),
                                        F.countDistinct("job_id").alias("jobs")))
    counts = {c: F.coalesce(c, F.lit(0)) for c in ("failed_runs", "jobs")}
    return (request_listings(requests, run_pages).join(found, "request_id", "left").withColumns(counts)
            .select("request_id", "repo", "snapshot", "announced_runs", "listed_runs", "run_error", "failed_runs", "jobs",
                    (F.col("whole") & (F.col("failed_runs") == 0)).alias("complete")))


def days_to_recollect(requests: DataFrame, run_pages: DataFrame) -> DataFrame:
    """Days whose runs were asked for but never listed in full: repo, status, date and how many requests asked.

    Listings run newest first, so a broken one still covers the days after its
    earliest run.  A day that had not ended when it was asked for isn't covered.
    """
    day = F.explode(F.sequence(F.to_date("since"), F.date_sub(F.to_date("until"), 1)))
    asked = (request_listings(requests, run_pages).join(requests.select("request_id", "requested_at"), "request_id")
             .withColumn("day", day))
    ended = F.date_add("day", 1).cast("timestamp_ntz") <= F.col("requested_at").cast("timestamp_ntz")
    covered = F.coalesce(ended & (F.col("whole") | (F.col("day") > F.col("earliest_day"))), F.lit(False))
    return (asked.groupBy("repo", "status", "day").agg(F.count("*").alias("requests"), F.max(covered).alias("covered"))
            .filter(~F.col("covered")).select("repo", "status", F.date_format("day", "yyyy-MM-dd").alias("date"), "requests"))
