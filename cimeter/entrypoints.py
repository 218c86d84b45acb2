"""Ready-to-run jobs: each takes a session and the folder of landed tables.

These are what a scheduler or notebook calls.  Reports share one persisted
jobs table per session and folder (see ``plans.jobs_table``).
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.functions.billing import Rates
from cimeter.operators import audit, costs, durations, ingest, reports, runners, savings, sequences
from cimeter.operators import jobs as jobs_ops
from cimeter.plans import cost_report as cycle
from cimeter.plans import collection, history, periods, recovery
from cimeter.plans import ingest_window as window
from cimeter.plans.jobs_table import jobs_table
from cimeter.session import work_path
from cimeter.sources import collect, requests, sinks, snapshot_files, tables

# Tasks that replay recorded listings at once.
COLLECTORS = 32


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_table(spark, data_dir)


# --- the jobs table and its building blocks -------------------------------------------

def build_jobs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, typed jobs table, materialised once and shared as the view 'jobs'."""
    return _jobs(spark, data_dir)


def typed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.typed_jobs(tables.snapshot_rows(spark, data_dir))


def dedup_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs_ops.dedup_jobs(tables.snapshot_rows(spark, data_dir))


def repo_filter(spark: SparkSession, data_dir: str, pattern: str = "quillmark/%") -> DataFrame:
    """Stored rows of the repositories matching a LIKE pattern (here one owner's repositories)."""
    return jobs_ops.repo_filter(tables.snapshot_rows(spark, data_dir), pattern)


def snapshot_scan(spark: SparkSession, data_dir: str, glob: str = "*") -> DataFrame:
    """Stored rows of the snapshot labels matching a glob."""
    return jobs_ops.snapshot_scan(tables.snapshot_rows(spark, data_dir), glob)


def job_search(spark: SparkSession, data_dir: str, pattern: str = "%lint%") -> DataFrame:
    """Jobs whose name matches a LIKE pattern (here lint jobs)."""
    return jobs_ops.job_search(_jobs(spark, data_dir), pattern)


def job_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.job_billing(_jobs(spark, data_dir))


def runner_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.runner_classes(tables.snapshot_rows(spark, data_dir))


def runner_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return runners.runner_rates(_jobs(spark, data_dir))


# --- the standard reports -------------------------------------------------------------

def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview(_jobs(spark, data_dir))


def repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repo_summary(_jobs(spark, data_dir))


def runner_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.runner_usage(_jobs(spark, data_dir))


def slim_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slim_candidates(_jobs(spark, data_dir))


def slim_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slim_before_after(_jobs(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_jobs(spark, data_dir))


def workflow_detail(spark: SparkSession, data_dir: str, workflow_file: str = "ci.yml") -> DataFrame:
    return reports.workflow_detail(_jobs(spark, data_dir), workflow_file)


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.failure_rates(_jobs(spark, data_dir))


# --- cost breakdowns ------------------------------------------------------------------

def cost_by_repo_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_by_repo_month(_jobs(spark, data_dir))


def cost_by_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_by_workflow(_jobs(spark, data_dir))


def top_cost_jobs_per_repo(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return costs.top_cost_jobs_per_repo(_jobs(spark, data_dir), k)


def failure_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.failure_waste(_jobs(spark, data_dir))


def cumulative_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cumulative_cost(_jobs(spark, data_dir))


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.month_over_month(_jobs(spark, data_dir))


def event_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.event_cost(_jobs(spark, data_dir))


def runner_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.runner_mix_share(_jobs(spark, data_dir))


def slim_savings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.slim_savings_by_month(_jobs(spark, data_dir))


def candidate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.candidate_threshold_sweep(_jobs(spark, data_dir))


def cost_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return costs.cost_change_drivers(_jobs(spark, data_dir))


def slim_migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings.slim_migration_plan(_jobs(spark, data_dir))


def superseded_run_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings.superseded_run_waste(_jobs(spark, data_dir))


def critical_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return savings.critical_jobs(_jobs(spark, data_dir))


# --- durations and sequences ----------------------------------------------------------

def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_percentiles(_jobs(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.approx_duration_quantiles(_jobs(spark, data_dir))


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.duration_anomalies(_jobs(spark, data_dir))


def weekly_duration_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.weekly_duration_trend(_jobs(spark, data_dir))


def job_queue_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.job_queue_delay(_jobs(spark, data_dir))


def run_wall_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.run_wall_time(_jobs(spark, data_dir))


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.daily_usage(_jobs(spark, data_dir))


def slim_limit_risk(spark: SparkSession, data_dir: str, limit_sec: int = 900) -> DataFrame:
    return durations.slim_limit_risk(_jobs(spark, data_dir), limit_sec)


def slim_migration_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return durations.slim_migration_timeline(_jobs(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.failure_streaks(_jobs(spark, data_dir))


def concurrent_jobs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.concurrent_jobs_peak(_jobs(spark, data_dir))


# --- audits of stored history ---------------------------------------------------------

def snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.snapshot_overlap(tables.snapshot_rows(spark, data_dir))


def job_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.job_state_conflicts(tables.snapshot_rows(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str, review_dir: str = None) -> DataFrame:
    """Dirty-value counts per snapshot; rows needing review are written aside first."""
    rows = tables.snapshot_rows(spark, data_dir)
    audit.review_rows(rows).write.mode("overwrite").parquet(review_dir or work_path(spark, "quality-review"))
    return audit.data_quality_report(rows)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_distinct_counts(_jobs(spark, data_dir))


def job_profile_any_period(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Profile of every job over every pair of months, from daily summaries stored first."""
    return periods.profile_any_period(periods.store_daily_profile(_jobs(spark, data_dir), path or work_path(spark, "daily-profile")))


def distinct_counts_any_period(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Distinct runs, jobs and branches of every pair of months, from monthly sketches stored first."""
    return periods.distinct_counts_any_period(
        periods.store_monthly_sketches(_jobs(spark, data_dir), path or work_path(spark, "monthly-sketches")))


# --- landed API pages -----------------------------------------------------------------

def flatten_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_runs(tables.run_pages(spark, data_dir))


def flatten_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.flatten_jobs(tables.job_pages(spark, data_dir))


def run_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.run_filter(tables.run_pages(spark, data_dir))


def distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.distinct_runs(tables.run_pages(spark, data_dir))


def run_job_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.run_job_join(tables.run_pages(spark, data_dir), tables.job_pages(spark, data_dir))


def ingest_window(spark: SparkSession, data_dir: str, outdir: str = None) -> DataFrame:
    """Rows of the landed window, stored as its snapshot under ``outdir`` (a fresh work folder by default)."""
    return window.ingest_window(tables.run_pages(spark, data_dir), tables.job_pages(spark, data_dir),
                                outdir or work_path(spark, "snapshots"),
                                requests.manifest_repos(tables.repo_manifest(spark, data_dir)))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run_pages = tables.run_pages(spark, data_dir)
    rows = ingest.ingest_rows(run_pages, tables.job_pages(spark, data_dir))
    return ingest.ingest_counts(requests.manifest_repos(tables.repo_manifest(spark, data_dir)), run_pages, rows)


def write_repo_snapshots(spark: SparkSession, data_dir: str, outdir: str = None) -> DataFrame:
    # The writers read their rows several times; the checkpoint computes them once.
    rows = ingest.ingest_rows(tables.run_pages(spark, data_dir), tables.job_pages(spark, data_dir)).checkpoint()
    return sinks.write_repo_snapshots(rows, outdir or work_path(spark, "snapshots"))


def write_snapshot(spark: SparkSession, data_dir: str, outdir: str = None) -> DataFrame:
    run_pages = tables.run_pages(spark, data_dir)
    rows = ingest.ingest_rows(run_pages, tables.job_pages(spark, data_dir)).checkpoint()
    return sinks.write_snapshot(rows, outdir or work_path(spark, "snapshots"), window.window_labels(run_pages))


def history_upsert(spark: SparkSession, data_dir: str, history_path: str = None) -> DataFrame:
    """Merge the landed window into the history seeded from the stored snapshot rows."""
    new_rows = ingest.ingest_rows(tables.run_pages(spark, data_dir), tables.job_pages(spark, data_dir))
    return history.upsert_history(spark, history_path or work_path(spark, "history"), new_rows,
                                  seed=tables.snapshot_rows(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str, merges: int = 10) -> DataFrame:
    """Merge the stored snapshots into a new history in several steps, compact it, and return its jobs table."""
    path = work_path(spark, "history")
    rows = tables.snapshot_rows(spark, data_dir).filter("repo IS NOT NULL")
    for step in range(merges):
        history.upsert_history(spark, path, rows.filter(F.pmod(F.xxhash64("snapshot"), F.lit(merges)) == step))
    history.compact_history(spark, path)
    history.remove_replaced(spark, path, longest_read=0)  # no other job knows this history
    return history.jobs_from_history(history.read_history(spark, path))


def cost_report(spark: SparkSession, data_dir: str, outdir: str = None, report_dir: str = None) -> DataFrame:
    """Ingest the landed window, then report over it and the stored history."""
    return cycle.cost_report(spark, tables.run_pages(spark, data_dir), tables.job_pages(spark, data_dir),
                             outdir or work_path(spark, "snapshots"), report_dir or work_path(spark, "reports"),
                             stored_rows=tables.snapshot_rows(spark, data_dir))


# --- collection inputs ----------------------------------------------------------------

def repo_manifest_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.manifest_repos(tables.repo_manifest(spark, data_dir))


def collection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.collection_windows(tables.fetch_requests(spark, data_dir))


def _collected_runs(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Run listing pages of all requests, collected from the recorded replies."""
    return collect.land_run_pages(tables.fetch_requests(spark, data_dir), path or work_path(spark, "run-listings"),
                                  collect.recorded, tables.run_replies(spark, data_dir), tasks=COLLECTORS, attempts=100)


def _collected_jobs(spark: SparkSession, data_dir: str, run_pages: DataFrame, path: str = None) -> DataFrame:
    return collect.land_job_pages(run_pages, path or work_path(spark, "job-listings"), collect.recorded,
                                  tables.job_replies(spark, data_dir), tasks=COLLECTORS, attempts=100)


def fetch_run_pages(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Collect the run listings that all valid requests ask for, replaying the recorded replies.

    One row per page, up to a listing's last or the first that could not be had,
    which has an error in place of its body.
    """
    return _collected_runs(spark, data_dir, path)


def fetch_job_pages(spark: SparkSession, data_dir: str, path: str = None) -> DataFrame:
    """Collect the job listings of every run that was listed, each once, replaying the recorded replies."""
    return _collected_jobs(spark, data_dir, _collected_runs(spark, data_dir), path)


def collect_snapshots(spark: SparkSession, data_dir: str, outdir: str = None) -> DataFrame:
    """Carry out all collection requests and store each window's snapshot; returns the stored rows."""
    runs = _collected_runs(spark, data_dir)
    return collection.store_snapshots(tables.fetch_requests(spark, data_dir), runs, _collected_jobs(spark, data_dir, runs),
                                      outdir or work_path(spark, "snapshots"))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request's result is complete, and what it misses if not."""
    runs = _collected_runs(spark, data_dir)
    return collection.collection_gaps(tables.fetch_requests(spark, data_dir), runs, _collected_jobs(spark, data_dir, runs))


def days_to_recollect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that were asked for but never listed in full, as requests to send next."""
    return collection.days_to_recollect(tables.fetch_requests(spark, data_dir), _collected_runs(spark, data_dir))


# --- raw snapshot files ---------------------------------------------------------------

def parse_snapshot_files(spark: SparkSession, data_dir: str, glob: str = "*", review_dir: str = None) -> DataFrame:
    """Rows of the all-repository files; records that can't be used are written aside with their file first."""
    return snapshot_files.parse_and_set_aside(tables.snapshot_files(spark, data_dir), glob,
                                              work_path(spark, "snapshot-records"),
                                              review_dir or work_path(spark, "malformed-records"))


def snapshot_folder_report(spark: SparkSession, data_dir: str, glob: str = "*", repo_pattern: str = "%",
                           report_dir: str = None, **rates: str) -> DataFrame:
    """The six standard reports over raw snapshot files, for chosen snapshots, repositories and prices.

    ``rates`` may name linux_slim, linux_standard, windows and macos, in USD per minute.
    """
    rows = parse_snapshot_files(spark, data_dir, glob)
    return cycle.stored_reports(rows, report_dir or work_path(spark, "reports"), repo_pattern,
                                Rates(**{name: Decimal(rate) for name, rate in rates.items()}))


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshot_files.malformed_records(tables.snapshot_files(spark, data_dir))


def union_snapshots(spark: SparkSession, data_dir: str, review_dir: str = None) -> DataFrame:
    return snapshot_files.union_snapshots(tables.snapshot_files(spark, data_dir), review_dir)


def merge_repo_snapshots(spark: SparkSession, data_dir: str, review_dir: str = None) -> DataFrame:
    return snapshot_files.merge_repo_snapshots(tables.snapshot_files(spark, data_dir), review_dir)


def snapshot_recovery(spark: SparkSession, data_dir: str, outdir: str = None, review_dir: str = None) -> DataFrame:
    return recovery.recover_snapshots(tables.snapshot_files(spark, data_dir),
                                      outdir or work_path(spark, "recovered-snapshots"), review_dir)


# --- streaming ------------------------------------------------------------------------

def streaming_jobs_dedup(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Run the dedup stream over the stored rows until caught up; return the current jobs table."""
    from cimeter.streaming import jobs_dedup
    root = root or work_path(spark, "streaming-jobs")
    rows = jobs_dedup.stream_stored_rows(spark, tables.landing_glob(data_dir, "snapshot_jobs"))
    jobs_dedup.start_jobs_dedup(rows, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return jobs_dedup.current_jobs(spark, f"{root}/table")


def streaming_monthly_cost(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Run the monthly cost stream over the stored rows until caught up; return the current table."""
    from cimeter.streaming import jobs_dedup, monthly_cost
    root = root or work_path(spark, "streaming-monthly")
    rows = jobs_dedup.stream_stored_rows(spark, tables.landing_glob(data_dir, "snapshot_jobs"))
    monthly_cost.start_monthly_cost(rows, f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return monthly_cost.current_monthly_cost(spark, f"{root}/state")


def streaming_page_ingest(spark: SparkSession, data_dir: str, root: str = None) -> DataFrame:
    """Run the page ingest stream over the landed pages until caught up; return the current rows."""
    from cimeter.streaming import page_ingest
    root = root or work_path(spark, "streaming-pages")
    pages = page_ingest.page_stream(spark, tables.landing_glob(data_dir, "run_pages"),
                                    tables.landing_glob(data_dir, "job_pages"))
    page_ingest.start_page_ingest(pages, root, f"{root}/checkpoint").awaitTermination()
    return page_ingest.current_rows(spark, root)


# --- forecasts and learned scores -----------------------------------------------------

def monthly_cost_forecast(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    from cimeter.operators import forecasts
    return forecasts.monthly_cost_forecast(_jobs(spark, data_dir), horizon)


def duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from cimeter.operators import forecasts
    return forecasts.duration_forecast(_jobs(spark, data_dir))


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from cimeter.operators import forecasts
    return forecasts.failure_risk(_jobs(spark, data_dir))
