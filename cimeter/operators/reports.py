"""The standard usage and cost reports over the jobs table.

Each report is one grouped aggregate with partial (map-side) aggregation, so
a hot repository or job name is combined inside each task before the
shuffle.  Exact medians use Spark's percentile aggregate, whose per-group
state is a value -> count map: durations are whole seconds, so that map stays
bounded by the distinct durations, not the rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.functions.billing import DEFAULT_RATES, Rates, cost_per_minute
from cimeter.functions.numeric import money, pct_change, round_half_even_int, round_half_up


def _asc(*cols):
    return [F.col(c).asc_nulls_last() for c in cols]


def _month(ts="run_started_at"):
    """'yyyy-MM' of a UTC wall-clock timestamp, independent of the session zone."""
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def overview(jobs: DataFrame) -> DataFrame:
    """One row: distinct repos, workflows and job names; runs, seconds, hours, billed minutes."""
    total = F.sum("duration_sec").cast("bigint")
    return jobs.agg(
        F.countDistinct("repo").alias("repos"),
        F.countDistinct("workflow_name").alias("workflows"),
        F.countDistinct("job_name").alias("unique_jobs"),
        F.count(F.lit(1)).alias("total_job_runs"),
        total.alias("total_duration_sec"),
        round_half_up(total / F.lit(3600.0), 1).alias("total_hours"),
        F.sum("billed_min").cast("bigint").alias("total_billed_min"),
    )


def repo_summary(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Linux usage per repository, every minute priced at the standard Linux rate.

    Slim minutes are deliberately priced at the standard rate here; the
    monthly trend prices each runner class at its own rate.
    """
    billed = F.sum("billed_min").cast("bigint")
    return (jobs.filter(F.col("os_category") == "Linux")
            .groupBy("repo")
            .agg(F.countDistinct("job_name").alias("unique_jobs"),
                 F.count(F.lit(1)).alias("job_runs"),
                 round_half_up(F.sum("duration_sec") / F.lit(3600.0), 1).alias("hours"),
                 billed.alias("billed_min"),
                 money(billed * F.lit(rates.linux_standard)).alias("est_cost_usd"))
            .orderBy(F.col("billed_min").desc(), *_asc("repo")))


def runner_usage(jobs: DataFrame) -> DataFrame:
    """Runs, billed minutes, mean and exact median duration per runner label and class."""
    return (jobs.groupBy("runner_label", "os_category", "is_slim")
            .agg(F.count(F.lit(1)).alias("job_runs"),
                 F.sum("billed_min").cast("bigint").alias("billed_min"),
                 round_half_up(F.avg("duration_sec"), 1).alias("avg_sec"),
                 F.median("duration_sec").cast("double").alias("median_sec"))
            .orderBy(F.col("billed_min").desc(), *_asc("runner_label", "os_category", "is_slim")))


def candidate_groups(jobs: DataFrame) -> DataFrame:
    """Per (repo, workflow_file, job_name, runner_label) statistics of successful standard-Linux jobs."""
    return (jobs.filter((F.col("os_category") == "Linux") & ~F.col("is_slim")
                        & (F.col("conclusion") == "success"))
            .groupBy("repo", "workflow_file", "job_name", "runner_label")
            .agg(F.count(F.lit(1)).alias("run_count"),
                 F.median("duration_sec").alias("_median"),
                 F.max("duration_sec").alias("max_sec"),
                 F.sum("billed_min").cast("bigint").alias("current_billed_min")))


def slim_candidates(jobs: DataFrame, max_median: float = 60, min_runs: int = 3,
                    rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Short, repeated, successful standard-Linux jobs ranked by billed minutes.

    The threshold applies to the unrounded median (60.5 is rejected); the
    reported median is rounded half to even.
    """
    groups = candidate_groups(jobs)
    kept = groups.filter((F.col("run_count") >= min_runs) & (F.col("_median") <= F.lit(max_median)))
    billed = F.col("current_billed_min")
    return (kept.select(
        "repo", "workflow_file", "job_name", "runner_label", "run_count",
        round_half_even_int("_median").alias("median_sec"),
        "max_sec", "current_billed_min",
        money(billed * F.lit(rates.linux_standard)).alias("current_cost"),
        money(billed * F.lit(rates.linux_slim)).alias("slim_cost_same_time"))
        .orderBy(F.col("current_billed_min").desc(),
                 *_asc("repo", "workflow_file", "job_name", "runner_label")))


def slim_before_after(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Duration and unit cost of successful Linux jobs seen on both runners.

    Both sides come out of one aggregate keyed by (repo, job_name) with
    conditional aggregates per side, instead of aggregating each side and
    self-joining: one shuffle instead of two plus a join.
    """
    slim, std = F.col("is_slim"), ~F.col("is_slim")

    def side(cond, prefix):
        d = F.when(cond, F.col("duration_sec"))
        return [
            F.count(d).alias(f"{prefix}_runs"),
            round_half_up(F.avg(d), 1).alias(f"{prefix}_avg_sec"),
            round_half_even_int(F.median(d)).alias(f"{prefix}_median_sec"),
            round_half_up(F.avg(F.when(cond, F.col("billed_min"))), 2).alias(f"_{prefix}_abm"),
        ]

    both = (jobs.filter((F.col("os_category") == "Linux") & (F.col("conclusion") == "success")
                        & F.col("repo").isNotNull() & F.col("job_name").isNotNull())
            .groupBy("repo", "job_name")
            .agg(*side(std, "std"), *side(slim, "slim"))
            .filter((F.col("std_runs") > 0) & (F.col("slim_runs") > 0)))
    return (both.select(
        "repo", "job_name", "std_runs", "std_avg_sec", "std_median_sec",
        "slim_runs", "slim_avg_sec", "slim_median_sec",
        pct_change("slim_median_sec", "std_median_sec", 1).alias("duration_change_pct"),
        round_half_up(F.col("_std_abm") * F.lit(float(rates.linux_standard)), 4).alias("std_cost_per_job"),
        round_half_up(F.col("_slim_abm") * F.lit(float(rates.linux_slim)), 4).alias("slim_cost_per_job"))
        .orderBy(*_asc("repo", "job_name")))


def monthly_trend(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Billed minutes and cost per month of run start and runner class, each class at its rate."""
    return (jobs.filter(F.col("run_started_at").isNotNull())
            .groupBy(_month("run_started_at").alias("month"), "os_category", "is_slim")
            .agg(F.count(F.lit(1)).alias("job_runs"),
                 F.sum("billed_min").cast("bigint").alias("billed_min"),
                 money(F.sum(F.col("billed_min") * cost_per_minute(rates=rates))).alias("est_cost_usd"))
            .orderBy(*_asc("month", "os_category", "is_slim")))


def workflow_detail(jobs: DataFrame, workflow_file: str = "ci.yml") -> DataFrame:
    """Runs and exact median duration per job name and runner label of one workflow file."""
    return (jobs.filter(F.col("workflow_file") == F.lit(workflow_file))
            .groupBy("job_name", "runner_label")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.median("duration_sec").cast("double").alias("median_sec"))
            .orderBy(F.col("runs").desc(), *_asc("job_name", "runner_label")))


def failure_rates(jobs: DataFrame, min_runs: int = 10) -> DataFrame:
    """Share of runs concluding 'failure' per job name with at least ``min_runs`` runs."""
    return (jobs.groupBy("job_name")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("conclusion") == "failure").alias("failures"))
            .filter(F.col("total") >= min_runs)
            .select("job_name", "total", "failures",
                    round_half_up(F.col("failures") * F.lit(100.0) / F.col("total"), 1).alias("fail_pct"))
            .orderBy(F.col("fail_pct").desc(), *_asc("job_name")))
