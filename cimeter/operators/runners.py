"""Per-job billing and runner classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.functions.billing import (
    DEFAULT_RATES, Rates, billed_minutes, cost_per_minute, is_slim, os_category, runner_type,
)


def job_billing(jobs: DataFrame) -> DataFrame:
    """Billed minutes per job: duration rounded up to whole minutes, at least one."""
    return jobs.select("job_id", "duration_sec", billed_minutes("duration_sec").alias("billed_min"))


def runner_classes(rows: DataFrame) -> DataFrame:
    """OS category and slim flag of every (runner_label, runner_os) pair seen, with its row count.

    Counting happens before classifying, so the expressions run once per pair
    rather than once per row.
    """
    pairs = rows.groupBy("runner_label", "runner_os").agg(F.count(F.lit(1)).alias("jobs"))
    return pairs.select(
        "runner_label", "runner_os",
        os_category("runner_os").alias("os_category"),
        is_slim("runner_label").alias("is_slim"),
        "jobs",
    )


def runner_rates(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Each job's runner type, per-minute rate and exact cost."""
    rate = cost_per_minute(rates=rates)
    return jobs.select(
        "job_id", "os_category", "is_slim",
        runner_type().alias("runner_type"),
        rate.alias("cost_per_min"),
        (F.col("billed_min").cast("decimal(10,0)") * rate).cast("decimal(20,6)").alias("job_cost"),
    )


def with_cost(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Jobs with ``job_cost``, the exact billed_min * rate of the job's runner class.

    Eight digits hold the minutes of any ``int`` duration, and the product then
    has 18, the most that Spark computes as a plain long.
    """
    return jobs.withColumn(
        "job_cost", F.col("billed_min").cast("decimal(8,0)") * cost_per_minute(rates=rates).cast("decimal(9,6)"))


def join_rates(jobs: DataFrame, pricing: DataFrame, fallback=DEFAULT_RATES.linux_standard) -> DataFrame:
    """Attach ``cost_per_min`` from a price list keyed by (os_category, runner_type).

    Classes missing from it are billed at ``fallback`` (the standard Linux rate).
    """
    typed = jobs.withColumn("runner_type", runner_type())
    return (typed.join(pricing.select("os_category", "runner_type", "cost_per_min"),
                       ["os_category", "runner_type"], "left")
            .withColumn("cost_per_min", F.coalesce(F.col("cost_per_min").cast("decimal(10,6)"),
                                                   F.lit(fallback).cast("decimal(10,6)"))))
