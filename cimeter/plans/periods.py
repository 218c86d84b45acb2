"""Stored summaries of the jobs table that answer questions about any span of time.

Both kinds add up: days to any range of days, months to any range of months.  So
reports over a period read a summary per day or month and no job rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cimeter.functions.hashing import row_fingerprint

PROFILE_KEYS = ["repo", "workflow_file", "job_name", "runner_label"]
# Sketches keep 2^14 hashes, for a standard error of 0.8 per cent; smaller sets are counted exactly.
SKETCH_BITS = 14
COUNTED = ("runs", "jobs", "branches")


def store_daily_profile(jobs: DataFrame, path: str) -> DataFrame:
    """Write, per day of run start and job, how many runs took how many seconds and their billed minutes.

    Durations are whole seconds, so a busy job's day has at most as many rows as
    it has different durations, and medians of any days are exact.
    """
    days = (jobs.filter(F.col("run_started_at").isNotNull())
            .select(F.to_date("run_started_at").alias("day"), *PROFILE_KEYS, "duration_sec", "billed_min"))
    # In this order a day's rows of a repository are together before they are counted, and move once.
    daily = (days.repartitionByRange("day", "repo").groupBy("day", *PROFILE_KEYS, "duration_sec")
             .agg(F.count("*").alias("job_runs"), F.sum("billed_min").alias("billed_min")))
    daily.write.parquet(path)
    return jobs.sparkSession.read.schema(daily.schema).parquet(path)


def profile(daily: DataFrame, periods: DataFrame = None) -> DataFrame:
    """Runs, billed minutes, exact median and maximum duration of every job, over all of ``daily`` or each of ``periods``.

    With ``periods`` (first_month, last_month), ``daily`` has a month.  A job's
    durations are gathered once, in order, and every period picks from them.
    """
    fields = ["duration_sec", "job_runs", "billed_min", *(["month"] if periods else [])]
    jobs = daily.groupBy(*PROFILE_KEYS).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("lasted"))
    if periods:
        jobs = _picked(jobs, periods, "lasted").filter(F.size("lasted") > 0)

    def total(field: str) -> Column:
        return F.aggregate("lasted", F.lit(0).cast("long"), lambda n, d: n + d[field])

    timed = F.aggregate("lasted", F.lit(0).cast("long"), lambda n, d: n + F.when(
        d["duration_sec"].isNotNull(), d["job_runs"]).otherwise(0))
    return jobs.withColumn("timed", timed).select(
        *(["first_month", "last_month"] if periods else []), *PROFILE_KEYS, total("job_runs").alias("job_runs"),
        total("billed_min").alias("billed_min"), _median("lasted", F.col("timed")).alias("median_sec"),
        F.element_at("lasted", -1)["duration_sec"].alias("max_sec"))


def _median(lasted: str, runs: Column) -> Column:
    """Mean of the two middle durations of ``runs`` runs, counted in ``lasted``, which is in order of duration."""
    def state(seen, low, high) -> Column:
        return F.struct(seen.cast("long").alias("seen"), low.cast("int").alias("low"), high.cast("int").alias("high"))

    def step(done: Column, d: Column) -> Column:
        seen = done["seen"] + F.when(d["duration_sec"].isNotNull(), d["job_runs"]).otherwise(0)
        return state(seen, *[F.coalesce(done[side], F.when(seen >= rank, d["duration_sec"]))
                             for side, rank in (("low", F.ceil(runs / 2)), ("high", F.floor(runs / 2) + 1))])

    return F.aggregate(lasted, state(F.lit(0), F.lit(None), F.lit(None)), step,
                       lambda done: (done["low"].cast("double") + done["high"]) / 2)


def month_pairs(monthly: DataFrame) -> DataFrame:
    """Every period: any pair of months that have rows, as first_month and last_month."""
    months = monthly.select("month").distinct()
    return months.toDF("first_month").join(months.toDF("last_month"), F.col("first_month") <= F.col("last_month"))


def _picked(rows: DataFrame, periods: DataFrame, *gathered: str) -> DataFrame:
    """Every row once for each period, with those entries of its ``gathered`` arrays whose month lies in it."""
    first, last = F.col("first_month"), F.col("last_month")
    return rows.crossJoin(F.broadcast(periods)).withColumns({
        name: F.filter(name, lambda e: (e["month"] >= first) & (e["month"] <= last)) for name in gathered})


def profile_any_period(daily: DataFrame) -> DataFrame:
    """``profile`` of every pair of months, from daily summaries."""
    by_month = daily.withColumn("month", F.date_format("day", "yyyy-MM"))
    monthly = (by_month.repartition(*PROFILE_KEYS).groupBy("month", *PROFILE_KEYS, "duration_sec")
               .agg(F.sum("job_runs").alias("job_runs"), F.sum("billed_min").alias("billed_min")))
    return profile(monthly, month_pairs(by_month))


def _sketch(*columns: str) -> Column:
    """A sketch of the distinct values of some columns together, NULL being a value."""
    return F.theta_sketch_agg(row_fingerprint(columns)[0], SKETCH_BITS)


def store_monthly_sketches(jobs: DataFrame, path: str) -> DataFrame:
    """Write, per month of run start and repository, sketches of its runs, jobs and branches."""
    monthly = (jobs.filter(F.col("run_started_at").isNotNull())
               .groupBy(F.date_format("run_started_at", "yyyy-MM").alias("month"), "repo").agg(
                   _sketch("repo", "run_id").alias("runs"), _sketch("repo", "workflow_file", "job_name").alias("jobs"),
                   F.theta_sketch_agg(F.when(F.col("branch").isNotNull(), row_fingerprint(["repo", "branch"])[0]),
                                      SKETCH_BITS).alias("branches")))
    monthly.write.parquet(path)
    return jobs.sparkSession.read.schema(monthly.schema).parquet(path)


def distinct_counts_any_period(monthly: DataFrame) -> DataFrame:
    """Estimated distinct runs, jobs and branches of every pair of months, per repository and over all (repo NULL).

    ``shared_jobs_est`` estimates how many jobs ran both in the first and in the last month.
    """
    everywhere = monthly.groupBy("month").agg(*[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in COUNTED])
    sketches = monthly.withColumn("all", F.lit(False)).unionByName(everywhere.withColumn("all", F.lit(True)), allowMissingColumns=True)
    repos = sketches.groupBy("repo", "all").agg(F.collect_list(F.struct("month", *COUNTED)).alias("months"))
    spans = _picked(repos, month_pairs(monthly), "months").filter(F.size("months") > 0)

    def merged(name: str) -> Column:
        first = F.element_at("months", 1)[name]
        return F.aggregate(F.slice("months", 2, F.size("months")), first, lambda done, m: F.theta_union(done, m[name], F.lit(SKETCH_BITS)))

    def jobs_in(end: str) -> Column:
        return F.get(F.filter("months", lambda m: m["month"] == F.col(end)), F.lit(0))["jobs"]

    shared = F.theta_sketch_estimate(F.theta_intersection(jobs_in("first_month"), jobs_in("last_month")))
    return spans.select("first_month", "last_month", "repo", *[
        F.theta_sketch_estimate(merged(c)).alias(f"{c}_est") for c in COUNTED], F.coalesce(shared, F.lit(0)).alias("shared_jobs_est"))
