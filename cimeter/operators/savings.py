"""What could be saved: jobs to move to the slim runner, runs that a newer one made pointless, jobs nobody waits for."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cimeter.functions.billing import DEFAULT_RATES, Rates, billed_minutes, cost_per_minute
from cimeter.functions.numeric import money, round_half_up
from cimeter.operators.durations import JOB_KEYS

RUN_KEYS = ["repo", "workflow_file", "event", "branch"]


def slim_migration_plan(jobs: DataFrame, limit_sec: int = 900, min_runs: int = 3, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Successful standard-Linux jobs as they would run on the slim runner, and whether to move them.

    ``slowdown`` is the median, over jobs already seen on both runners, of how
    much longer their median run takes on slim.  Every run is stretched by it and
    billed anew.  Job rows are read once: each job keeps how many of its runs
    took how many seconds, and those counts can be billed for any slowdown.
    """
    lasted = (jobs.filter((F.col("os_category") == "Linux") & (F.col("conclusion") == "success"))
              .groupBy(*JOB_KEYS, "is_slim", "duration_sec").agg(F.count("*").alias("n"), F.sum("billed_min").alias("billed")))

    def median(chosen: Column) -> Column:
        return F.percentile(F.when(chosen, F.col("duration_sec")), 0.5, F.col("n"))

    groups = lasted.groupBy(*JOB_KEYS).agg(
        F.sum("n").alias("runs"), F.max("is_slim").alias("any_slim"), F.max("duration_sec").alias("longest"),
        F.sum("billed").alias("current_billed_min"), F.collect_list(F.struct("duration_sec", "n")).alias("lasted"),
        median(F.col("is_slim")).alias("slim"), median(~F.col("is_slim")).alias("standard")).checkpoint()
    ratio = F.when(F.col("standard") > 0, F.col("slim") / F.col("standard"))
    slowdown = groups.agg(F.coalesce(round_half_up(F.median(ratio), 2), F.lit(1.0))).first()[0]
    # In hundredths, so that a run that fills its last minute exactly isn't billed one more.
    factor = F.lit(round(slowdown * 100))
    minutes = F.aggregate("lasted", F.lit(0).cast("long"), lambda total, d: total + d["n"] * F.greatest(
        F.lit(1), F.ceil(d["duration_sec"] * factor / F.lit(6000))))
    current, slim = (F.col(c) * F.lit(rate) for c, rate in (("current_billed_min", rates.linux_standard),
                                                           ("slim_billed_min", rates.linux_slim)))
    return (groups.filter(~F.col("any_slim") & (F.col("runs") >= min_runs))
            .withColumn("slim_billed_min", minutes).withColumn("max_slim_sec", F.col("longest") * factor / F.lit(100.0))
            .withColumn("fits", F.col("max_slim_sec") <= limit_sec)
            .select(*JOB_KEYS, "runs", F.lit(slowdown).alias("slowdown"), "max_slim_sec", "fits", "current_billed_min",
                    "slim_billed_min", money(current).alias("current_cost"), money(slim).alias("slim_cost"),
                    money(current - slim).alias("savings"), (F.col("fits") & (current > slim)).alias("move")))


def _with_next(rows: DataFrame, name: str, value: str, keys: list, order: str) -> DataFrame:
    """Add the ``value`` of the next row with a greater ``order``; rows equal in that get the same."""
    by_order = Window.partitionBy(*keys).orderBy(order)
    following = F.when(F.lead(order).over(by_order) > F.col(order), F.lead(value).over(by_order))
    return rows.withColumn(name, following).withColumn(name, F.min(name).over(Window.partitionBy(*keys, order)))


def next_later_start(runs: DataFrame) -> DataFrame:
    """``runs`` with their cut: the next later start of the same workflow, event and branch.

    A busy branch may have most of all runs, so starts are compared within a day.
    Only the last of each day are then compared, apart from the others, to find the
    first start of the next day that has any.
    """
    day = [*RUN_KEYS, "day"]
    in_day = _with_next(runs.withColumn("day", F.to_date("start")), "later", "start", day, "start")
    firsts = (in_day.withColumn("first", F.min("start").over(Window.partitionBy(*day)))
              .withColumn("settled", F.when(F.col("later").isNotNull(), F.col("day"))))
    return (_with_next(firsts, "first_after", "first", [*RUN_KEYS, "settled"], "day")
            .select(*runs.columns, F.coalesce("later", "first_after").alias("cut")))


def superseded_run_waste(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Minutes and cost that would be saved by cancelling a run once a newer one of its branch starts.

    Jobs move once, to the cut of their run, and are summed up where they are then.
    """
    columns = [*RUN_KEYS, "run_id"]
    # As one value, runs are equal where their NULLs are, too.
    run = F.struct(*columns).alias("run")
    runs = jobs.groupBy(*columns).agg(F.min("run_started_at").alias("start")).filter(F.col("start").isNotNull())
    rows = (jobs.select(run, "job_started_at", "job_completed_at", "billed_min", cost_per_minute(rates=rates).alias("rate"))
            .join(next_later_start(runs).select(run, "cut"), "run"))
    begun, cut = F.col("job_started_at"), F.col("cut")
    avoidable = F.coalesce(begun.isNotNull() & (F.col("job_completed_at") > cut), F.lit(False))
    used = F.when(begun < cut, billed_minutes(F.timestamp_diff("SECOND", begun, cut))).otherwise(0)
    saved = F.when(avoidable, F.greatest(F.col("billed_min") - used, F.lit(0))).otherwise(0)
    per_run = (rows.withColumn("avoidable", avoidable).withColumn("saved", saved).groupBy("run").agg(
        F.max("avoidable").alias("superseded"), F.sum("billed_min").alias("billed_min"), F.sum("saved").alias("saved"),
        F.sum(F.col("saved") * F.col("rate")).alias("cost")))
    return per_run.groupBy("run.repo", "run.workflow_file", "run.event").agg(
        F.count("*").alias("runs"), F.count_if("superseded").alias("superseded_runs"), F.sum("billed_min").alias("billed_min"),
        F.sum("saved").alias("avoidable_min"), money(F.sum("cost")).alias("avoidable_cost"))


def critical_jobs(jobs: DataFrame) -> DataFrame:
    """How often and how long each job decided when its workflow run was done.

    From the job that completed last, the path leads back to the one that
    completed last before that started, and so on.  With a run's jobs in order of
    completion, latest first, that is the next one that had ended by then.
    """
    def before(end: str) -> Column:
        """Microseconds from a time to a fixed one, so that later times sort first."""
        return F.timestamp_diff("MICROSECOND", F.col(end), F.expr("TIMESTAMP_NTZ '2000-01-01 00:00:00'"))

    ordered = F.array_sort(F.collect_list(F.struct(
        before("job_completed_at").alias("ended"), F.col("job_id").isNull().alias("unnamed"), "job_id",
        before("job_started_at").alias("began"), "workflow_file", "job_name", "duration_sec")))
    runs = (jobs.filter(F.col("job_completed_at") > F.col("job_started_at")).groupBy("repo", "run_id").agg(ordered.alias("jobs")))
    start = F.struct(F.lit(-(1 << 62)).alias("began"), F.array().cast("array<int>").alias("path"), F.lit(0).alias("i"))
    path = F.aggregate("jobs", start, lambda done, job: F.when(job["ended"] >= done["began"], F.struct(
        job["began"].alias("began"), F.array_append(done["path"], done["i"]).alias("path"), (done["i"] + 1).alias("i")))
        .otherwise(F.struct(done["began"].alias("began"), done["path"].alias("path"), (done["i"] + 1).alias("i"))),
        lambda done: done["path"])
    rows = (runs.withColumn("path", path).select("repo", "path", F.posexplode("jobs").alias("i", "job"))
            .select("repo", "job.workflow_file", "job.job_name", "job.duration_sec", F.expr("array_contains(path, i)").alias("critical")))
    n = F.count_if("critical")
    return rows.groupBy(*JOB_KEYS).agg(
        F.count("*").alias("job_runs"), n.alias("critical_runs"),
        F.sum(F.when(F.col("critical"), F.col("duration_sec")).otherwise(0)).alias("critical_sec"),
        round_half_up(n / F.count("*"), 4).alias("critical_share"))
