"""Audits of stored history: snapshot overlap, conflicting copies, dirty values, distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.functions.hashing import row_fingerprint
from cimeter.functions.timestamps import parse_iso_utc
from cimeter.operators.reports import _asc
from cimeter.schemas import SNAPSHOT_COLUMNS, STORED_COLUMNS


def snapshot_overlap(rows: DataFrame) -> DataFrame:
    """Pairs of snapshots sharing job ids, with shared and one-sided distinct job counts.

    Jobs are first grouped by the set of snapshots holding them; pairs are
    formed per distinct snapshot set, weighted by its job count, so the work
    depends on how many distinct overlap patterns exist, never on pairs of
    rows within a job.
    """
    ids = rows.filter(F.col("job_id").isNotNull()).select("job_id", "snapshot").distinct()
    per_snapshot = ids.groupBy("snapshot").agg(F.count(F.lit(1)).alias("jobs"))
    sets = (ids.groupBy("job_id").agg(F.array_sort(F.collect_set("snapshot")).alias("labels"))
            .filter(F.size("labels") > 1)
            .groupBy("labels").agg(F.count(F.lit(1)).alias("n")))
    pairs = sets.select(
        F.explode(F.flatten(F.transform(
            "labels",
            lambda a, i: F.transform(F.slice("labels", i + 2, F.size("labels")),
                                     lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("p"),
        "n")
    shared = (pairs.groupBy(F.col("p.a").alias("snapshot_a"), F.col("p.b").alias("snapshot_b"))
              .agg(F.sum("n").cast("bigint").alias("shared_jobs")))
    a = per_snapshot.select(F.col("snapshot").alias("snapshot_a"), F.col("jobs").alias("jobs_a"))
    b = per_snapshot.select(F.col("snapshot").alias("snapshot_b"), F.col("jobs").alias("jobs_b"))
    return (shared.join(a, "snapshot_a").join(b, "snapshot_b")
            .select("snapshot_a", "snapshot_b", "shared_jobs",
                    (F.col("jobs_a") - F.col("shared_jobs")).alias("only_a"),
                    (F.col("jobs_b") - F.col("shared_jobs")).alias("only_b"))
            .orderBy(*_asc("snapshot_a", "snapshot_b")))


def job_state_conflicts(rows: DataFrame) -> DataFrame:
    """Jobs whose stored copies differ beyond the snapshot label, with the winning state.

    Copies are collapsed to distinct variants by a 128-bit fingerprint of the
    record (so only job id, fingerprint and a few fields cross the shuffle),
    then counted per job; the winner uses the deduplication preference:
    latest parsed completion, then greatest label.
    """
    h1, h2 = row_fingerprint(SNAPSHOT_COLUMNS)
    keyed = rows.filter(F.col("job_id").isNotNull()).select(
        "job_id", "snapshot", h1.alias("h1"), h2.alias("h2"),
        F.struct(parse_iso_utc("job_completed_at").alias("ts"), F.col("snapshot"),
                 F.col("status"), F.col("conclusion")).alias("pref"))
    variants = (keyed.groupBy("job_id", "h1", "h2")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.min("snapshot").alias("first_snapshot"),
                     F.max("snapshot").alias("last_snapshot"),
                     F.max("pref").alias("best")))
    per_job = (variants.groupBy("job_id")
               .agg(F.sum("copies").cast("bigint").alias("copies"),
                    F.count(F.lit(1)).alias("variants"),
                    F.min("first_snapshot").alias("first_snapshot"),
                    F.max("last_snapshot").alias("last_snapshot"),
                    F.max("best").alias("best"))
               .filter(F.col("variants") > 1))
    return (per_job.select("job_id", "copies", "variants", "first_snapshot", "last_snapshot",
                           F.col("best.status").alias("final_status"),
                           F.col("best.conclusion").alias("final_conclusion"))
            .orderBy("job_id"))


def review_rows(rows: DataFrame) -> DataFrame:
    """Stored rows to set aside for review: NULL job id or an unparseable run start."""
    bad_start = F.col("run_started_at").isNotNull() & parse_iso_utc("run_started_at").isNull()
    reason = (F.when(F.col("job_id").isNull(), F.lit("null_job_id"))
              .otherwise(F.lit("bad_run_start")))
    return rows.filter(F.col("job_id").isNull() | bad_start).withColumn("review_reason", reason)


def data_quality_report(rows: DataFrame) -> DataFrame:
    """Counts of each kind of dirty value per snapshot label.

    Each row is reduced before the shuffle to its label, a 128-bit
    fingerprint of all columns and six flags; equal rows have equal flags,
    so grouping by fingerprint yields distinct rows with their multiplicity,
    and the repeated-row count and every per-value count come from it.
    """
    h1, h2 = row_fingerprint(STORED_COLUMNS)
    bad_start = F.col("run_started_at").isNotNull() & parse_iso_utc("run_started_at").isNull()
    flags = {
        "null_job_id": F.col("job_id").isNull(),
        "missing_run_start": F.col("run_started_at").isNull(),
        "bad_run_start": bad_start,
        "negative_duration": F.coalesce(F.col("duration_sec") < 0, F.lit(False)),
        "in_progress": F.coalesce(F.col("status") != "completed", F.lit(True)),
        "null_label": F.col("runner_label").isNull(),
    }
    slim = rows.select("snapshot", h1.alias("h1"), h2.alias("h2"),
                       *[cond.cast("int").alias(name) for name, cond in flags.items()])
    distinct_rows = (slim.groupBy("snapshot", "h1", "h2")
                     .agg(F.count(F.lit(1)).alias("c"), *[F.max(n).alias(n) for n in flags]))
    c = F.col("c")
    return (distinct_rows.groupBy("snapshot")
            .agg(F.sum(c).cast("bigint").alias("rows"),
                 (F.sum(c) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 *[F.sum(c * F.col(n)).cast("bigint").alias(n) for n in flags])
            .orderBy("snapshot"))


def approx_distinct_counts(jobs: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per repository: exact job rows and HLL sketch estimates of distinct runs, job names, branches.

    ``lg_config_k`` 14 gives a relative standard error under one per cent, so
    a five per cent bound lies more than five standard errors out.  Sketches
    are compact binary states merged map-side; small sets are kept exactly.
    Sketches leave out empty text, so every value gets a prefix.
    """
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), lg_config_k)).cast("bigint")

    return (jobs.groupBy("repo")
            .agg(F.count(F.lit(1)).alias("job_runs"),
                 est("run_id").alias("runs_est"),
                 est("job_name").alias("job_names_est"),
                 est("branch").alias("branches_est"))
            .orderBy(*_asc("repo")))
