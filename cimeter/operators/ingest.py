"""From landed API pages to flat snapshot job rows.

Run listing pages and job listing pages are unnested with ``posexplode``
(keeping each element's position for first-listing-wins rules), filtered to
the request window, deduplicated per run and per job with grouped minimums
over a struct (map-side combined, so retried pages cost little), and joined
on (repo, run_id) with a plain equi-join that Spark plans by measured size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.functions.timestamps import iso_seconds_between, parse_iso_utc
from cimeter.schemas import SNAPSHOT_COLUMNS

# Case-insensitive test for a label naming an operating system.
OS_LABEL_PATTERN = "(?i)ubuntu|windows|macos|linux"

RUN_COLUMNS = ["run_number", "workflow_name", "workflow_file", "event", "branch",
               "run_started_at", "created_at", "status", "conclusion"]
JOB_COLUMNS = ["job_id", "job_name", "runner_label", "runner_os", "runner_group", "status",
               "conclusion", "job_started_at", "job_completed_at", "duration_sec"]


def _listed_runs(run_pages: DataFrame) -> DataFrame:
    """Every listed run with its page's request fields (internal form of flatten_runs)."""
    x = run_pages.select("page_id", "repo", "request_status", "since", "until", "page", "fetched_at",
                         F.posexplode("workflow_runs").alias("pos", "r"))
    return x.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "repo",
        F.col("r.id").alias("run_id"), F.col("r.run_number").alias("run_number"),
        F.col("r.name").alias("workflow_name"),
        F.substring_index(F.col("r.path"), "/", -1).alias("workflow_file"),
        F.col("r.event").alias("event"), F.col("r.head_branch").alias("branch"),
        F.col("r.run_started_at").alias("run_started_at"), F.col("r.created_at").alias("created_at"),
        F.col("r.status").alias("status"), F.col("r.conclusion").alias("conclusion"),
        "request_status", "since", "until", "page", "fetched_at")


FLAT_RUN_COLUMNS = ["page_id", "position", "repo", "run_id"] + RUN_COLUMNS


def flatten_runs(run_pages: DataFrame) -> DataFrame:
    """One row per listed run, renamed to snapshot column names; repeats kept."""
    return _listed_runs(run_pages).select(*FLAT_RUN_COLUMNS)


def _listed_jobs(job_pages: DataFrame) -> DataFrame:
    x = job_pages.select("page_id", "repo", "run_id", "page", "fetched_at",
                         F.posexplode("jobs").alias("pos", "j"))
    labels = F.col("j.labels")
    os_label = F.try_element_at(F.filter(labels, lambda s: s.rlike(OS_LABEL_PATTERN)), F.lit(1))
    group = F.col("j.runner_group_name")
    return x.select(
        "page_id", (F.col("pos") + 1).cast("int").alias("position"), "repo", "run_id",
        F.col("j.id").alias("job_id"), F.col("j.name").alias("job_name"),
        F.when(F.size(labels) > 0, F.array_join(labels, ";")).alias("runner_label"),
        F.coalesce(os_label, F.lit("unknown")).alias("runner_os"),
        F.when(group != "", group).alias("runner_group"),
        F.col("j.status").alias("status"), F.col("j.conclusion").alias("conclusion"),
        F.col("j.started_at").alias("job_started_at"), F.col("j.completed_at").alias("job_completed_at"),
        iso_seconds_between(F.col("j.started_at"), F.col("j.completed_at")).alias("duration_sec"),
        "page", "fetched_at")


FLAT_JOB_COLUMNS = ["page_id", "position", "repo", "run_id"] + JOB_COLUMNS


def flatten_jobs(job_pages: DataFrame) -> DataFrame:
    """One row per listed job with joined labels, chosen OS label and duration; repeats kept."""
    return _listed_jobs(job_pages).select(*FLAT_JOB_COLUMNS)


def _run_kept(runs: DataFrame) -> DataFrame:
    created, since, until = parse_iso_utc("created_at"), parse_iso_utc("since"), parse_iso_utc("until")
    status_ok = (F.when(F.col("request_status") == "completed", F.col("status") == "completed")
                 .when(F.col("request_status").isin("success", "failure"),
                       F.col("conclusion") == F.col("request_status"))
                 .otherwise(F.lit(False)))
    return runs.filter((since <= created) & (created < until) & F.coalesce(status_ok, F.lit(False)))


def run_filter(run_pages: DataFrame) -> DataFrame:
    """Listed runs created inside their request window with the requested run status."""
    return _run_kept(_listed_runs(run_pages)).select(*FLAT_RUN_COLUMNS)


def first_listing(rows: DataFrame, keys, order, payload) -> DataFrame:
    """Per key, the payload of the row that is smallest in ``order``, as a grouped min over a struct."""
    pick = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload]))
    return rows.groupBy(*keys).agg(pick.alias("_f")).select(
        *keys, *[F.col(f"_f._p_{c}").alias(c) for c in payload])


def _distinct_runs(listed: DataFrame, extra=()) -> DataFrame:
    return first_listing(listed, ["repo", "run_id"], ["fetched_at", "page", "page_id", "position"],
                          RUN_COLUMNS + list(extra))


def distinct_runs(run_pages: DataFrame) -> DataFrame:
    """One record per (repo, run_id): earliest fetch, then page number, page id and position win."""
    return _distinct_runs(_listed_runs(run_pages)).select("repo", "run_id", *RUN_COLUMNS)


def _distinct_jobs(job_listings: DataFrame, order) -> DataFrame:
    return first_listing(job_listings, ["job_id"], order,
                          ["repo", "run_id"] + [c for c in JOB_COLUMNS if c != "job_id"])


def _attach_runs(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    run_side = runs.select("repo", "run_id", "workflow_name", "workflow_file", "run_number", "event",
                           "branch", "run_started_at", *[c for c in runs.columns if c == "snapshot"])
    return jobs.join(run_side, ["repo", "run_id"], "inner")


def run_job_join(run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """The 18 snapshot columns per job whose run is listed (runs unfiltered)."""
    jobs = _distinct_jobs(_listed_jobs(job_pages), ["fetched_at", "page", "page_id", "position"])
    return _attach_runs(distinct_runs(run_pages), jobs).select(*SNAPSHOT_COLUMNS)


def window_label(since="since", until="until"):
    """Snapshot label of a [since, until) window of whole UTC days."""
    first = F.to_date(parse_iso_utc(since))
    last = F.date_sub(F.to_date(parse_iso_utc(until)), 1)
    first_s = F.date_format(first, "yyyy-MM-dd")
    return F.when(first == last, first_s).otherwise(F.concat(first_s, F.lit("_"), F.date_format(last, "yyyy-MM-dd")))


def run_listings(run_pages: DataFrame) -> DataFrame:
    """One row per listed run with its page's request and fetch fields."""
    return _listed_runs(run_pages)


def job_listings(job_pages: DataFrame) -> DataFrame:
    """One row per listed job with its page's fetch fields."""
    return _listed_jobs(job_pages)


def kept_runs(listings: DataFrame) -> DataFrame:
    """Runs that pass the window and status filter, one per (repo, run_id), with the window label."""
    listed = _run_kept(listings).withColumn("snapshot", window_label())
    return _distinct_runs(listed, extra=["snapshot"])


def ingest_listings(runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Flat snapshot rows from run and job listings: one per distinct job of a kept run."""
    first_jobs = _distinct_jobs(jobs, ["fetched_at", "page", "position", "page_id"])
    return _attach_runs(kept_runs(runs), first_jobs).select("snapshot", *SNAPSHOT_COLUMNS)


def ingest_rows(run_pages: DataFrame, job_pages: DataFrame) -> DataFrame:
    """Flat snapshot rows of one landed window: one per distinct job of a kept run, text unchanged."""
    return ingest_listings(_listed_runs(run_pages), _listed_jobs(job_pages))


def ingest_counts(manifest_repos: DataFrame, run_pages: DataFrame, rows: DataFrame) -> DataFrame:
    """Runs and jobs per repository (manifest or pages), repositories with no runs, and a total row."""
    repos = manifest_repos.select("repo").union(run_pages.select("repo")).distinct()
    runs = (_run_kept(_listed_runs(run_pages)).groupBy("repo")
            .agg(F.countDistinct("run_id").alias("runs")))
    jobs = rows.groupBy("repo").agg(F.count(F.lit(1)).alias("jobs"))
    per_repo = (repos.join(runs, "repo", "left").join(jobs, "repo", "left")
                .select("repo", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                        F.coalesce("jobs", F.lit(0)).cast("bigint").alias("jobs")))
    per_repo = per_repo.withColumn("no_runs", F.col("runs") == 0)
    total = per_repo.agg(F.lit(None).cast("string").alias("repo"),
                         F.coalesce(F.sum("runs"), F.lit(0)).cast("bigint").alias("runs"),
                         F.coalesce(F.sum("jobs"), F.lit(0)).cast("bigint").alias("jobs"),
                         F.lit(None).cast("boolean").alias("no_runs"))
    return per_repo.unionByName(total)
