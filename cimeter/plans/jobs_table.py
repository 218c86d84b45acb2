"""Build the jobs fact table once and share it between reports and ad hoc SQL."""

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.operators.jobs import jobs_from_rows, snapshot_scan
from cimeter.session import work_path
from cimeter.sources.tables import snapshot_rows, table_path

_LOCK = threading.Lock()
_BUILT: dict = {}


def build_jobs_table(rows: DataFrame, repo_pattern: str = "%", persist: bool = True,
                     view_name: str = "jobs", stored_at: str = None) -> DataFrame:
    """Deduplicated, typed jobs with billed minutes and runner classes.

    The table is materialised once so the reports that follow scan it
    instead of re-reading and re-deduplicating the snapshots, and registered
    as a temporary view for ad hoc SQL.  By default it is persisted (memory,
    spilling to disk); a lost block is recomputed from the scan and one
    shuffle.  With ``stored_at`` (shared storage) it is written as Parquet
    and read back instead: on a large cluster that survives executor loss
    without recomputation and gives every report Parquet column pruning.
    """
    jobs = jobs_from_rows(rows, repo_pattern)
    if stored_at:
        jobs.write.mode("overwrite").parquet(stored_at)
        jobs = rows.sparkSession.read.parquet(stored_at)
    elif persist:
        jobs = jobs.persist(StorageLevel.MEMORY_AND_DISK)
    if view_name:
        jobs.createOrReplaceTempView(view_name)
    return jobs


def _listing(spark: SparkSession, data_dir: str) -> tuple:
    """Number, sizes and times of the stored snapshot files, which change when one lands."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, "snapshot_jobs"))
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count("path"), F.sum(mark)).first())


def jobs_table(spark: SparkSession, data_dir: str, repo_pattern: str = "%", glob: str = "*") -> DataFrame:
    """The materialised jobs table of the stored snapshots under ``data_dir``.

    Reports of one session share a single build per (folder, scope) until the
    stored files change; then the old build is released and a new one made.
    ``release_jobs_table`` drops it.  Setting ``cimeter.jobsTable.storage`` to
    ``table`` writes it as Parquet under the shared checkpoint folder instead
    of caching it.
    """
    key = (spark.sparkContext.applicationId, data_dir, repo_pattern, glob)
    listing = _listing(spark, data_dir)
    with _LOCK:
        seen, jobs = _BUILT.get(key, (None, None))
        if seen != listing:
            if jobs is not None:
                jobs.unpersist()
            rows = snapshot_rows(spark, data_dir)
            if glob != "*":
                rows = snapshot_scan(rows, glob)
            as_table = spark.conf.get("cimeter.jobsTable.storage", "cache") == "table"
            jobs = build_jobs_table(rows, repo_pattern,
                                    stored_at=work_path(spark, "jobs-table") if as_table else None)
            _BUILT[key] = listing, jobs
    return jobs


def release_jobs_table(spark: SparkSession, data_dir: str = None) -> None:
    """Unpersist shared jobs tables of this session (of one folder, or all)."""
    app = spark.sparkContext.applicationId
    with _LOCK:
        for key in [k for k in _BUILT if k[0] == app and (data_dir is None or k[1] == data_dir)]:
            _BUILT.pop(key)[1].unpersist()
