"""Ingest one landed collection window: flatten, filter, join, store, count."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.operators.ingest import ingest_counts, ingest_rows, window_label
from cimeter.sources.sinks import write_repo_snapshots, write_snapshot


def window_labels(run_pages: DataFrame) -> list:
    """The snapshot labels of the windows the run pages were fetched for (a handful)."""
    labels = run_pages.select(window_label().alias("snapshot")).filter(F.col("snapshot").isNotNull()).distinct()
    return sorted(r.snapshot for r in labels.collect())


def ingest_window(run_pages: DataFrame, job_pages: DataFrame, outdir: str = None,
                  manifest_repos: DataFrame = None) -> DataFrame:
    """Flat snapshot job rows of the window; with ``outdir``, also store and count them.

    Storing writes one CSV file per repository that has jobs, replaces the
    window's all-repository snapshot (header only when empty) and records
    runs and jobs per repository, including manifest repositories with no
    runs, under ``<outdir>/ingest_counts``.  The rows are checkpointed to the
    session's shared checkpoint folder first, so the writes and the returned
    rows share one computation and a lost executor does not refetch pages.
    """
    rows = ingest_rows(run_pages, job_pages)
    if outdir is None:
        return rows
    rows = rows.checkpoint(eager=True)
    labels = window_labels(run_pages)
    write_repo_snapshots(rows, outdir)
    write_snapshot(rows, outdir, labels)
    spark = rows.sparkSession
    repos = manifest_repos if manifest_repos is not None else spark.createDataFrame([], "repo string")
    counts = [ingest_counts(repos, run_pages.filter(window_label() == label), rows.filter(F.col("snapshot") == label))
              .withColumn("snapshot", F.lit(label)) for label in labels]
    if not counts:
        return rows
    (reduce(DataFrame.unionByName, counts)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot").parquet(f"{outdir.rstrip('/')}/ingest_counts"))
    return rows
