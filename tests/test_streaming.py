"""Streaming queries reach the batch result whatever the arrival order, batching or restarts."""

import os

from pyspark.sql import functions as F

from cimeter.operators import jobs as jobs_ops
from cimeter.operators import reports
from cimeter.operators.ingest import ingest_rows
from cimeter.operators.jobs import jobs_from_rows
from cimeter.sources.tables import snapshot_rows
from cimeter.streaming import jobs_dedup, monthly_cost, page_ingest


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land_in_pieces(df, folder, pieces, order_col):
    """Write ``df`` as several Parquet files, latest snapshots first, so late copies arrive last."""
    ranked = df.withColumn("_piece", F.pmod(F.xxhash64(order_col), F.lit(pieces)))
    for i in range(pieces):
        ranked.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{folder}/piece-{i:02d}")


def test_jobs_dedup_stream_with_restart(spark, sf0001, scratch):
    rows = snapshot_rows(spark, sf0001)
    src = f"{scratch}/src"
    land_in_pieces(rows, src, 4, "snapshot")
    stream = jobs_dedup.stream_stored_rows(spark, f"{src}/piece-0[01]")
    jobs_dedup.start_jobs_dedup(stream, f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    stream = jobs_dedup.stream_stored_rows(spark, f"{src}/piece-*", max_files_per_trigger=1)
    jobs_dedup.start_jobs_dedup(stream, f"{scratch}/table", f"{scratch}/ckpt2").awaitTermination()
    got = jobs_dedup.current_jobs(spark, f"{scratch}/table")
    keyed = F.col("job_id").isNotNull()
    assert same(got.filter(keyed), jobs_from_rows(rows).filter(keyed))


def test_monthly_cost_stream_replaces_late_copies(spark, sf0001, scratch):
    rows = snapshot_rows(spark, sf0001).filter(F.col("job_id").isNotNull())
    src = f"{scratch}/src"
    land_in_pieces(rows, src, 3, "snapshot")
    stream = jobs_dedup.stream_stored_rows(spark, f"{src}/piece-*", max_files_per_trigger=1)
    monthly_cost.start_monthly_cost(stream, f"{scratch}/state", f"{scratch}/ckpt").awaitTermination()
    got = monthly_cost.current_monthly_cost(spark, f"{scratch}/state")
    assert same(got, reports.monthly_trend(jobs_from_rows(rows)))


def test_monthly_cost_replayed_batch_counts_once(spark, sf0001, scratch):
    rows = snapshot_rows(spark, sf0001).filter(F.col("job_id").isNotNull())
    fold = monthly_cost._fold(f"{scratch}/state", monthly_cost.DEFAULT_RATES, monthly_cost.ID_BLOCK)
    first, second = rows.filter(F.col("snapshot") < "2025-04"), rows.filter(F.col("snapshot") >= "2025-04")
    fold(first, 0)
    fold(second, 1)
    fold(second, 1)
    got = monthly_cost.current_monthly_cost(spark, f"{scratch}/state")
    assert same(got, reports.monthly_trend(jobs_from_rows(rows)))


def test_monthly_cost_deduplicates_a_batch_once(spark, sf0001, scratch, monkeypatch):
    rows = snapshot_rows(spark, sf0001)
    moves, winner = [], jobs_ops._winner
    monkeypatch.setattr(jobs_ops, "_winner", lambda *args: moves.append(1) or winner(*args))
    fold = monthly_cost._fold(f"{scratch}/state", monthly_cost.DEFAULT_RATES, monthly_cost.ID_BLOCK)
    fold(rows.filter("snapshot < '2025-04'"), 0)
    fold(rows.filter("snapshot >= '2025-04'"), 1)
    assert len(moves) == 2


def test_page_ingest_stream_with_jobs_before_runs(spark, sf0001, scratch):
    runs = spark.read.parquet(f"{sf0001}/run_pages.parquet")
    jobs = spark.read.parquet(f"{sf0001}/job_pages.parquet")
    os.makedirs(f"{scratch}/runs")
    jobs.coalesce(1).write.parquet(f"{scratch}/jobs/a")
    pages = page_ingest.page_stream(spark, f"{scratch}/runs/*", f"{scratch}/jobs/*")
    page_ingest.start_page_ingest(pages, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert page_ingest.current_rows(spark, f"{scratch}/out").count() == 0
    runs.coalesce(1).write.parquet(f"{scratch}/runs/a")
    pages = page_ingest.page_stream(spark, f"{scratch}/runs/*", f"{scratch}/jobs/*")
    page_ingest.start_page_ingest(pages, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert same(page_ingest.current_rows(spark, f"{scratch}/out"), ingest_rows(runs, jobs))
