"""Maintain monthly cost per runner class as job rows stream in.

Each job contributes to one (month, os_category, is_slim) cell through its
current best copy.  The stream keeps the job history (deduplicated, stored
in job-id blocks); a micro-batch merges only the blocks its jobs fall in, and
the difference between these blocks as merged and as they were gives signed
deltas per cell: a later copy replaces its job's contribution instead of adding
to it.  The monthly table is small and written as a new version per batch before
the merged blocks become current; a replayed batch finds its version complete and
only repeats the (idempotent) merge, so nothing is counted twice or lost.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.functions.billing import DEFAULT_RATES, Rates, billed_minutes, cost_per_minute, is_slim, os_category
from cimeter.functions.timestamps import parse_iso_utc
from cimeter.plans.history import ID_BLOCK, _switch, replaced_and_merged, write_merge
from cimeter.session import read_landed

CELL = ["month", "os_category", "is_slim"]
AMOUNTS = ["job_runs", "billed_min", "cost_micros"]


def cells(rows: DataFrame, sign: int, rates: Rates = DEFAULT_RATES) -> DataFrame:
    """The (month, class) cell and signed amounts each stored row contributes; no month, no cell."""
    run_ts = parse_iso_utc("run_started_at")
    billed = billed_minutes("duration_sec")
    cat, slim = os_category("runner_os"), is_slim("runner_label")
    micros = (billed.cast("decimal(20,0)") * cost_per_minute(cat, slim, rates) * F.lit(1000000)).cast("long")
    return (rows.filter(run_ts.isNotNull())
            .select(F.format_string("%04d-%02d", F.year(run_ts), F.month(run_ts)).alias("month"),
                    cat.alias("os_category"), slim.alias("is_slim"),
                    F.lit(sign).cast("long").alias("job_runs"), (billed.cast("long") * sign).alias("billed_min"),
                    (micros * sign).alias("cost_micros")))


def _committed(spark: SparkSession, table_path: str, batch_id: int):
    """(whether ``batch_id`` is committed, latest committed batch before it), from the commit markers."""
    b = F.col("batch_id")
    row = read_landed(spark, f"{table_path}/_commits", "committed_at timestamp, batch_id long").agg(
        F.max((b == batch_id).cast("int")).alias("done"), F.max(F.when(b < batch_id, b)).alias("prev")).first()
    return bool(row.done), row.prev


def _commit(spark: SparkSession, table_path: str, batch_id: int) -> None:
    (spark.createDataFrame([(batch_id,)], "batch_id long").withColumn("committed_at", F.current_timestamp())
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{table_path}/_commits"))


def _fold(root: str, rates: Rates, id_block: int):
    history, monthly = f"{root}/history", f"{root}/monthly"

    def fold(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        rows = batch.filter(F.col("repo").isNotNull())
        last, versions, version = write_merge(spark, history, rows, id_block=id_block)
        done, prev = _committed(spark, monthly, batch_id)
        if not done:
            previous, current = replaced_and_merged(spark, history, versions, version)
            delta = cells(current, 1, rates).unionByName(cells(previous, -1, rates))
            if prev is not None:
                delta = spark.read.parquet(f"{monthly}/v={prev}").unionByName(delta)
            (delta.groupBy(*CELL).agg(*[F.sum(c).alias(c) for c in AMOUNTS])
             .filter(F.col("job_runs") != 0).coalesce(1)
             .write.mode("overwrite").parquet(f"{monthly}/v={batch_id}"))
            _commit(spark, monthly, batch_id)
        _switch(spark, history, last + 1, versions, version)
    return fold


def start_monthly_cost(rows: DataFrame, root: str, checkpoint: str, rates: Rates = DEFAULT_RATES,
                       available_now: bool = True, processing_time: str = None, id_block: int = ID_BLOCK):
    """Start the query; it keeps ``<root>/history`` and versions ``<root>/monthly/v=<batch id>``."""
    writer = rows.writeStream.foreachBatch(_fold(root.rstrip("/"), rates, id_block)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_monthly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Monthly cost per runner class as of the last completed micro-batch."""
    monthly = f"{root.rstrip('/')}/monthly"
    _, latest = _committed(spark, monthly, 1 << 62)
    if latest is None:
        return spark.createDataFrame([], "month string, os_category string, is_slim boolean, job_runs bigint, "
                                         "billed_min bigint, est_cost_usd decimal(38,2)")
    table = spark.read.parquet(f"{monthly}/v={latest}")
    cost = (F.col("cost_micros").cast("decimal(38,0)") / F.lit(Decimal(1000000))).cast("decimal(38,6)")
    return (table.select(*CELL, F.col("job_runs").cast("bigint").alias("job_runs"),
                         F.col("billed_min").cast("bigint").alias("billed_min"),
                         F.round(cost, 2).cast("decimal(38,2)").alias("est_cost_usd"))
            .orderBy(*CELL))
