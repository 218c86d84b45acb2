"""Flatten landed API pages into snapshot job rows as pages arrive.

Run pages and job pages arrive as two file streams in any order.  They are
unioned into one stream (so one micro-batch sees both kinds consistently).
Each batch flattens its pages into run and job listings and lands them
partitioned by blocks of run ids; ingest rows are then recomputed only for
the runs the batch touched, reading only the blocks those runs fall in.  Job
pages that arrive before their run page wait in the landed listings until
the run page's batch picks them up.  Every output is keyed by batch id, so a
replayed batch overwrites its own output instead of adding to it.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cimeter.operators.ingest import ingest_listings, job_listings, run_listings
from cimeter.schemas import JOB_PAGES_SCHEMA, RUN_PAGES_SCHEMA, SNAPSHOT_COLUMNS, snapshot_schema
from cimeter.session import read_landed

RUN_BLOCK = 10_000_000


def page_stream(spark: SparkSession, run_source: str, job_source: str, max_files_per_trigger: int = None) -> DataFrame:
    """Both page kinds as one stream with a common layout."""
    def reader(schema):
        r = spark.readStream.schema(schema)
        return r.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else r

    runs = reader(RUN_PAGES_SCHEMA).parquet(run_source).select(
        F.lit("run").alias("kind"), "page_id", "repo", F.lit(None).cast("bigint").alias("run_id"),
        "request_status", "since", "until", "page", "fetched_at", "workflow_runs",
        F.lit(None).cast(JOB_PAGES_SCHEMA["jobs"].dataType).alias("jobs"))
    jobs = reader(JOB_PAGES_SCHEMA).parquet(job_source).select(
        F.lit("job").alias("kind"), "page_id", "repo", "run_id",
        F.lit(None).cast("string").alias("request_status"), F.lit(None).cast("string").alias("since"),
        F.lit(None).cast("string").alias("until"), "page", "fetched_at",
        F.lit(None).cast(RUN_PAGES_SCHEMA["workflow_runs"].dataType).alias("workflow_runs"), "jobs")
    return runs.unionByName(jobs)


def _block(run_block: int):
    return F.floor(F.col("run_id") / F.lit(run_block)).cast("long")


def _process(root: str, run_block: int):
    landed_runs, landed_jobs, out = f"{root}/run_listings", f"{root}/job_listings", f"{root}/rows"

    def land(df: DataFrame, path: str, batch_id: int):
        (df.withColumn("block", _block(run_block)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("block", "batch_id").parquet(path))

    def process(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        batch = batch.persist()
        runs = run_listings(batch.filter(F.col("kind") == "run").select(*RUN_PAGES_SCHEMA.fieldNames()))
        jobs = job_listings(batch.filter(F.col("kind") == "job").select(*JOB_PAGES_SCHEMA.fieldNames()))
        land(runs, landed_runs, batch_id)
        land(jobs, landed_jobs, batch_id)
        touched = runs.select("repo", "run_id").unionByName(jobs.select("repo", "run_id")).distinct().persist()
        blocks = [r.b for r in touched.select(_block(run_block).alias("b")).distinct().collect()]
        keep = F.col("block").isin([b for b in blocks if b is not None])
        if None in blocks:
            keep = keep | F.col("block").isNull()
        run_schema = runs.schema.add("block", "long").add("batch_id", "integer")
        job_schema = jobs.schema.add("block", "long").add("batch_id", "integer")
        all_runs = read_landed(spark, landed_runs, run_schema).filter(keep).drop("block", "batch_id")
        all_jobs = read_landed(spark, landed_jobs, job_schema).filter(keep).drop("block", "batch_id")
        rows = ingest_listings(all_runs.join(touched, ["repo", "run_id"], "left_semi"),
                               all_jobs.join(touched, ["repo", "run_id"], "left_semi"))
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
        # Record which runs this batch recomputed, including runs that now give no rows.
        (touched.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/touched"))
        touched.unpersist()
        batch.unpersist()
    return process


def start_page_ingest(pages: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = None, run_block: int = RUN_BLOCK):
    writer = pages.writeStream.foreachBatch(_process(root.rstrip("/"), run_block)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot job rows as of the last completed batch: each run's rows from its latest recomputation."""
    root = root.rstrip("/")
    touched = read_landed(spark, f"{root}/touched", "repo string, run_id bigint, batch_id int")
    latest = touched.groupBy("repo", "run_id").agg(F.max("batch_id").alias("batch_id"))
    rows = read_landed(spark, f"{root}/rows", snapshot_schema().add("batch_id", "integer"))
    kept = rows.join(latest, ["repo", "run_id", "batch_id"], "left_semi")
    one = Window.partitionBy("job_id").orderBy(F.col("batch_id").desc())
    return (kept.withColumn("_n", F.row_number().over(one)).filter("_n = 1")
            .select("snapshot", *SNAPSHOT_COLUMNS))
