"""Keep the deduplicated jobs table current as stored rows keep arriving.

Each micro-batch is merged into the stored job history with the same
block-partitioned merge as batch ingest: only the job-id blocks the batch
touches are read and rewritten.  The merge keeps, per job, the copy with the
latest parsed completion (NULL last), then the greatest label; that is a
maximum, so merging is idempotent and order-free, a late in-progress copy
never displaces a completed one, and a replayed batch changes nothing.  The
stored history itself is the state: the query keeps none of its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.plans.history import jobs_from_history, read_history, upsert_history
from cimeter.schemas import STORED_COLUMNS, snapshot_schema


def stream_stored_rows(spark: SparkSession, source: str, max_files_per_trigger: int = None) -> DataFrame:
    """Stored snapshot rows arriving as Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(snapshot_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _merge_into(table_path: str):
    def merge(batch: DataFrame, batch_id: int):
        rows = batch.filter(F.col("repo").isNotNull()).select(*STORED_COLUMNS)
        upsert_history(batch.sparkSession, table_path, rows)
    return merge


def start_jobs_dedup(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = True,
                     processing_time: str = None):
    """Start the query; each micro-batch is upserted into the history at ``table_path``."""
    writer = rows.writeStream.foreachBatch(_merge_into(table_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_jobs(spark: SparkSession, table_path: str) -> DataFrame:
    """The jobs table as of the last merged micro-batch."""
    return jobs_from_history(read_history(spark, table_path))
