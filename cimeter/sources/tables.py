"""Readers of the landed Parquet tables.

Each table is read with an explicit column list so the Parquet scan prunes
what a query does not need, and filters on the result push down to the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from cimeter.schemas import STORED_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_glob(data_dir: str, name: str) -> str:
    """Files of a table as a stream source sees them: ``<name>*.parquet`` landing in the folder."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored job snapshot rows: the label and the 18 record columns, text timestamps."""
    return read_table(spark, data_dir, "snapshot_jobs", STORED_COLUMNS)


def run_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_pages")


def job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_pages")


def snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def repo_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "repo_manifest")


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests")


def run_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_replies")


def job_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_replies")
