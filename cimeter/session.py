"""Session settings and the shared working folder for intermediate tables."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every session of this library wants: UTC wall clocks, adaptive
# execution (runtime coalescing, skew splitting, broadcast by measured size).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions of about 256 MB after adaptive coalescing.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Bound Arrow batches handed to Python (whole CSV files travel in them).
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Stored bytes whose rows one task sorts; in memory they take about 15 times as much.
BYTES_PER_TASK = 12 * 1024 * 1024
# Spark's statistics give sizes from here on where they know none.
UNKNOWN_SIZE = 1 << 60


def build_session(master: str = None, app_name: str = "cimeter", **conf) -> SparkSession:
    """A session with the recommended settings; extra settings override them.

    Without ``master`` the cluster's configured master is used (``local[*]``
    when none is configured).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def input_bytes(rows: DataFrame) -> int:
    """Size of the files that ``rows`` come from, as Spark's statistics give it."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())]
    return sum(size for size in sizes if size < UNKNOWN_SIZE)


def move_partitions(rows: DataFrame) -> list[int]:
    """Number of partitions to move ``rows`` to, as first argument of ``repartition``; empty where the session's will do.

    Tasks that sort what they receive need memory for their share.  So its size is
    bounded by the size of the files that the rows come from, while the session's
    number of shuffle partitions stays the same for any input.
    """
    needed = input_bytes(rows) // BYTES_PER_TASK
    return [needed] if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go here so that they survive the loss
    of an executor; a machine-local folder would not.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for intermediate tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/cimeter/{name}-{uuid.uuid4().hex[:12]}"


def read_landed(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
