"""Writers of snapshot CSV files.

Lines are formatted with column expressions so the output is exact: an
unquoted header, every non-NULL value double-quoted with inner quotes
doubled, NULL as an empty field.  (The built-in CSV writer quotes NULLs and
headers when asked to quote all values.)  The text writer then lays out one
file per partition value; all of it runs in the JVM.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cimeter.schemas import SNAPSHOT_COLUMNS

HEADER = ",".join(SNAPSHOT_COLUMNS)
# About 50 MB of text: a file is parsed as a whole, by one task.
RECORDS_PER_FILE = 200_000


def csv_line(columns=SNAPSHOT_COLUMNS):
    """One CSV record: quoted non-NULL values, doubled inner quotes, empty field for NULL."""
    def field(c):
        text = F.col(c).cast("string")
        return F.when(text.isNull(), F.lit("")).otherwise(
            F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.concat_ws(",", *[field(c) for c in columns])


def _with_headers(rows: DataFrame, keys) -> DataFrame:
    """Formatted lines plus one header line per distinct key, the header sorting first (_k = 0)."""
    lines = rows.select(*keys, F.lit(1).alias("_k"), csv_line().alias("value"))
    heads = rows.select(*keys).distinct().select(*keys, F.lit(0).alias("_k"), F.lit(HEADER).alias("value"))
    return heads.unionByName(lines)


def write_repo_snapshots(rows: DataFrame, outdir: str) -> DataFrame:
    """One CSV file per (snapshot, repo) with rows under ``<outdir>/by_repo``.

    Rows are hash-partitioned by (snapshot, repo) and sorted so each file
    starts with its header; dynamic partition overwrite replaces only the
    repositories being written and leaves other repositories' files alone.
    Returns one row per written file with its record count.
    """
    keyed = _with_headers(rows, ["snapshot", "repo"])
    (keyed.repartition("snapshot", "repo").sortWithinPartitions("snapshot", "repo", "_k")
     .drop("_k").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot", "repo").text(f"{outdir.rstrip('/')}/by_repo"))
    return rows.groupBy("snapshot", "repo").agg(F.count(F.lit(1)).alias("records"))


def write_snapshots(rows: DataFrame, outdir: str, labels: DataFrame, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Replace the all-repository snapshots of any number of labels in one write.

    Each label (``labels`` has a column snapshot) gets the folder
    ``<outdir>/all_repos/snapshot=<label>`` with a complete CSV file, header
    included, per ``records_per_file`` records; without rows that is the header
    alone.  Other labels' folders stay.
    """
    sizes = labels.join(rows.groupBy("snapshot").count(), "snapshot", "left").orderBy("snapshot").collect()
    files = [(r["snapshot"], max(1, -(-(r["count"] or 0) // records_per_file))) for r in sizes]
    if not files:
        return
    first = [0, *accumulate(n for _, n in files)]
    places = rows.sparkSession.createDataFrame([(label, n, at) for (label, n), at in zip(files, first)],
                                               "snapshot string, files int, first int")
    heads = places.select("snapshot", F.explode(F.sequence("first", F.col("first") + F.col("files") - 1)).alias("file"),
                          F.lit(0).alias("_k"), F.lit(HEADER).alias("value"))
    lines = rows.join(F.broadcast(places), "snapshot").select(
        "snapshot", (F.col("first") + F.pmod(F.xxhash64(*SNAPSHOT_COLUMNS), F.col("files"))).cast("int").alias("file"),
        F.lit(1).alias("_k"), csv_line().alias("value"))
    (heads.unionByName(lines).repartitionById(first[-1], "file").sortWithinPartitions("file", "_k").drop("file", "_k")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot")
     .text(f"{outdir.rstrip('/')}/all_repos"))


def write_snapshot(rows: DataFrame, outdir: str, labels, files: int = None,
                   records_per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Replace each window's all-repository snapshot folder ``<outdir>/<label>/jobs_all.csv``.

    The snapshot is written in parallel as ``files`` part files (default: one
    per ``records_per_file`` records of the window), each a complete CSV file: rows are
    spread over parts by a hash of the record, every part gets one header
    row that sorts first, and each part lands in its own ``part=<n>`` folder.
    A window without rows therefore still reads back as an empty snapshot.
    Overwrite replaces whatever the label held.  ``labels`` are the windows
    being written (a handful per ingest).  Returns one row per label with the
    number of records written.
    """
    spark = rows.sparkSession
    for label in labels:
        window = rows.filter(F.col("snapshot") == F.lit(label))
        n = files or max(1, -(-window.count() // records_per_file))
        heads = spark.range(n).select(F.col("id").alias("part"), F.lit(0).alias("_k"), F.lit(HEADER).alias("value"))
        lines = window.select(
            F.pmod(F.xxhash64(*SNAPSHOT_COLUMNS), F.lit(n)).alias("part"), F.lit(1).alias("_k"),
            csv_line().alias("value"))
        (heads.unionByName(lines).repartition(n, "part").sortWithinPartitions("part", "_k").drop("_k")
         .write.mode("overwrite").partitionBy("part").text(f"{outdir.rstrip('/')}/{label}/jobs_all.csv"))
    label_df = spark.createDataFrame([(lb,) for lb in labels], "snapshot string")
    counts = rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("records"))
    return (label_df.join(counts, "snapshot", "left")
            .select("snapshot", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))
