"""Raw snapshot CSV files: parsing, column alignment, tolerant reads and folder scans.

A snapshot file is CSV with a header; values may be quoted, with doubled
quotes and line breaks inside quotes, and files differ in column order or
miss columns.  Each file is one row (its whole text), so files spread over
tasks; inside a task the records of a file are split by Python's C-coded
``csv`` module on Arrow batches (``mapInPandas``), because no built-in
expression splits quoted multi-line records out of a text value.  Column
alignment, typing, filtering and unions are ordinary DataFrame operations.
"""

import csv
import re
import sys
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.functions.patterns import glob_match
from cimeter.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_TYPES
from cimeter.session import work_path

RECORD_SCHEMA = ("file_id bigint, snapshot string, path string, record_no int, fields int, "
                 "header_fields int, " + ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS) + ", raw array<string>")

_OUT_COLUMNS = ["file_id", "snapshot", "path", "record_no", "fields", "header_fields"] + SNAPSHOT_COLUMNS + ["raw"]
_CHUNK = 20000
# A line with its end, which may be \n, \r or \r\n.
_LINE = re.compile(r"[^\r\n]*(?:\r\n?|\n)|[^\r\n]+")


def _split_records(batches):
    """Arrow batches of files -> one row per data record, values aligned by header name.

    Lines are cut from a file's text as they are needed, so no second copy of it is held.
    """
    csv.field_size_limit(sys.maxsize)
    buf = {c: [] for c in _OUT_COLUMNS}

    def flush():
        frame = pd.DataFrame(buf, columns=_OUT_COLUMNS)
        for c in ("record_no", "fields", "header_fields"):
            frame[c] = frame[c].astype("int32")
        frame["file_id"] = frame["file_id"].astype("int64")
        for c in buf:
            buf[c] = []
        return frame

    for files in batches:
        for file_id, snapshot, path, content in zip(files["file_id"], files["snapshot"],
                                                     files["path"], files["content"]):
            if content is None:
                continue
            reader = csv.reader(line.group() for line in _LINE.finditer(content))
            header = None
            record_no = 0
            for rec in reader:
                if not rec:
                    continue
                if header is None:
                    header = [h.lstrip("﻿") for h in rec]
                    index = {name: i for i, name in enumerate(header)}
                    where = [index.get(c) for c in SNAPSHOT_COLUMNS]
                    continue
                record_no += 1
                ok = len(rec) == len(header)
                buf["file_id"].append(int(file_id))
                buf["snapshot"].append(snapshot)
                buf["path"].append(path)
                buf["record_no"].append(record_no)
                buf["fields"].append(len(rec))
                buf["header_fields"].append(len(header))
                for c, i in zip(SNAPSHOT_COLUMNS, where):
                    v = rec[i] if (ok and i is not None) else ""
                    buf[c].append(v if v != "" else None)
                buf["raw"].append(None if ok else rec)
                if len(buf["file_id"]) >= _CHUNK:
                    yield flush()
    if buf["file_id"]:
        yield flush()


def file_kind(path="path"):
    """'all' for an all-repository snapshot file, 'repo' for a per-repository one, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.when(p.rlike(r"(^|/)jobs_all\.csv(/.+)?$") | p.rlike(r"/all_repos/snapshot=[^/]+/[^/]+$"), F.lit("all"))
            .when(p.rlike(r"(^|/)jobs_[^/]*\.csv$") | p.rlike(r"/repo=[^/]+/[^/]+$"), F.lit("repo")))


def csv_records(files: DataFrame) -> DataFrame:
    """Every data record of every file: its number, field counts and the 18 columns as text.

    ``raw`` holds the fields of a record whose count differs from the header's.
    """
    return files.select("file_id", "snapshot", "path", "content").mapInPandas(_split_records, RECORD_SCHEMA)


def well_formed():
    """Whether a record has as many fields as its header and numbers where numbers belong."""
    numbers = [F.col(c).isNull() | F.col(c).try_cast(kind).isNotNull() for c, kind in SNAPSHOT_TYPES.items()]
    return reduce(lambda a, b: a & b, numbers, F.col("fields") == F.col("header_fields"))


def typed_records(records: DataFrame) -> DataFrame:
    """Well-formed records with the numeric snapshot columns typed; the others dropped."""
    return records.filter(well_formed()).select(
        "file_id", "snapshot", "path",
        *[F.col(c).try_cast(SNAPSHOT_TYPES[c]).alias(c) if c in SNAPSHOT_TYPES else F.col(c) for c in SNAPSHOT_COLUMNS])


def usable_records(files: DataFrame, records_path: str = None, review_path: str = None) -> DataFrame:
    """``typed_records`` of files; the records it drops are written, with their file and fields, to ``review_path``.

    Every file is parsed once, into ``records_path``.  Both are new folders
    under the session's shared folder if not given.
    """
    spark, parsed = files.sparkSession, csv_records(files)
    records_path = records_path or work_path(spark, "snapshot-records")
    parsed.write.parquet(records_path)
    records = spark.read.schema(parsed.schema).parquet(records_path)
    records.filter(~well_formed()).write.parquet(review_path or work_path(spark, "malformed-records"))
    return typed_records(records)


def parse_and_set_aside(files: DataFrame, glob: str, records_path: str, review_path: str) -> DataFrame:
    """``parse_snapshot_files`` that also writes the records it drops to ``review_path``."""
    return usable_records(all_repo_files(files, glob), records_path, review_path).select("snapshot", *SNAPSHOT_COLUMNS)


def malformed_records(files: DataFrame) -> DataFrame:
    """Records whose field count differs from their file's header."""
    return (csv_records(files).filter(F.col("fields") != F.col("header_fields"))
            .select("file_id", "record_no", "fields", "header_fields")
            .orderBy("file_id", "record_no"))


def select_labels(files: DataFrame, glob: str = "*") -> DataFrame:
    """Files of the snapshot labels matching a glob; a glob matching no label is an error."""
    chosen = files if glob == "*" else files.filter(glob_match("snapshot", glob))
    if chosen.select("snapshot").limit(1).count() == 0:
        raise ValueError(f"no snapshot label matches {glob!r}")
    return chosen


def all_repo_files(files: DataFrame, glob: str = "*") -> DataFrame:
    """The all-repository snapshot files of the labels matching a glob."""
    return select_labels(files.filter(F.col("path").endswith("/jobs_all.csv") | (file_kind("path") == "all")), glob)


def parse_snapshot_files(files: DataFrame, glob: str = "*") -> DataFrame:
    """Rows of the all-repository snapshot files of the matching labels, aligned by header name."""
    return typed_records(csv_records(all_repo_files(files, glob))).select("snapshot", *SNAPSHOT_COLUMNS)


def union_snapshots(files: DataFrame, review_path: str = None) -> DataFrame:
    """Every record of every snapshot file, all-repository and per-repository, with its file.

    Records that can't be used are written aside, as in ``usable_records``.
    """
    return usable_records(files, review_path=review_path).select("file_id", "snapshot", *SNAPSHOT_COLUMNS)


def merge_repo_snapshots(files: DataFrame, review_path: str = None) -> DataFrame:
    """Per snapshot label, the union (repeats kept) of its per-repository files.

    Records that can't be used are written aside, as in ``usable_records``.
    """
    repo_files = files.filter(file_kind("path") == "repo")
    return usable_records(repo_files, review_path=review_path).select("snapshot", *SNAPSHOT_COLUMNS)


def incomplete_snapshot_files(files: DataFrame) -> DataFrame:
    """Per-repository files of labels that have no all-repository file."""
    kinds = files.withColumn("_kind", file_kind("path"))
    complete = kinds.filter(F.col("_kind") == "all").select("snapshot").distinct()
    return (kinds.filter(F.col("_kind") == "repo").join(complete, "snapshot", "left_anti")
            .drop("_kind"))


def read_snapshot_folder(spark: SparkSession, outdir: str) -> DataFrame:
    """Snapshot files under an output folder, one row per file, in the landed-files layout.

    Recognises ``<label>/jobs_all.csv`` and ``<label>/jobs_<owner>_<name>.csv``
    files, ``<label>/jobs_all.csv/`` folders of part files (also nested one
    level), part files under ``all_repos/snapshot=<label>/``, and per-repository
    part files under ``snapshot=<label>/repo=<repo>/``.
    """
    raw = (spark.read.text(outdir, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.{csv,txt}")
           .select(F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
                   F.col("value").alias("content")))
    label = F.coalesce(
        F.nullif(F.regexp_extract("path", r"snapshot=([^/]+)/", 1), F.lit("")),
        F.nullif(F.regexp_extract("path", r"/([^/]+)/jobs_[^/]*\.csv(/.+)?$", 1), F.lit("")))
    return (raw.filter(file_kind("path").isNotNull())
            .select(F.xxhash64("path").alias("file_id"), label.alias("snapshot"), "path", "written_at", "content"))
