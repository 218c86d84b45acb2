"""Snapshot CSV files: parsing, alignment by header, tolerant reads, writing and recovery."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from cimeter.operators import ingest
from cimeter.plans.recovery import recover_snapshots
from cimeter.schemas import SNAPSHOT_COLUMNS
from cimeter.sources import sinks, snapshot_files
from cimeter.sources.tables import snapshot_files as read_files

HEADER = ",".join(SNAPSHOT_COLUMNS)


def record(job_id, job_name="lint", group="Default", run_start="2025-01-31T23:59:00Z"):
    """One quoted snapshot record of a made-up repository and job."""
    values = ["acme/api", "CI", "ci.yml", "9000000001", "7", "push", "main", run_start, str(job_id), job_name,
              "ubuntu-latest", "ubuntu-latest", group, "completed", "success", "2025-01-31T23:59:30Z",
              "2025-02-01T00:00:31Z", "61"]
    return ",".join("" if v is None else '"' + v.replace('"', '""') + '"' for v in values)


def files_frame(spark, files):
    rows = [(i + 1, label, path, dt.datetime(2025, 2, 1), content) for i, (label, path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, snapshot string, path string, written_at timestamp_ntz, "
                                       "content string")


def test_quotes_commas_newlines_and_crlf(spark):
    content = HEADER + "\r\n" + record(1, 'test (3.13, "fast")') + "\r\n" + record(4, "two\nlines") + "\r\n"
    df = files_frame(spark, [("2025-01-31", "output/2025-01-31/jobs_all.csv", content)])
    got = {r.job_id: r.job_name for r in snapshot_files.parse_snapshot_files(df).collect()}
    assert got == {1: 'test (3.13, "fast")', 4: "two\nlines"}


def test_reversed_columns_missing_group_and_malformed(spark):
    cols = [c for c in reversed(SNAPSHOT_COLUMNS) if c != "runner_group"]
    values = {"repo": "acme/web", "job_id": "6", "run_id": "5", "run_number": "1", "duration_sec": "3",
              "job_name": "x", "status": "completed"}
    line = ",".join('"' + values[c] + '"' if c in values else "" for c in cols)
    reversed_file = ",".join(cols) + "\n" + line + "\n"
    bad = HEADER + "\n" + record(5) + "\n" + record(7)[: record(7).rindex(",")] + "\n" + record(8) + ',"x"\n'
    header_only = HEADER + "\n"
    df = files_frame(spark, [("2025-02-02", "output/2025-02-02/jobs_all.csv", reversed_file),
                             ("2025-02-01", "output/2025-02-01/jobs_all.csv", bad),
                             ("2025-02-03", "output/2025-02-03/jobs_all.csv", header_only)])
    rows = {r.job_id: r for r in snapshot_files.parse_snapshot_files(df).collect()}
    assert sorted(rows) == [5, 6]
    assert rows[6].repo == "acme/web" and rows[6].runner_group is None and rows[6].workflow_name is None
    bad_records = [tuple(r) for r in snapshot_files.malformed_records(df).collect()]
    assert bad_records == [(2, 2, 17, 18), (2, 3, 19, 18)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_csv_on_landed_files(spark, data_root, folder):
    files = read_files(spark, os.path.join(data_root, folder))
    got = snapshot_files.union_snapshots(files).select("file_id", "job_id", "job_name", "runner_group").collect()
    expected, bad = [], 0
    for row in files.select("file_id", "content").toLocalIterator():
        recs = [r for r in csv.reader(io.StringIO(row.content, newline="")) if r]
        index = {name: i for i, name in enumerate(recs[0])}
        for r in recs[1:]:
            if len(r) != len(recs[0]):
                bad += 1
                continue
            pick = [r[index[c]] if c in index else "" for c in ("job_id", "job_name", "runner_group")]
            expected.append((row.file_id, int(pick[0]) if pick[0] else None, pick[1] or None, pick[2] or None))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert snapshot_files.malformed_records(files).count() == bad


def test_glob_must_match_a_label(spark):
    df = files_frame(spark, [("2025-01-31", "output/2025-01-31/jobs_all.csv", HEADER + "\n" + record(1))])
    assert snapshot_files.parse_snapshot_files(df, "2025-01*").count() == 1
    try:
        snapshot_files.parse_snapshot_files(df, "2030*")
    except ValueError:
        pass
    else:
        raise AssertionError("a glob matching nothing must fail")


def test_write_and_read_back(spark, sf001, scratch):
    runs, jobs = spark.read.parquet(f"{sf001}/run_pages.parquet"), spark.read.parquet(f"{sf001}/job_pages.parquet")
    rows = ingest.ingest_rows(runs, jobs).cache()
    written = sinks.write_repo_snapshots(rows, scratch)
    assert written.agg(F.sum("records")).first()[0] == rows.count()
    labels = sorted(r.snapshot for r in rows.select("snapshot").distinct().collect())
    sinks.write_snapshot(rows, scratch, labels)
    on_disk = snapshot_files.read_snapshot_folder(spark, scratch)
    back_all = snapshot_files.parse_snapshot_files(on_disk)
    back_repo = snapshot_files.merge_repo_snapshots(on_disk)
    for back in (back_all, back_repo):
        assert back.select(rows.columns).exceptAll(rows).count() == 0
        assert rows.exceptAll(back.select(rows.columns)).count() == 0
    for root, _, names in os.walk(os.path.join(scratch, labels[0], "jobs_all.csv")):
        for name in names:
            if name.startswith("part-"):
                with open(os.path.join(root, name)) as fh:
                    text = fh.read()
                assert text.startswith(HEADER + "\n") and text.count(HEADER) == 1


def test_rewriting_one_repository_keeps_the_others(spark, sf001, scratch):
    runs, jobs = spark.read.parquet(f"{sf001}/run_pages.parquet"), spark.read.parquet(f"{sf001}/job_pages.parquet")
    rows = ingest.ingest_rows(runs, jobs).cache()
    sinks.write_repo_snapshots(rows, scratch)
    one = rows.filter(F.col("repo") == "quillmark/platform").limit(3)
    sinks.write_repo_snapshots(one, scratch)
    back = snapshot_files.merge_repo_snapshots(snapshot_files.read_snapshot_folder(spark, scratch))
    counts = {r.repo: r["count"] for r in back.groupBy("repo").count().collect()}
    expected = {r.repo: r["count"] for r in rows.groupBy("repo").count().collect()}
    expected["quillmark/platform"] = 3
    assert counts == expected


def test_empty_window_writes_header_only(spark, scratch):
    empty = spark.createDataFrame([], "snapshot string, " + ", ".join(f"{c} string" for c in SNAPSHOT_COLUMNS))
    got = sinks.write_snapshot(empty, scratch, ["2025-07-01"]).collect()
    assert [tuple(r) for r in got] == [("2025-07-01", 0)]
    back = snapshot_files.parse_snapshot_files(snapshot_files.read_snapshot_folder(spark, scratch))
    assert back.count() == 0


def test_recovery_completes_snapshots_once(spark, scratch):
    label = "2025-03-01"
    folder = os.path.join(scratch, label)
    os.makedirs(folder)
    with open(os.path.join(folder, "jobs_acme_api.csv"), "w") as fh:
        fh.write(HEADER + "\n" + record(1) + "\n" + record(2) + "\n")
    with open(os.path.join(folder, "jobs_acme_web.csv"), "w") as fh:
        fh.write(HEADER + "\n" + record(3) + "\n")
    done = os.path.join(scratch, "2025-03-02")
    os.makedirs(done)
    for name in ("jobs_all.csv", "jobs_acme_api.csv"):
        with open(os.path.join(done, name), "w") as fh:
            fh.write(HEADER + "\n" + record(9) + "\n")
    files = snapshot_files.read_snapshot_folder(spark, scratch)
    assert recover_snapshots(files, scratch).count() == 3
    assert os.path.isdir(os.path.join(folder, "jobs_all.csv"))
    assert not os.path.isdir(os.path.join(done, "jobs_all.csv"))
    again = recover_snapshots(snapshot_files.read_snapshot_folder(spark, scratch), scratch)
    assert again.count() == 0


def test_long_fields_bad_numbers_and_review_rows(spark, scratch):
    """Made-up records: a job name of 200,000 characters, an id that is no number, one field too many."""
    content = 'run_id,job_id,job_name\n1,2,"' + "x" * 200_000 + '"\n1,abc,bad id\n1,2,3,4\n'
    files = spark.createDataFrame([(1, "2025-01-01", "out/2025-01-01/jobs_all.csv", content)],
                                  "file_id long, snapshot string, path string, content string")
    rows = snapshot_files.parse_and_set_aside(files, "*", f"{scratch}/records", f"{scratch}/review")
    assert [(r.job_id, len(r.job_name)) for r in rows.collect()] == [(2, 200_000)]
    review = spark.read.parquet(f"{scratch}/review").orderBy("record_no").collect()
    assert [(r.path, r.job_id, r.raw) for r in review] == [
        ("out/2025-01-01/jobs_all.csv", "abc", None), ("out/2025-01-01/jobs_all.csv", None, ["1", "2", "3", "4"])]


def test_unions_and_recovery_set_unusable_records_aside(spark, scratch):
    """Made-up records: one good, one with an id that is no number."""
    files = spark.createDataFrame([(1, "2025-01-01", "out/2025-01-01/jobs_acme_api.csv", "run_id,job_id\n1,2\n1,abc\n")],
                                  "file_id long, snapshot string, path string, content string")
    for k, rows in enumerate([snapshot_files.union_snapshots(files, f"{scratch}/review-0"),
                              snapshot_files.merge_repo_snapshots(files, f"{scratch}/review-1"),
                              recover_snapshots(files, f"{scratch}/out", f"{scratch}/review-2")]):
        assert [r.job_id for r in rows.collect()] == [2]
        assert [r.job_id for r in spark.read.parquet(f"{scratch}/review-{k}").collect()] == ["abc"]
