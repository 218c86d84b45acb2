"""Manifest lines, collection windows and landed API pages."""

import datetime as dt

import pytest

from cimeter.operators import ingest
from cimeter.schemas import JOB_PAGES_SCHEMA, RUN_PAGES_SCHEMA
from cimeter.sources.requests import collection_windows, manifest_repos


def test_manifest_lines(spark):
    lines = ["# note", "", "acme/api  # main", " acme / web ", "acme/api", "\tAcme/api\r", "# acme/old"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert sorted(r.repo for r in manifest_repos(df).collect()) == ["Acme/api", "acme/api", "acme/web"]


def test_collection_windows(spark):
    rows = [
        (1, "a/b", None, "2024-02-28", "2024-02-28", "completed"),
        (2, "a/b", None, "2024-12-01", "2024-12-31", "completed"),
        (3, "a/b", "2025-02-30", None, None, "completed"),
        (4, "a/b", "2025-1-6", None, None, "completed"),
        (5, "a/b", None, "2025-03-02", "2025-03-01", "completed"),
        (6, "a/b", None, "2025-03-02", None, "completed"),
        (7, "a/b", "2025-03-02", "2025-03-01", "2025-03-03", "completed"),
        (8, "a/b", None, None, None, "success"),
        (9, "a/b", "2024-02-29", None, None, "failure"),
    ]
    df = spark.createDataFrame(rows, "request_id long, repo string, date string, date_from string, "
                                     "date_to string, status string")
    got = {r.request_id: r for r in collection_windows(df, today=dt.date(2025, 7, 1)).collect()}
    assert (got[1].since, got[1].until, got[1].snapshot) == (dt.datetime(2024, 2, 28), dt.datetime(2024, 2, 29),
                                                             "2024-02-28")
    assert (got[2].since, got[2].until, got[2].snapshot) == (dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 1),
                                                             "2024-12-01_2024-12-31")
    assert [got[i].error for i in (3, 4, 5, 6, 7)] == ["bad_date", "bad_date", "reversed", "one_sided", "both_forms"]
    assert not any(got[i].valid for i in (3, 4, 5, 6, 7)) and got[3].since is None
    assert (got[8].snapshot, got[8].since) == ("2025-07-01", dt.datetime(2025, 7, 1))
    assert (got[9].valid, got[9].snapshot) == (True, "2024-02-29")


def test_empty_text_is_no_date(spark):
    rows = [(1, "r", "", "2025-01-01", "2025-01-02", "completed"), (2, "r", "", "", "", "completed"),
            (3, "r", "2025-01-01", "", None, "completed"), (4, "r", None, "2025-01-01", "", "completed")]
    df = spark.createDataFrame(rows, "request_id long, repo string, date string, date_from string, "
                                     "date_to string, status string")
    got = {r.request_id: (r.snapshot, r.error) for r in collection_windows(df, today=dt.date(2025, 7, 1)).collect()}
    assert got == {1: ("2025-01-01_2025-01-02", None), 2: ("2025-07-01", None), 3: ("2025-01-01", None), 4: (None, "one_sided")}


# Made-up pages of a fictitious repository.
RUN_PAGE = [
    {"id": 9000000001, "run_number": 7, "name": "CI", "path": ".github/workflows/ci.yml", "event": "push",
     "head_branch": "main", "run_started_at": "2025-01-31T23:59:00Z", "created_at": "2025-01-31T23:59:00Z",
     "status": "completed", "conclusion": "failure"},
    {"id": 9000000002, "run_number": 8, "name": "Nightly", "path": None, "event": "schedule",
     "head_branch": None, "run_started_at": None, "created_at": "2025-02-01T00:00:00Z",
     "status": "completed", "conclusion": "success"},
]
JOB_PAGE = [
    {"id": 1, "name": 'test (3.13, "fast")', "labels": ["ubuntu-latest"], "runner_group_name": "Default",
     "status": "completed", "conclusion": "success", "started_at": "2025-01-31T23:59:30Z",
     "completed_at": "2025-02-01T00:00:31Z"},
    {"id": 2, "name": "pack", "labels": ["self-hosted", "Linux", "X64"], "runner_group_name": None,
     "status": "completed", "conclusion": "failure", "started_at": "2025-02-01T00:01:00Z",
     "completed_at": "2025-02-01T00:01:10Z"},
    {"id": 3, "name": "gate", "labels": None, "runner_group_name": "", "status": "completed",
     "conclusion": "skipped", "started_at": "2025-02-01T00:02:00Z", "completed_at": None},
]


@pytest.fixture()
def pages(spark):
    fetched = dt.datetime(2025, 2, 2)
    runs = spark.createDataFrame([
        (1, "acme/api", "completed", "2025-01-31T00:00:00Z", "2025-02-01T00:00:00Z", 1, fetched, RUN_PAGE),
        (2, "acme/api", "completed", "2025-01-31T00:00:00Z", "2025-02-01T00:00:00Z", 1, fetched, RUN_PAGE),
        (3, "acme/empty", "completed", "2025-01-31T00:00:00Z", "2025-02-01T00:00:00Z", 1, fetched, []),
    ], RUN_PAGES_SCHEMA)
    jobs = spark.createDataFrame([
        (10, "acme/api", 9000000001, 1, fetched, JOB_PAGE),
        (11, "acme/api", 9000000002, 1, fetched, []),
        (12, "acme/api", 9000000001, 1, fetched + dt.timedelta(hours=1), JOB_PAGE[:1]),
    ], JOB_PAGES_SCHEMA)
    return runs, jobs


def test_flatten_pages(pages):
    runs, jobs = pages
    flat = ingest.flatten_runs(runs).orderBy("page_id", "position").collect()
    assert len(flat) == 4 and flat[0].workflow_file == "ci.yml" and flat[1].workflow_file is None
    got = {r.job_id: r for r in ingest.flatten_jobs(jobs).filter("page_id = 10").collect()}
    assert (got[1].runner_label, got[1].runner_os, got[1].runner_group, got[1].duration_sec) == (
        "ubuntu-latest", "ubuntu-latest", "Default", 61)
    assert (got[2].runner_label, got[2].runner_os, got[2].runner_group, got[2].duration_sec) == (
        "self-hosted;Linux;X64", "Linux", None, 10)
    assert (got[3].runner_label, got[3].runner_os, got[3].runner_group, got[3].duration_sec) == (
        None, "unknown", None, 0)


def test_window_filter_and_ingest(pages):
    runs, jobs = pages
    kept = ingest.run_filter(runs).collect()
    assert {r.run_id for r in kept} == {9000000001}
    rows = ingest.ingest_rows(runs, jobs).orderBy("job_id").collect()
    assert [r.job_id for r in rows] == [1, 2, 3]
    assert {r.snapshot for r in rows} == {"2025-01-31"} and rows[0].job_name == 'test (3.13, "fast")'
    assert ingest.distinct_runs(runs).count() == 2
    assert ingest.run_job_join(runs, jobs).count() == 3


def test_ingest_counts_flags_repositories_without_runs(spark, pages):
    runs, jobs = pages
    manifest = spark.createDataFrame([("acme/api",), ("acme/idle",)], "repo string")
    got = {r.repo: (r.runs, r.jobs, r.no_runs) for r in
           ingest.ingest_counts(manifest, runs, ingest.ingest_rows(runs, jobs)).collect()}
    assert got == {"acme/api": (1, 3, False), "acme/idle": (0, 0, True), "acme/empty": (0, 0, True),
                   None: (1, 3, None)}
