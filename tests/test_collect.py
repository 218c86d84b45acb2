"""Collection against a made-up CI service, and replays of recorded replies against plain Python."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cimeter import entrypoints
from cimeter.operators.ingest import ingest_rows
from cimeter.plans import collection
from cimeter.schemas import SNAPSHOT_COLUMNS
from cimeter.sources import collect
from cimeter.sources.snapshot_files import parse_snapshot_files, read_snapshot_folder
from tests.builders import OS_LABEL

REQUEST = "request_id long, repo string, date string, date_from string, date_to string, status string, requested_at timestamp"


def fake_service(listing, page, attempt):
    """230 runs of 'acme/api', every first call failing; none of 'acme/idle'; no answer for 'acme/broken'."""
    if listing["repo"] == "acme/broken":
        return collect.Reply(None, None, None)
    if attempt == 0:
        return collect.Reply(502, None, "try again")
    if "run_id" in listing:
        found = [{"id": listing["run_id"] * 1000 + i, "name": f"job {i}", "labels": ["ubuntu-latest"],
                  "started_at": "2025-07-01T00:00:00Z", "completed_at": "2025-07-01T00:01:30Z"}
                 for i in range(3 if listing["run_id"] % 2 else 120)]
    else:
        found = [] if listing["repo"] == "acme/idle" else [
            {"id": i, "name": "CI", "created_at": "2025-07-01T00:00:00Z", "status": "completed"} for i in range(1, 231)]
    part = found[(page - 1) * 100:page * 100]
    name = "jobs" if "run_id" in listing else "workflow_runs"
    return collect.Reply(200, len(found) > page * 100, json.dumps({"total_count": len(found), name: part}))


@pytest.fixture()
def requests(spark):
    made = dt.datetime(2025, 7, 3)
    return spark.createDataFrame([(i, repo, "2025-07-01", None, None, "completed", made) for i, repo in
                                  enumerate(("acme/api", "acme/idle", "acme/broken"))]
                                 + [(9, "acme/api", "2025-02-30", None, None, "completed", made)], REQUEST)


def test_paging_retries_errors_and_ingest(spark, requests, scratch):
    runs = collect.land_run_pages(requests, f"{scratch}/runs", fake_service)
    got = sorted((r.repo, r.page, r.error) for r in runs.collect())
    assert got == [("acme/api", 1, None), ("acme/api", 2, None), ("acme/api", 3, None), ("acme/broken", 1, "no_answer"),
                   ("acme/idle", 1, None)]
    jobs = collect.land_job_pages(runs, f"{scratch}/jobs", fake_service)
    assert collect.failed_pages(runs, jobs).count() == 1
    rows = ingest_rows(collect.parse_run_pages(runs), collect.parse_job_pages(jobs))
    assert rows.count() == 115 * 3 + 115 * 120
    assert rows.filter("duration_sec != 90").count() == 0


def test_landed_listings_are_never_called_again(spark, requests, scratch, monkeypatch):
    """Calls are logged in a file; a collection that stopped after two of several rounds goes on with the others."""
    log = f"{scratch}/calls"

    def service(listing, page, attempt):
        with open(log, "a") as file:
            file.write(f"{listing['run_id']} {page}\n")
        return collect.Reply(200, page < 3, '{"jobs": []}')

    monkeypatch.setattr(collect, "LISTINGS_PER_ROUND", 5)
    listings = spark.createDataFrame([("acme/api", i) for i in range(30)], "repo string, run_id long")
    collect.land_pages(listings.filter("run_id < 12"), f"{scratch}/pages", service, collect.JOB_LISTING, "jobs")
    landed = collect.land_pages(listings, f"{scratch}/pages", service, collect.JOB_LISTING, "jobs")
    assert landed.count() == 90
    calls = open(log).read().splitlines()
    assert len(calls) == len(set(calls)) == 90


def test_budget_is_shared_by_all_tasks(spark, scratch):
    """3,600 calls an hour are one a second, whatever the number of tasks."""
    listings = spark.createDataFrame([("acme/api", i) for i in range(8)], "repo string, run_id long")
    start = dt.datetime.now()
    collect.fetch_pages(listings, lambda listing, page, attempt: collect.Reply(200, False, '{"jobs": []}'),
                        collect.JOB_LISTING, "jobs", tasks=2, calls_per_hour=3600 * 2).collect()
    assert (dt.datetime.now() - start).total_seconds() >= 3


def test_error_names():
    good = '{"jobs": []}'
    replies = [(200, good), (200, good[:7]), (200, '{"jobs": 1}'), (200, "[]"), (200, None), (403, good), (None, None)]
    assert [collect.reply_error(collect.Reply(status, None, body), "jobs") for status, body in replies] == [
        None, "bad_body", "bad_body", "bad_body", "bad_body", "http_403", "no_answer"]


def test_live_addresses():
    service = collect.HttpService("https://ci.example/api/", "made-up")
    window = {"repo": "a/b", "status": "success", "since": "2025-07-01T00:00:00Z", "until": "2025-07-02T00:00:00Z"}
    assert service.url(window, 2) == ("https://ci.example/api/repos/a/b/actions/runs?per_page=100&page=2&status=success"
                                      "&created=2025-07-01T00%3A00%3A00Z..2025-07-02T00%3A00%3A00Z")
    assert service.url({"repo": "a/b", "run_id": 5}, 1) == "https://ci.example/api/repos/a/b/actions/runs/5/jobs?per_page=100&page=1"


# --- plain Python over the recorded replies ---------------------------------------------

def plain_listing(replies, name):
    """Parsed pages and the error of a listing from its replies, page after page."""
    pages, page = [], 1
    while True:
        error, good = "no_reply", None
        for r in sorted((r for r in replies if r["page"] == page), key=lambda r: r["reply_id"]):
            if r["http_status"] != 200:
                error = "no_answer" if r["http_status"] is None else f"http_{r['http_status']}"
                continue
            try:
                good = json.loads(r["body"])
            except (ValueError, TypeError):
                error = "bad_body"
                continue
            break
        if good is None:
            return pages, error
        pages.append(good)
        if not r["more"]:
            return pages, None
        page += 1


def plain_window(request):
    def day(text):
        try:
            return dt.date.fromisoformat(text) if text and len(text) == 10 else None
        except ValueError:
            return None

    one, first, last = (request[c] or None for c in ("date", "date_from", "date_to"))
    if (one and (first or last)) or (first is None) != (last is None):
        return None
    if not (one or first):
        one = request["requested_at"].date().isoformat()
    first, last = day(one or first), day(one or last)
    return (first, last) if first and last and first <= last else None


def seconds(start, end):
    try:
        return int((dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)).total_seconds())
    except (TypeError, ValueError):
        return 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replay(request, data_root):
    folder = os.path.join(data_root, request.param)
    requests, runs, jobs = (pq.read_table(f"{folder}/{t}.parquet").to_pylist() for t in ("fetch_requests", "run_replies", "job_replies"))
    of_request, of_run = defaultdict(list), defaultdict(list)
    for r in runs:
        of_request[r["request_id"]].append(r)
    for r in jobs:
        of_run[r["repo"], r["run_id"]].append(r)
    sent = [(r, plain_window(r), *plain_listing(of_request[r["request_id"]], "workflow_runs")) for r in requests if plain_window(r)]
    return folder, sorted(sent, key=lambda s: s[0]["request_id"]), of_run


def test_snapshots_match_plain_python(spark, replay, scratch):
    folder, sent, of_run = replay
    expected = {}
    for request, (first, last), pages, _ in sent:
        label = str(first) if first == last else f"{first}_{last}"
        for run in (run for page in pages for run in page["workflow_runs"]):
            for job in (job for page in plain_listing(of_run[request["repo"], run["id"]], "jobs")[0] for job in page["jobs"]):
                labels = job.get("labels") or []
                path = run.get("path")
                expected.setdefault((label, request["repo"], run["id"], job["id"]), (
                    label, request["repo"], run.get("name"), path and path.split("/")[-1], run["id"], run.get("run_number"),
                    run.get("event"), run.get("head_branch"), run.get("run_started_at"), job["id"], job.get("name"),
                    ";".join(labels) if labels else None, next((x for x in labels if OS_LABEL.search(x)), "unknown"),
                    job.get("runner_group_name") or None, job.get("status"), job.get("conclusion"), job.get("started_at"),
                    job.get("completed_at"), seconds(job.get("started_at"), job.get("completed_at"))))
    expected = {key: row for key, row in expected.items() if key[2] is not None and key[3] is not None}
    rows = entrypoints.collect_snapshots(spark, folder, scratch)
    assert rows.columns == ["snapshot", *SNAPSHOT_COLUMNS]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected.values(), key=str)
    files = read_snapshot_folder(spark, scratch)
    stored = parse_snapshot_files(files)
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(expected.values(), key=str)
    labels = {str(a) if a == b else f"{a}_{b}" for _, (a, b), _, _ in sent}
    assert {r.snapshot for r in files.filter("path LIKE '%all_repos%'").select("snapshot").distinct().collect()} == labels
    again = entrypoints.collect_snapshots(spark, folder, scratch)
    assert again.exceptAll(rows).count() == 0
    assert parse_snapshot_files(read_snapshot_folder(spark, scratch)).count() == len(expected)


def test_gaps_match_plain_python(spark, replay):
    folder, sent, of_run = replay
    expected = []
    for request, (first, last), pages, error in sent:
        runs = {run["id"] for page in pages for run in page["workflow_runs"]} - {None}
        found = [plain_listing(of_run[request["repo"], run], "jobs") for run in runs]
        failed = sum(e is not None for _, e in found)
        jobs = {job["id"] for listing, _ in found for page in listing for job in page["jobs"]} - {None}
        announced = pages[0].get("total_count") if pages else None
        expected.append((request["request_id"], request["repo"], str(first) if first == last else f"{first}_{last}", announced,
                         len(runs), error, failed, len(jobs), error is None and not failed and (announced or 0) <= len(runs)))
    assert sorted(map(tuple, entrypoints.collection_gaps(spark, folder).collect()), key=str) == sorted(expected, key=str)


def test_days_to_recollect_match_plain_python(spark, replay):
    folder, sent, _ = replay
    asked, covered = defaultdict(int), set()
    for request, (first, last), pages, error in sent:
        runs = [run for page in pages for run in page["workflow_runs"]]
        days = [dt.date.fromisoformat(run["created_at"][:10]) for run in runs]
        whole = error is None and (pages[0].get("total_count") or 0) <= len({run["id"] for run in runs})
        for i in range((last - first).days + 1):
            day = first + dt.timedelta(i)
            key = request["repo"], request["status"], str(day)
            asked[key] += 1
            ended = request["requested_at"] >= dt.datetime.combine(day + dt.timedelta(1), dt.time())
            if ended and (whole or days and day > min(days)):
                covered.add(key)
    expected = [(*key, n) for key, n in asked.items() if key not in covered]
    got = entrypoints.days_to_recollect(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_another_requests_failed_listing_does_not_matter(spark):
    """Two made-up requests list the same run; only the first one's listing breaks."""
    requests = spark.createDataFrame([(i, "acme/api", "2025-07-01", None, None, "completed", dt.datetime(2025, 7, 3)) for i in (1, 2)], REQUEST)
    body = '{"total_count": 1, "workflow_runs": [{"id": 7, "created_at": "2025-07-01T05:00:00Z"}]}'
    names = "request_id long, repo string, status string, since string, until string, page int, body string, error string"
    window = ("acme/api", "completed", "2025-07-01T00:00:00Z", "2025-07-02T00:00:00Z")
    runs = spark.createDataFrame([(1, *window, 1, body, None), (1, *window, 2, None, "http_502"), (2, *window, 1, body, None)], names)
    jobs = spark.createDataFrame([("acme/api", 7, 1, '{"jobs": [{"id": 70}]}', None)], "repo string, run_id long, page int, body string, error string")
    got = {r.request_id: (r.run_error, r.jobs, r.complete) for r in collection.collection_gaps(requests, runs, jobs).collect()}
    assert got == {1: ("http_502", 1, False), 2: (None, 1, True)}
    assert collection.days_to_recollect(requests, runs).count() == 0
