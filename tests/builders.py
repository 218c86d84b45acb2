"""Small stored-row tables built by tests.  All repositories, jobs and times here are made up."""

import re

from cimeter.schemas import snapshot_schema

OS_LABEL = re.compile(r"ubuntu|windows|macos|linux", re.IGNORECASE)


def stored_row(snapshot="2025-01-31", repo="acme/api", workflow_name="CI", workflow_file="ci.yml",
               run_id=1, run_number=1, event="push", branch="main", run_started_at="2025-01-10T00:00:00Z",
               job_id=1, job_name="lint", labels=("ubuntu-latest",), runner_group="Default",
               status="completed", conclusion="success", job_started_at="2025-01-10T00:01:00Z",
               job_completed_at="2025-01-10T00:02:00Z", duration_sec=60):
    labels = list(labels) if labels else []
    runner_label = ";".join(labels) if labels else None
    runner_os = next((lb for lb in labels if OS_LABEL.search(lb)), "unknown")
    return (snapshot, repo, workflow_name, workflow_file, run_id, run_number, event, branch, run_started_at,
            job_id, job_name, runner_label, runner_os, runner_group, status, conclusion, job_started_at,
            job_completed_at, duration_sec)


def stored_frame(spark, rows):
    return spark.createDataFrame(rows, snapshot_schema())


# (repo, workflow_name, workflow_file, job_name, labels, conclusion, run month, durations)
GOLDEN_GROUPS = [
    ("acme/api", "CI", "ci.yml", "lint", ("ubuntu-latest",), "success", "2025-01", [20, 30, 31, 61]),
    ("acme/api", "CI", "ci.yml", "lint", ("ubuntu-slim",), "success", "2025-02", [45, 46]),
    ("acme/api", "CI", "ci.yml", "test", ("ubuntu-latest",), "success", "2025-01", [59, 60, 61, 62]),
    ("acme/api", "CI", "ci.yml", "test", ("ubuntu-latest",), "failure", "2025-01", [5, 5, 5, 5, 5, 5]),
    ("acme/web", "Docs", "docs.yml", "spell", ("ubuntu-24.04",), "success", "2025-01", [0, 0, 1000]),
    ("acme/web", "Docs", "docs.yml", "spell", ("ubuntu-slim",), "success", "2025-02", [10]),
    ("acme/web", "CI", "ci.yml", "fmt", ("ubuntu-latest",), "success", "2025-01", [10, 12]),
    ("acme/web", "CI", "ci.yml", "build", ("windows-latest",), "success", "2025-02", [121]),
    ("acme/web", "CI", "ci.yml", "build", ("macos-14",), "cancelled", "2025-02", [600]),
    ("beta/ops", "Deploy", "deploy.yml", "ship", ("self-hosted", "gpu"), "success", "2025-02", [180]),
    ("beta/ops", "Deploy", "deploy.yml", "gate", (), "skipped", None, [-1]),
]


def golden_rows():
    rows, job_id = [], 0
    for repo, wf_name, wf_file, job, labels, conclusion, month, durations in GOLDEN_GROUPS:
        for d in durations:
            job_id += 1
            start = f"{month}-05T10:00:00Z" if month else None
            rows.append(stored_row(repo=repo, workflow_name=wf_name, workflow_file=wf_file, run_id=1000 + job_id,
                                   job_id=job_id, job_name=job, labels=labels, conclusion=conclusion,
                                   run_started_at=start, job_started_at=start, job_completed_at=start,
                                   duration_sec=d))
    return rows
