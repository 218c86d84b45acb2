"""The standard reports over 26 jobs placed on every threshold and rounding edge."""

from decimal import Decimal

import pytest

from cimeter.operators import reports
from cimeter.operators.jobs import jobs_from_rows, job_search
from tests.builders import golden_rows, stored_frame


@pytest.fixture(scope="module")
def jobs(spark):
    return jobs_from_rows(stored_frame(spark, golden_rows())).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_overview(jobs):
    assert rows(reports.overview(jobs)) == [(3, 3, 7, 26, 2437, 0.7, 58)]


def test_repo_summary(jobs):
    assert rows(reports.repo_summary(jobs)) == [
        ("acme/web", 2, 6, 0.3, 22, Decimal("0.13")),
        ("acme/api", 2, 16, 0.1, 19, Decimal("0.11")),
    ]


def test_runner_usage(jobs):
    assert rows(reports.runner_usage(jobs)) == [
        ("ubuntu-24.04", "Linux", False, 3, 19, 333.3, 0.0),
        ("ubuntu-latest", "Linux", False, 16, 19, 27.3, 16.0),
        ("macos-14", "macOS", False, 1, 10, 600.0, 600.0),
        ("self-hosted;gpu", "Other", False, 1, 3, 180.0, 180.0),
        ("ubuntu-slim", "Linux", True, 3, 3, 33.7, 45.0),
        ("windows-latest", "Windows", False, 1, 3, 121.0, 121.0),
        (None, "Other", False, 1, 1, -1.0, -1.0),
    ]


def test_slim_candidates_thresholds(jobs):
    assert rows(reports.slim_candidates(jobs)) == [
        ("acme/web", "docs.yml", "spell", "ubuntu-24.04", 3, 0, 1000, 19, Decimal("0.11"), Decimal("0.04")),
        ("acme/api", "ci.yml", "lint", "ubuntu-latest", 4, 30, 61, 5, Decimal("0.03"), Decimal("0.01")),
    ]


def test_slim_before_after(jobs):
    assert rows(reports.slim_before_after(jobs)) == [
        ("acme/api", "lint", 4, 35.5, 30, 2, 45.5, 46, 53.3, 0.0075, 0.002),
        ("acme/web", "spell", 3, 333.3, 0, 1, 10.0, 10, None, 0.038, 0.002),
    ]


def test_monthly_trend(jobs):
    assert rows(reports.monthly_trend(jobs)) == [
        ("2025-01", "Linux", False, 19, 38, Decimal("0.23")),
        ("2025-02", "Linux", True, 3, 3, Decimal("0.01")),
        ("2025-02", "Other", False, 1, 3, Decimal("0.02")),
        ("2025-02", "Windows", False, 1, 3, Decimal("0.03")),
        ("2025-02", "macOS", False, 1, 10, Decimal("0.62")),
    ]


def test_workflow_detail(jobs):
    assert rows(reports.workflow_detail(jobs, "ci.yml")) == [
        ("test", "ubuntu-latest", 10, 5.0),
        ("lint", "ubuntu-latest", 4, 30.5),
        ("fmt", "ubuntu-latest", 2, 11.0),
        ("lint", "ubuntu-slim", 2, 45.5),
        ("build", "macos-14", 1, 600.0),
        ("build", "windows-latest", 1, 121.0),
    ]


def test_failure_rates(jobs):
    assert rows(reports.failure_rates(jobs)) == [("test", 10, 6, 60.0)]


def test_job_search(jobs):
    assert job_search(jobs, "%lint%").count() == 6


def test_median_exactly_at_threshold_is_kept(spark):
    from tests.builders import stored_row
    data = [stored_row(job_id=i, run_id=i, duration_sec=d) for i, d in enumerate([59, 60, 61])]
    jobs = jobs_from_rows(stored_frame(spark, data))
    got = rows(reports.slim_candidates(jobs))
    assert len(got) == 1 and got[0][5] == 60
