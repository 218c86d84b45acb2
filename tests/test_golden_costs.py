"""Cost, duration and audit reports over jobs worked out by hand, with sums on rounding edges.  All jobs are made up."""

from decimal import Decimal

import pytest

from cimeter.operators import audit
from cimeter.operators.jobs import jobs_from_rows
from tests.builders import golden_rows, stored_frame, stored_row


@pytest.fixture(scope="module")
def jobs(spark):
    return jobs_from_rows(stored_frame(spark, golden_rows())).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def usd(text):
    return Decimal(text)


def test_snapshot_audits(spark):
    """Job 1 completes later, job 2 stays the same, job 3 is stored as running after it had completed."""
    running = {"status": "in_progress", "conclusion": None, "job_completed_at": None}
    stored = stored_frame(spark, [
        stored_row("a", job_id=1, **running), stored_row("b", job_id=1), stored_row("a", job_id=2), stored_row("b", job_id=2),
        stored_row("b", job_id=2), stored_row("a", job_id=3), stored_row("c", job_id=3, **running), stored_row("d", job_id=4)])
    assert sorted(rows(audit.snapshot_overlap(stored))) == [("a", "b", 2, 1, 0), ("a", "c", 1, 2, 0)]
    assert sorted(rows(audit.job_state_conflicts(stored))) == [
        (1, 2, 2, "a", "b", "completed", "success"), (3, 2, 2, "a", "c", "completed", "success")]
