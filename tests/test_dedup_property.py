"""Property: deduplication keeps, per job id, the copy a plain-Python rule picks."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cimeter.operators.jobs import dedup_jobs
from tests.builders import stored_frame, stored_row

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$")

# Made-up completion texts: valid instants, an in-progress copy (NULL) and broken text.
COMPLETIONS = st.sampled_from([None, "2025-01-02T03:04:05Z", "2025-01-02T03:04:06Z", "2025-01-02T03:04:05.5Z",
                               "not-a-time", "2025-13-01T00:00:00Z", "2025-01-03T00:00:00"])
LABELS = st.sampled_from(["2025-01-02", "2025-01-01_2025-01-31", "2025-01-03", "2025-01-02_2025-01-08"])
COPY = st.tuples(st.sampled_from([1, 2, 3, None]), COMPLETIONS, LABELS, st.sampled_from(["in_progress", "completed"]))


def parsed(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.rstrip("Z"))
    except ValueError:
        return None


def expected_winner(copies):
    def key(c):
        ts = parsed(c[1])
        return (ts is not None, ts or dt.datetime.min, c[2])
    return max(copies, key=key)


@settings(max_examples=8, deadline=None)
@given(st.lists(COPY, min_size=1, max_size=25))
def test_winner_matches_rule(spark, copies):
    rows = [stored_row(job_id=jid, job_completed_at=done, snapshot=label, status=status)
            for jid, done, label, status in copies]
    got = {r.job_id: r for r in dedup_jobs(stored_frame(spark, rows)).collect()}
    groups = {}
    for c in copies:
        groups.setdefault(c[0], []).append(c)
    assert set(got) == set(groups)
    for jid, members in groups.items():
        want = expected_winner(members)
        winner = got[jid]
        assert parsed(winner.job_completed_at) == parsed(want[1])
        assert winner.snapshot == want[2]


def test_rows_are_sorted_only_after_they_moved(spark):
    """A sort before the move would hold all rows that a task reads, several times what they take on disk."""
    jobs = dedup_jobs(stored_frame(spark, [stored_row(job_id=jid) for jid in (1, 1, 2, None, None)]))
    plan = jobs._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Sort [" not in plan[plan.index("Exchange hashpartitioning"):]
