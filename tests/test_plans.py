"""Physical-plan properties the design relies on at scale."""

import re

from cimeter import session
from cimeter.operators import jobs as jobs_ops
from cimeter.operators import runners
from cimeter.sources.tables import snapshot_rows


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_job_before_the_shuffle(spark, sf0001):
    """The group without a job id, of any size, is cut to a row per task; others aren't, as that takes a sort of all rows."""
    plan = plan_text(jobs_ops.dedup_jobs(snapshot_rows(spark, sf0001)))
    lines = [line.strip() for line in plan.split("\n")]
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(_near" in line)
    assert any("TakeOrderedAndProject(limit=1," in line for line in lines[exchange + 1:])
    assert not any("Sort [" in line for line in lines[exchange + 1:])


def test_larger_inputs_are_sorted_by_more_tasks(spark, sf0001, monkeypatch):
    """A task's share stays the same, whatever number of shuffle partitions the session has."""
    def tasks():
        return int(re.search(r"hashpartitioning\(_near#\w+, (\d+)\)", plan_text(jobs_ops.dedup_jobs(rows)))[1])

    rows = snapshot_rows(spark, sf0001)
    assert tasks() == 8
    monkeypatch.setattr(session, "BYTES_PER_TASK", 2000)
    once = tasks()
    assert once > 8
    rows = rows.unionByName(rows)
    assert 2 * once <= tasks() <= 2 * once + 1


def test_prefix_patterns_reach_the_parquet_scan(spark, sf0001):
    rows = snapshot_rows(spark, sf0001)
    assert "StringStartsWith(repo,quillmark/)" in plan_text(jobs_ops.repo_filter(rows, "quillmark/%"))
    assert "StringStartsWith(snapshot,2025-01)" in plan_text(jobs_ops.snapshot_scan(rows, "2025-01*"))


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(runners.runner_classes(snapshot_rows(spark, sf0001)))
    assert "ReadSchema: struct<runner_label:string,runner_os:string>" in plan
