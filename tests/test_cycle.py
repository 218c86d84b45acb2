"""The full cycle (ingest a window, report over all snapshots) and the command-line runner."""

import os
from decimal import Decimal

from cimeter import entrypoints
from cimeter.__main__ import main
from cimeter.functions.billing import Rates
from cimeter.operators.ingest import ingest_rows
from cimeter.operators.jobs import jobs_from_rows
from cimeter.plans.cost_report import REPORT_KEYS, cost_report, report_cells, standard_reports
from cimeter.sources.snapshot_files import parse_snapshot_files
from cimeter.sources.tables import job_pages, run_pages, snapshot_files, snapshot_rows


def _cells(df):
    return sorted(map(str, df.collect()))


def test_cycle_stores_and_returns_each_report_as_it_is_alone(spark, sf0001, scratch):
    spark.range(1).createOrReplaceTempView("jobs")
    runs, jobs = run_pages(spark, sf0001), job_pages(spark, sf0001)
    stored = snapshot_rows(spark, sf0001)
    cells = cost_report(spark, runs, jobs, f"{scratch}/snapshots", f"{scratch}/reports", stored_rows=stored)
    alone = standard_reports(jobs_from_rows(stored.unionByName(ingest_rows(runs, jobs))))
    assert _cells(cells) == sorted(c for name, report in alone.items() for c in _cells(report_cells(name, report)))
    assert set(os.listdir(f"{scratch}/reports")) == set(REPORT_KEYS)
    assert spark.table("jobs").columns == ["id"]


def test_folder_report_takes_scope_and_prices(spark, sf0001):
    got = entrypoints.snapshot_folder_report(spark, sf0001, glob="2025-0*", repo_pattern="%/%", linux_standard="0.5")
    rows = parse_snapshot_files(snapshot_files(spark, sf0001), "2025-0*")
    alone = standard_reports(jobs_from_rows(rows, "%/%"), Rates(linux_standard=Decimal("0.5")))
    assert _cells(got) == sorted(c for name, report in alone.items() for c in _cells(report_cells(name, report)))


def test_command_line_prints_a_report(sf0001, capsys):
    main(["overview", sf0001, "--show", "1"])
    assert "total_billed_min" in capsys.readouterr().out
