"""The six standard cost reports, stored as tables and returned cell by cell."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cimeter.functions.billing import DEFAULT_RATES, Rates
from cimeter.operators import reports
from cimeter.operators.jobs import jobs_from_rows
from cimeter.plans.ingest_window import ingest_window
from cimeter.schemas import STORED_COLUMNS
from cimeter.session import work_path
from cimeter.sources.snapshot_files import parse_snapshot_files, read_snapshot_folder

# The columns that name a row of each report; the others are its measures.
REPORT_KEYS = {
    "overview": [],
    "repo_summary": ["repo"],
    "runner_usage": ["runner_label", "os_category", "is_slim"],
    "slim_candidates": ["repo", "workflow_file", "job_name", "runner_label"],
    "slim_before_after": ["repo", "job_name"],
    "monthly_trend": ["month", "os_category", "is_slim"],
}
KEY_TYPES = {"repo": "string", "workflow_file": "string", "job_name": "string", "runner_label": "string",
             "month": "string", "os_category": "string", "is_slim": "boolean"}


def standard_reports(jobs: DataFrame, rates: Rates = DEFAULT_RATES) -> dict[str, DataFrame]:
    return {
        "overview": reports.overview(jobs),
        "repo_summary": reports.repo_summary(jobs, rates),
        "runner_usage": reports.runner_usage(jobs),
        "slim_candidates": reports.slim_candidates(jobs, rates=rates),
        "slim_before_after": reports.slim_before_after(jobs, rates),
        "monthly_trend": reports.monthly_trend(jobs, rates),
    }


def report_cells(name: str, report: DataFrame) -> DataFrame:
    """One row per cell of a report outside its key: the key values, the measure's name and its value."""
    keys = REPORT_KEYS[name]
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                         for c in report.columns if c not in keys])
    named = [F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in KEY_TYPES.items()]
    return report.select(F.lit(name).alias("report"), *named, F.explode(measures).alias("m")).select(
        "report", *KEY_TYPES, "m.measure", "m.value")


def stored_reports(rows: DataFrame, report_dir: str, repo_pattern: str = "%", rates: Rates = DEFAULT_RATES) -> DataFrame:
    """Write each report over stored snapshot rows to ``<report_dir>/<name>`` and return all their cells."""
    spark, jobs_path = rows.sparkSession, work_path(rows.sparkSession, "report-jobs")
    jobs = jobs_from_rows(rows.select(*STORED_COLUMNS), repo_pattern)
    jobs.write.parquet(jobs_path)
    cells = None
    for name, report in standard_reports(spark.read.schema(jobs.schema).parquet(jobs_path), rates).items():
        report.write.parquet(f"{report_dir}/{name}")
        stored = report_cells(name, spark.read.schema(report.schema).parquet(f"{report_dir}/{name}"))
        cells = stored if cells is None else cells.unionByName(stored)
    return cells


def cost_report(spark: SparkSession, run_pages: DataFrame, job_pages: DataFrame, outdir: str, report_dir: str,
                stored_rows: DataFrame = None, repo_pattern: str = "%") -> DataFrame:
    """Store the window's snapshot under ``outdir``, then the six reports under ``report_dir``.

    The reports read every all-repository snapshot under ``outdir`` (plus
    ``stored_rows``, history kept elsewhere as Parquet).
    """
    ingest_window(run_pages, job_pages, outdir)
    rows = parse_snapshot_files(read_snapshot_folder(spark, outdir)).select(*STORED_COLUMNS)
    if stored_rows is not None:
        rows = stored_rows.select(*STORED_COLUMNS).unionByName(rows)
    return stored_reports(rows, report_dir, repo_pattern)
