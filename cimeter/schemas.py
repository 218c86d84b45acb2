"""Column layouts shared by sources, operators and sinks."""

from pyspark.sql import types as T

# The 18 columns of a stored snapshot record, in file order.
SNAPSHOT_COLUMNS = [
    "repo", "workflow_name", "workflow_file", "run_id", "run_number", "event",
    "branch", "run_started_at", "job_id", "job_name", "runner_label", "runner_os",
    "runner_group", "status", "conclusion", "job_started_at", "job_completed_at",
    "duration_sec",
]

# Columns of a snapshot record that are not text.
SNAPSHOT_TYPES = {
    "run_id": "bigint",
    "run_number": "int",
    "job_id": "bigint",
    "duration_sec": "int",
}

TIMESTAMP_COLUMNS = ["run_started_at", "job_started_at", "job_completed_at"]

# The stored-row layout: the snapshot label, then the 18 record columns.
STORED_COLUMNS = ["snapshot"] + SNAPSHOT_COLUMNS

# Columns the jobs table adds to the typed record.
DERIVED_COLUMNS = ["billed_min", "os_category", "is_slim"]
JOBS_COLUMNS = SNAPSHOT_COLUMNS + DERIVED_COLUMNS


def snapshot_schema(with_label: bool = True) -> T.StructType:
    """Schema of stored rows with text timestamps (optionally with the label)."""
    fields = [T.StructField("snapshot", T.StringType())] if with_label else []
    for name in SNAPSHOT_COLUMNS:
        kind = SNAPSHOT_TYPES.get(name)
        dtype = {"bigint": T.LongType(), "int": T.IntegerType()}.get(kind, T.StringType())
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


RUN_STRUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("run_number", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("head_branch", T.StringType()),
    T.StructField("run_started_at", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("conclusion", T.StringType()),
])

JOB_STRUCT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("runner_group_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("conclusion", T.StringType()),
    T.StructField("started_at", T.StringType()),
    T.StructField("completed_at", T.StringType()),
])

RUN_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("request_status", T.StringType()),
    T.StructField("since", T.StringType()),
    T.StructField("until", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("workflow_runs", T.ArrayType(RUN_STRUCT)),
])

JOB_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("repo", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("jobs", T.ArrayType(JOB_STRUCT)),
])
