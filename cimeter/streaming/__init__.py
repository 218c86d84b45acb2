"""Structured Streaming versions of the jobs table, the monthly cost and page ingest.

Each query keeps its progress in a checkpoint folder, so a restart resumes
where it stopped.  A replayed micro-batch is harmless: the history merge is
idempotent (it keeps a maximum per job), and every other output is written
to a location named by its batch id, which a replay overwrites instead of
adding to.  No watermark is used: copies of a job may arrive at any time,
and months are never closed against late rows.
"""
