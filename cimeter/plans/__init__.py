"""Composite jobs: building the jobs table, ingesting a window, merging history, reporting."""
