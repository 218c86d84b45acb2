"""Complete snapshots left without an all-repository file by a stopped collection."""

from pyspark.sql import DataFrame

from cimeter.schemas import SNAPSHOT_COLUMNS
from cimeter.sources.sinks import write_snapshot
from cimeter.sources.snapshot_files import incomplete_snapshot_files, usable_records


def recover_snapshots(files: DataFrame, outdir: str = None, review_path: str = None) -> DataFrame:
    """Rows of the per-repository files of incomplete snapshots; with ``outdir``, write their merges.

    A label is incomplete when it has per-repository files but no
    all-repository file.  Writing creates exactly those missing snapshots and
    touches no complete one, so a second run finds nothing to do.  Records that
    can't be used are written aside first, as in ``usable_records``.
    """
    rows = usable_records(incomplete_snapshot_files(files), review_path=review_path).select("snapshot", *SNAPSHOT_COLUMNS)
    if outdir is None:
        return rows
    labels = sorted(r.snapshot for r in incomplete_snapshot_files(files).select("snapshot").distinct().collect())
    if labels:
        rows = rows.checkpoint(eager=True)
        write_snapshot(rows, outdir, labels)
    return rows
