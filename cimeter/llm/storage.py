"""Keeping intermediate tables in the shared folder."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cimeter.session import work_path


def as_struct(documents: DataFrame) -> Column:
    """All columns of a table as one column ``document``, so that none clashes with columns added beside it."""
    return F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")


def from_struct(documents: DataFrame) -> list[Column]:
    """The columns of ``documents`` again, where ``as_struct`` put them."""
    return [F.col(f"document.`{c}`").alias(c) for c in documents.columns]


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs no more than the tasks it was running.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
