"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.session import shared_work_dir, shuffles_dropped


def identity(text: str = "text") -> Column:
    """What tells a document from others: its doc_id, which may be null or
    repeat, and a hash of its text. Sorts by doc_id, null first."""
    return F.struct("doc_id", F.xxhash64(F.col(text).cast("string")).alias("digest"))


def unused(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``df`` has such a column already."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later steps then read the files instead of repeating the work, and a lost
    executor costs no more than the tasks it was running. What was shuffled for the
    files is deleted at once, so disks hold the shuffles of one step, not of all.
    """
    path = shared_work_dir(df.sparkSession, purpose)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
