"""Session helpers: the shared work folder and a broadcast-size guard."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a statistics table may have to be broadcast.
MAX_BROADCAST_ROWS = 200_000


@cache
def local_scratch() -> str:
    """A scratch folder for sessions that run in this one process."""
    return tempfile.mkdtemp(prefix="run-")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which all executors share.

    Only a local session, whose one process sees every folder, may leave it
    unset; on a cluster a machine-local folder would lose data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if re.match(r"local(\[|$)", spark.sparkContext.master):
        return local_scratch()
    raise ValueError("spark.checkpoint.dir is not set; configure a folder that all executors share")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_small(big: DataFrame, small: DataFrame, on, how: str = "left",
               max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a statistics table to a large one, broadcasting it only when its
    measured row count is within ``max_rows``.

    At most ``max_rows + 1`` rows of the small side are fetched; within the
    bound they are broadcast as a local table (so the statistics are computed
    once and nothing stays cached). Beyond it the join is left to a shuffle,
    where adaptive execution splits skewed keys.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        local = big.sparkSession.createDataFrame(rows, small.schema)
        return big.join(F.broadcast(local), on=on, how=how)
    return big.join(small, on=on, how=how)


class CacheScope:
    """Caches DataFrames for the length of one job and releases them after."""

    def __init__(self) -> None:
        self.frames: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist()
        self.frames.append(df)
        return df

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames.clear()


@contextmanager
def tasks_by_cores(spark: SparkSession) -> Iterator[None]:
    """Meanwhile folders are listed, and data is shuffled, by no more tasks than there are cores.

    By default each folder has a task of its own, whose report to the driver is many
    times longer than the names of a few files. A stream started meanwhile keeps the
    number of shuffle partitions: each of them writes files of state and output in every
    micro-batch, which for small batches takes far longer than the work itself.
    """
    cores = spark.sparkContext.defaultParallelism
    shuffle = "spark.sql.shuffle.partitions"
    held = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
            shuffle: min(cores, int(spark.conf.get(shuffle)))}
    before = {name: spark.conf.get(name) for name in held}
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Meanwhile the shuffle files of every finished job are deleted. By default they
    stay until the driver happens to collect its garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, True)
        yield
    finally:
        spark.conf.set(name, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point the SparkContext's checkpoint folder at the shared one and return it."""
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than there are cores.

    A small file (or one with few row groups) scans as a handful of tasks,
    leaving the CPU-heavy text cleaning on a few cores. Large inputs already
    have many partitions and pass through unchanged, with no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
