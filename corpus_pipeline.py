"""From raw documents to a training mix, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables, and returns a DataFrame. ``run`` writes every stage's
result as Parquet to the cluster's shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macrospark.llm import decontaminate, lines, mixing, quality, simhash
from macrospark.llm.shared import written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.keep_good(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that earlier documents or lines hold already."""
    return lines.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: the texts that each output shard takes, in the order of
    place and start, and the document each comes from."""
    return mixing.mix_sources(docs).pieces


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), "stage")
    return docs
