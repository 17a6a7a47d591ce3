"""Rankings over small aggregated tables: top groups by a metric or by count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` is already cut to n rows, so ranking it in one partition is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_by_metric(groups: DataFrame, key: str, metric: str, n: int = 5,
                  label: str | None = None) -> DataFrame:
    """The ``n`` groups with the highest ``metric`` (ties by ascending key,
    null keys and null metrics excluded), as (metric, rank, key, value)."""
    order = [F.col(metric).desc(), F.col(key).asc()]
    top = groups.where(F.col(key).isNotNull() & F.col(metric).isNotNull()) \
        .select(key, metric).orderBy(*order).limit(n)
    return _ranked(top, order).select(F.lit(label or metric).alias("metric"), "rank",
                                      key, F.col(metric).alias("value"))


def most_frequent(rows: DataFrame, key: str, n: int = 10,
                  count_name: str = "recipe_count") -> DataFrame:
    """The ``n`` most frequent non-null values of ``key``, ties by value."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name))
    order = [F.col(count_name).desc(), F.col(key).asc()]
    top = counts.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", key, count_name)
