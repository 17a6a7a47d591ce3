"""How the dashboard's figures developed as snapshots landed.

The diet collection changes with every snapshot, and the store keeps only its
latest state. Here each document is valid from the day it was written to the next
day on which a snapshot replaces it. So every day knows the collection with which
it begins, and its snapshots can be swept in order, day by day in parallel,
without a copy of the collection for each snapshot.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrospark.operators.documents import diet_documents
from macrospark.plans.snapshots import valid_records
from macrospark.session import shared_work_dir
from macrospark.sources.uploads import parse_uploads

FIGURES = ["diet_type", "avg_protein_g", "avg_carbs_g", "recipe_count"]
STATES = ("upload_id long, landed long, total_recipes long, highest_protein_diet string, "
          "lowest_carbs_diet string, diet_count long")


def _sweep(day: pd.DataFrame) -> pd.DataFrame:
    """The figures after each upload of a day. Rows that no upload of the day wrote
    are the collection with which it begins."""
    def best(figure: str, sign: int) -> str | None:
        known = [(sign * row[figure], diet) for diet, row in current.items() if not math.isnan(row[figure])]
        return min(known)[1] if known else None

    current, out = {}, []
    for (written, landed, upload), docs in day.groupby(["written", "landed", "upload_id"]):
        current |= {row["diet_type"]: row for row in docs[FIGURES].to_dict("records")}
        if written:
            total = sum(row["recipe_count"] for row in current.values())
            out.append((upload, landed, total, best("avg_protein_g", -1), best("avg_carbs_g", 1), len(current)))
    return pd.DataFrame(out, columns=[f.split()[0] for f in STATES.split(", ")])


def dashboard_states(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """One row for each upload that has diet documents: the headline figures over
    the whole diet collection right after it, which starts as ``stored``.

    Uploads count in the order of landed_at, then upload_id, however they are
    stored; a repeated upload_id counts once. ``overview_kpis`` defines the figures.
    """
    scope = ("upload_id", "landed_at")
    docs = diet_documents(valid_records(parse_uploads(uploads)), "", "", scope=scope)
    docs = docs.select("upload_id", F.unix_micros("landed_at").alias("landed"), *FIGURES)
    docs = docs.withColumn("date", F.floor(F.col("landed") / 86_400_000_000))
    # The uploads are parsed once, for the few documents that they make.
    path = shared_work_dir(uploads.sparkSession, "history")
    docs.write.parquet(path)
    docs = uploads.sparkSession.read.schema(docs.schema).parquet(path)
    # Days with uploads are numbered; there are no more of them than in a calendar.
    days = docs.select("date").distinct().withColumn("day", F.row_number().over(Window.orderBy("date")))
    docs = docs.join(F.broadcast(days), "date").drop("date")
    last = docs.groupBy("diet_type", "day").agg(
        F.max_by(F.struct(*FIGURES[1:]), F.struct("landed", "upload_id")).alias("doc"))
    begin = stored.select("diet_type", F.lit(0).alias("day"), F.struct(*FIGURES[1:]).alias("doc"))
    following = F.lead("day", 1).over(Window.partitionBy("diet_type").orderBy("day"))
    valid = last.union(begin).withColumn("until", F.coalesce(following, F.lit(days.count())))
    opening = valid.where("until > day").select(
        F.explode(F.sequence(F.col("day") + 1, "until")).alias("day"), F.lit(False).alias("written"),
        F.lit(0).cast("long").alias("upload_id"), F.lit(0).cast("long").alias("landed"), "diet_type", "doc.*")
    rows = docs.withColumn("written", F.lit(True)).unionByName(opening)
    states = rows.groupBy("day").applyInPandas(_sweep, STATES)
    return states.select("upload_id", F.timestamp_micros("landed").alias("landed_at"), "total_recipes",
                         "highest_protein_diet", "lowest_carbs_diet", "diet_count")
