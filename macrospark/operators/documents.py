"""Stored documents: one per diet (aggregates) and one per recipe (rows), and
the summary a refresh reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrospark.functions import round_half_even, unicode_lower
from macrospark.operators.aggregates import impute_group_averages
from macrospark.schema import MACROS, RECIPE_DOC_COLUMNS

MISSING_TEXT = "nan"


def diet_documents(cleaned: DataFrame, generated_at: str, source: str,
                   scope=(), decimals: int = 2) -> DataFrame:
    """Per diet: rounded averages, line count, the highest-protein flag and
    provenance, under the impute policy.

    Exactly one diet per ``scope`` (the whole input by default) is flagged: the
    highest rounded mean protein, ties to the alphabetically first label.
    ``generated_at`` and ``source`` may be strings or columns.
    """
    g = impute_group_averages(cleaned, scope=scope)
    g = g.select(*scope, "diet_type", "recipe_count",
                 *[round_half_even(f"mean_{c}", decimals).alias(f"avg_{c}") for c in MACROS])
    v = F.col("avg_protein_g")
    usable = v.isNotNull() & ~F.isnan(v)
    pick = F.min(F.when(usable, F.struct((-v).alias("v"), F.col("diet_type").alias("k"))))
    # The winner is a window over the aggregated diets (one row per diet,
    # partitioned by scope), so the statistics are computed once.
    w = Window.partitionBy(*scope) if scope else Window.partitionBy()
    g = g.withColumn("_w", pick.over(w))
    flag = F.coalesce(F.col("diet_type") == F.col("_w.k"), F.lit(False))
    gen = generated_at if not isinstance(generated_at, str) else F.lit(generated_at)
    src = source if not isinstance(source, str) else F.lit(source)
    return g.select(*scope, F.col("diet_type").alias("id"), "diet_type",
                    *[f"avg_{c}" for c in MACROS],
                    F.col("recipe_count").cast("long").alias("recipe_count"),
                    flag.alias("is_highest_protein"),
                    gen.alias("generated_at"), src.alias("source"))


def recipe_documents(imputed: DataFrame, generated_at, source,
                     has_name: bool = True, has_cuisine: bool = True,
                     scope=()) -> DataFrame:
    """One searchable document per row, with id ``<diet>-<row_idx>``.

    Expects imputed rows carrying ``row_idx``, a filled diet label, the raw
    recipe name (null when missing) and the cleaned cuisine. A missing name
    cell becomes ``nan``; a file without a name column gives ``recipe-<row_idx>``;
    a missing cuisine cell is ``nan`` and a file without the column gives ''.
    ``has_name`` / ``has_cuisine`` may be booleans or boolean columns.
    """
    idx = F.col("row_idx").cast("string")
    name_present = F.lit(has_name) if isinstance(has_name, bool) else has_name
    cuisine_present = F.lit(has_cuisine) if isinstance(has_cuisine, bool) else has_cuisine
    name = F.when(name_present, F.coalesce(F.col("recipe_name"), F.lit(MISSING_TEXT))) \
        .otherwise(F.concat(F.lit("recipe-"), idx))
    cuisine = F.when(cuisine_present, F.coalesce(F.col("cuisine_type"), F.lit(MISSING_TEXT))) \
        .otherwise(F.lit(""))
    gen = F.lit(generated_at) if isinstance(generated_at, str) else generated_at
    src = F.lit(source) if isinstance(source, str) else source
    docs = imputed.select(
        *scope,
        F.concat(F.col("diet_type"), F.lit("-"), idx).alias("id"),
        "diet_type",
        name.alias("recipe_name"),
        cuisine.alias("cuisine_type"),
        *MACROS,
        gen.alias("generated_at"), src.alias("source"),
    ).withColumn("recipe_name_lower", unicode_lower("recipe_name"))
    return docs.select(*scope, *RECIPE_DOC_COLUMNS)


def run_summary(diet_docs: DataFrame, generated_at: str, source: str,
                recipe_documents_written=None) -> DataFrame:
    """Total recipes, the flagged diet, provenance and documents written.

    ``recipe_documents_written`` defaults to the total (one document per row).
    """
    s = diet_docs.agg(
        F.coalesce(F.sum("recipe_count"), F.lit(0)).cast("long").alias("total_recipes"),
        F.min(F.when(F.col("is_highest_protein"), F.col("diet_type"))).alias("highest_protein_diet"),
        F.count(F.lit(1)).alias("documents_written"),
    )
    written = F.col("total_recipes") if recipe_documents_written is None \
        else F.lit(recipe_documents_written).cast("long")
    return s.select(F.lit(generated_at).alias("generated_at"), F.lit(source).alias("source"),
                    "total_recipes", "highest_protein_diet", "documents_written",
                    written.alias("recipe_documents_written"))
