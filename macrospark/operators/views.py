"""Dashboard and chart data: long-form series, scatter points, shares, KPIs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.functions import round_half_even
from macrospark.operators.windows import scale_to_max
from macrospark.schema import MACROS


def macro_series(avgs: DataFrame, key: str = "diet_type") -> DataFrame:
    """One row per group and macro ('protein', 'carbs', 'fat') with its grams."""
    return avgs.unpivot([key], [f"avg_{c}" for c in MACROS], "macro", "grams").select(
        key, F.regexp_extract("macro", r"^avg_([a-z]+)_g$", 1).alias("macro"), "grams")


def scatter_points(rows: DataFrame, series: str, x: str, y: str, extra=()) -> DataFrame:
    """(series, x, y) per row with a non-null series."""
    return rows.where(F.col(series).isNotNull()).select(*extra, series, x, y)


def macro_share(avgs: DataFrame, key: str = "diet_type", decimals: int = 2) -> DataFrame:
    """Each average as a percentage of the sum of the row's three averages;
    null or NaN terms are skipped in the sum; a zero total gives null."""
    def term(c):
        v = F.col(f"avg_{c}")
        return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
    total = reduce(lambda a, b: a + b, [term(c) for c in MACROS])
    shares = {}
    for c in MACROS:
        v = F.col(f"avg_{c}")
        usable = v.isNotNull() & ~F.isnan(v)
        shares[f"{c.split('_')[0]}_pct"] = F.when(
            usable, round_half_even(F.try_divide(F.lit(100.0) * v, F.nullif(total, F.lit(0.0))),
                                    decimals))
    return avgs.select(key, *[shares[f"{c.split('_')[0]}_pct"].alias(f"{c.split('_')[0]}_pct")
                              for c in MACROS])


def _pick(value: str, key: str, highest: bool):
    v = F.col(value)
    usable = v.isNotNull() & ~F.isnan(v) & F.col(key).isNotNull()
    return F.min(F.when(usable, F.struct((-v if highest else v).alias("v"), F.col(key).alias("k"))))


def overview_kpis(docs: DataFrame) -> DataFrame:
    """Total recipes, highest-protein and lowest-carbs diets, number of diets,
    over all stored diet documents (stored flags ignored), in one aggregate.
    Ties go to the alphabetically first diet; null or NaN averages are ignored."""
    s = docs.agg(
        F.coalesce(F.sum("recipe_count"), F.lit(0)).cast("long").alias("total_recipes"),
        _pick("avg_protein_g", "diet_type", True).alias("_hi"),
        _pick("avg_carbs_g", "diet_type", False).alias("_lo"),
        F.count(F.lit(1)).alias("diet_count"),
    )
    return s.select("total_recipes", F.col("_hi.k").alias("highest_protein_diet"),
                    F.col("_lo.k").alias("lowest_carbs_diet"), "diet_count")


def diet_bar_widths(docs: DataFrame, diet: str = "all", scale: float = 70.0) -> DataFrame:
    """Dashboard diet table: whole-number bar widths relative to the largest
    average among the selected diets ('all' selects every document)."""
    sel = docs if diet == "all" else docs.where(F.col("diet_type") == F.lit(diet))
    cols = [f"avg_{c}" for c in MACROS]
    names = [f"{c.split('_')[0]}_width" for c in MACROS]
    out = scale_to_max(sel, cols, scale, names=names)
    return out.select("diet_type", *names, "recipe_count", "is_highest_protein")
