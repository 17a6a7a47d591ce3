"""Aggregations: per-group macro means, counts, arg-max/arg-min, mode and
profiles. All are exact single-key aggregates with map-side partial
aggregation, so a hot key costs one partial row per task, not one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.functions import null_if_token, round_half_even
from macrospark.functions.numeric import exact_mean
from macrospark.operators.clean import group_macro_stats, impute_fill_values
from macrospark.schema import MACROS


def avg_name(c: str) -> str:
    return f"avg_{c}"


def avg_macros_by(df: DataFrame, key: str, cols=MACROS, decimals: int = 2,
                  count_as: str | None = None) -> DataFrame:
    """Mean of each macro's present values per non-null key, rounded half to
    even to ``decimals`` places; optionally with the number of lines."""
    aggs = [round_half_even(exact_mean(c), decimals).alias(avg_name(c)) for c in cols]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def impute_group_averages(cleaned: DataFrame, key: str = "diet_type", cols=MACROS,
                          scope=()) -> DataFrame:
    """Per group under the impute policy: the unrounded mean of each imputed
    macro and the line count, from a single aggregation.

    A group with values keeps its mean after the fill (its gaps take that mean),
    and a group without values is filled entirely with the post-fill column
    mean, so the mean of the imputed column is the fill value itself. No second
    pass over the rows is needed.
    """
    fills = impute_fill_values(group_macro_stats(cleaned, key, cols, scope), key, cols, scope)
    return fills.select(*scope, key, F.col("_n").alias("recipe_count"),
                        *[F.col(f"_fill_{c}").alias(f"mean_{c}") for c in cols])


def avg_macros_by_diet_impute(cleaned: DataFrame, decimals: int = 2) -> DataFrame:
    """Rounded per-diet averages under the impute policy."""
    g = impute_group_averages(cleaned)
    return g.select("diet_type", *[round_half_even(f"mean_{c}", decimals).alias(avg_name(c))
                                   for c in MACROS])


def count_by(df: DataFrame, key: str, name: str = "recipe_count") -> DataFrame:
    """Lines per key value (null keys form a group of their own)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _usable(c):
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def best_by(df: DataFrame, key: str, value: str, highest: bool = True,
            value_name: str | None = None) -> DataFrame:
    """The single row whose ``value`` is highest (or lowest); ties go to the
    smallest key. Null and NaN values are ignored; no candidate gives no row."""
    v = F.col(value)
    pick = F.min(F.struct((-v if highest else v).alias("v"), F.col(key).alias("k"),
                          v.alias("orig")))
    out = (df.where(_usable(value) & F.col(key).isNotNull())
             .agg(pick.alias("b"))
             .where(F.col("b").isNotNull()))
    return out.select(F.col("b.k").alias(key), F.col("b.orig").alias(value_name or value))


def highest_protein_diet(cleaned: DataFrame, decimals: int | None = None) -> DataFrame:
    """The diet with the highest mean protein under impute, compared on
    unrounded means unless ``decimals`` is given."""
    g = impute_group_averages(cleaned)
    mean = F.col("mean_protein_g")
    if decimals is not None:
        mean = round_half_even(mean, decimals)
    g = g.select("diet_type", mean.alias("avg_protein_g"))
    return best_by(g, "diet_type", "avg_protein_g", highest=True)


def most_common(df: DataFrame, key: str, value: str, count_name: str) -> DataFrame:
    """Modal ``value`` per ``key``; ties go to the smallest value.

    Two partial aggregations: (key, value) counts, then per key the minimum of
    (-count, value).
    """
    pairs = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    best = pairs.groupBy(key).agg(
        F.min(F.struct((-F.col("_c")).alias("nc"), F.col(value).alias("v"))).alias("b"))
    return best.select(key, F.col("b.v").alias(value), (-F.col("b.nc")).alias(count_name))


def null_profile(cleaned: DataFrame, key: str = "diet_type", cols=MACROS) -> DataFrame:
    """Missing macro cells after parsing, and cells still missing after impute,
    from the one per-diet aggregation the impute fill uses.

    A cell stays missing only when its diet has no value and no diet has one,
    so the count after impute is the sum of missing cells in groups whose fill
    value is null. ``cleaned`` has labels filled and macros parsed.
    """
    fills = impute_fill_values(group_macro_stats(cleaned, key, cols), key, cols)
    missing = {c: F.col("_n") - F.col(f"_k_{c}") for c in cols}
    after = reduce(lambda a, b: a + b, [
        F.sum(F.when(F.col(f"_fill_{c}").isNull(), missing[c]).otherwise(F.lit(0))) for c in cols])
    out = fills.agg(*[F.coalesce(F.sum(missing[c]), F.lit(0)).cast("long")
                      .alias(f"missing_{c.split('_')[0]}") for c in cols],
                    F.coalesce(after, F.lit(0)).cast("long").alias("missing_after_impute"))
    return out


def dataset_profile(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Row count, the raw table's column names, and the exact distinct
    non-null cleaned diets, ascending, in one pass: lines per cleaned diet,
    then one row over those groups."""
    per_diet = cleaned.groupBy("diet_type").agg(F.count(F.lit(1)).alias("_n"))
    listed = per_diet.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.count("diet_type").alias("distinct_diets"),
        F.sort_array(F.collect_list("diet_type")).alias("diets"))
    cols = F.array(*[F.lit(c) for c in raw.columns]).alias("columns")
    return listed.select("row_count", cols, "distinct_diets", "diets")


def cleaning_audit(cleaned: DataFrame, bounds) -> DataFrame:
    """Lines in, lines dropped as incomplete, and survivors of each trim pass,
    in one aggregate: ``bounds`` are the (column, lower, upper) literals of the
    sequential passes, so each pass's survivors are a condition on the row."""
    from macrospark.operators.clean import _within, all_present
    conds, cur = [], all_present()
    for c, lo, hi in bounds:
        cur = cur & _within(c, lo, hi)
        conds.append(cur)
    names = ["rows_after_protein", "rows_after_carbs", "rows_after_fat"]
    return cleaned.agg(F.count(F.lit(1)).alias("rows_in"),
                       F.count_if(~all_present()).alias("rows_dropped_missing"),
                       *[F.count_if(cond).alias(n) for cond, n in zip(conds, names)])


def approx_profile(raw: DataFrame, cleaned: DataFrame, lg_k: int = 14) -> DataFrame:
    """Row count plus sketch-based distinct counts of diets, cuisines and raw
    recipe names. Missing ones are not counted.

    HLL sketches (lg_k=14, about 0.8% standard error) merge across tasks
    without a shuffle of values; for small cardinalities the sketch keeps exact
    coupons, so counts under a hundred come out exact.
    """
    def est(c):
        # The sketch skips empty strings; a fixed prefix keeps '' countable and
        # leaves distinct values distinct.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("#"), c), lg_k))
    return cleaned.agg(
        F.count(F.lit(1)).alias("row_count"),
        est(F.col("diet_type")).alias("approx_diets"),
        est(F.col("cuisine_type")).alias("approx_cuisines"),
        est(null_if_token("recipe_name")).alias("approx_names"),
    )


def approx_top_counts(df: DataFrame, col: str, n: int = 10,
                      max_items_tracked: int = 10_000) -> DataFrame:
    """Approximate top ``n`` values of ``col`` by line count (nulls ignored),
    from a mergeable frequent-items sketch; ranked by estimate, ties by value."""
    sketch = df.where(F.col(col).isNotNull()).agg(
        F.expr(f"approx_top_k({col}, {int(max_items_tracked)}, {int(max_items_tracked)})")
        .alias("items"))
    items = sketch.select(F.explode("items").alias("it")).select(
        F.col("it.item").alias(col), F.col("it.count").cast("long").alias("approx_count"))
    top = items.orderBy(F.desc("approx_count"), F.asc(col)).limit(n)
    # At most n rows remain, so ranking them in one partition is bounded.
    from pyspark.sql import Window
    w = Window.orderBy(F.desc("approx_count"), F.asc(col))
    return top.select(F.row_number().over(w).cast("long").alias("rank"), col, "approx_count")
