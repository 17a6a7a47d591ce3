"""Batch analyses of the recipe extract under each cleaning policy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.functions import round_half_even
from macrospark.functions.numeric import exact_mean
from macrospark.operators import aggregates as A
from macrospark.operators import clean as C
from macrospark.operators.rankings import top_by_metric
from macrospark.operators.ratios import add_ratios
from macrospark.operators.views import macro_share
from macrospark.operators.windows import top_n_per_group
from macrospark.schema import MACROS, REQUIRED_COLUMNS
from macrospark.sources.files import read_csv, write_csv, write_json_report

ENRICHED_COLUMNS = [
    "line_no", "diet_type", "recipe_name", "cuisine_type", *MACROS,
    "extraction_day", "extraction_time", "protein_to_carbs_ratio", "carbs_to_fat_ratio",
]


def require_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail, listing what is missing and what was found, unless every
    required column is present. Starts no job."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing expected columns: {missing}; found: {list(df.columns)}")
    return df


# ------------------------------------------------------------------ impute

def impute_cleaned(raw: DataFrame) -> DataFrame:
    """Cleaned rows with labels filled ('nan'), macros parsed but not yet filled.

    Needs the diet and macro columns; the cuisine is filled when present, so a
    caller may prune the extract to the columns its job uses.
    """
    cleaned = C.clean_rows(require_columns(raw, ["diet_type", *MACROS]))
    return C.fill_missing_label(cleaned, [c for c in ("diet_type", "cuisine_type")
                                          if c in cleaned.columns])


def impute_rows(raw: DataFrame) -> DataFrame:
    """Every line cleaned and imputed."""
    return C.impute_macros(impute_cleaned(raw))


def enriched_rows(raw: DataFrame) -> DataFrame:
    """Imputed lines with both macro ratios, in the export column order."""
    return add_ratios(impute_rows(raw)).select(*ENRICHED_COLUMNS)


def top_protein(imputed: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-protein lines per diet (ties by line number), listed
    by diet, then rank. The result holds at most ``n`` rows per diet, so the
    final ordering sorts a small table."""
    top = top_n_per_group(imputed, "diet_type", "protein_g", "line_no", n)
    return top.select("diet_type", "rank", "line_no", "recipe_name", "cuisine_type",
                      "protein_g").orderBy("diet_type", "rank")


@dataclass
class ImputeAnalysis:
    enriched: DataFrame
    averages: DataFrame
    top_protein: DataFrame
    modal_cuisine: DataFrame
    highest_protein: DataFrame


def impute_analysis(raw: DataFrame, top_n: int = 5, cleaned: DataFrame | None = None) -> ImputeAnalysis:
    """All outputs of the impute analysis, sharing one cleaning plan. Fails
    unless the diet, cuisine and macro columns are all present. ``cleaned``
    may be supplied (for example a cached copy of ``impute_cleaned(raw)``)."""
    cleaned = impute_cleaned(require_columns(raw)) if cleaned is None else cleaned
    imputed = C.impute_macros(cleaned)
    return ImputeAnalysis(
        enriched=add_ratios(imputed).select(*ENRICHED_COLUMNS),
        averages=A.avg_macros_by_diet_impute(cleaned),
        top_protein=top_protein(imputed, top_n),
        modal_cuisine=A.most_common(cleaned, "diet_type", "cuisine_type", "cuisine_count"),
        highest_protein=A.highest_protein_diet(cleaned),
    )


def impute_analysis_run(raw: DataFrame, out_dir: str, top_n: int = 5) -> DataFrame:
    """Run the impute analysis and write its reports under ``out_dir``:
    ``enriched`` (headed CSV, no index), ``averages`` (with the diet key),
    ``top_protein``, ``modal_cuisine`` and ``highest_protein``. Returns the
    enriched rows.

    The cleaned rows are cached while the reports are written, and the rows
    returned are read back from the written CSV, so the extract is scanned and
    parsed once for the whole run.
    """
    cleaned = impute_cleaned(require_columns(raw)).persist()
    try:
        result = impute_analysis(raw, top_n, cleaned)
        write_csv(result.enriched, f"{out_dir}/enriched")
        write_csv(result.averages, f"{out_dir}/averages")
        write_csv(result.top_protein, f"{out_dir}/top_protein")
        write_csv(result.modal_cuisine, f"{out_dir}/modal_cuisine")
        write_csv(result.highest_protein, f"{out_dir}/highest_protein")
    finally:
        cleaned.unpersist()
    return read_csv(raw.sparkSession, f"{out_dir}/enriched", schema=result.enriched.schema)


# -------------------------------------------------------------------- trim

def trim_rows(raw: DataFrame) -> DataFrame:
    return C.trim_policy(raw)


@dataclass
class TrimExploration:
    diets: DataFrame
    cuisines: DataFrame
    top_cuisines: DataFrame
    frequent_cuisine_macros: DataFrame
    audit: DataFrame


def top_cuisines_by_macro(cuisines: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` cuisines by rounded mean protein and, separately, carbs."""
    return top_by_metric(cuisines, "cuisine_type", "avg_protein_g", n, "protein").unionByName(
        top_by_metric(cuisines, "cuisine_type", "avg_carbs_g", n, "carbs"))


def top_cuisine_macros(cuisines: DataFrame, n: int = 10) -> DataFrame:
    """Cuisine averages restricted to the ``n`` most frequent cuisines, taken
    from the per-cuisine aggregate (which carries each cuisine's line count),
    so no second pass counts the cuisines. A bounded top-k by count, ties by
    cuisine."""
    top = cuisines.where(F.col("cuisine_type").isNotNull()) \
        .orderBy(F.col("recipe_count").desc(), F.col("cuisine_type").asc()).limit(n)
    return top.select("cuisine_type", *[f"avg_{c}" for c in MACROS])


def trim_exploration(raw: DataFrame, cleaned: DataFrame | None = None, bounds=None,
                     survivors: DataFrame | None = None) -> TrimExploration:
    """All outputs of the trim exploration. ``cleaned`` rows, the trim
    ``bounds`` and the ``survivors`` (for example a cached copy) may be
    supplied to share one computation."""
    cleaned = C.clean_rows(raw, parse_once=True) if cleaned is None else cleaned
    bounds = C.trim_bounds(C.drop_missing(cleaned)) if bounds is None else bounds
    if survivors is None:
        survivors = C.trim_passes(C.drop_missing(cleaned), bounds=bounds)[-1]
    diets = A.avg_macros_by(survivors, "diet_type")
    shares = macro_share(diets)
    cuisines = A.avg_macros_by(survivors, "cuisine_type", count_as="recipe_count")
    return TrimExploration(
        diets=diets.join(shares, on="diet_type", how="inner"),
        cuisines=cuisines,
        top_cuisines=top_cuisines_by_macro(cuisines),
        frequent_cuisine_macros=top_cuisine_macros(cuisines),
        audit=A.cleaning_audit(cleaned, bounds),
    )


def trim_exploration_run(raw: DataFrame, out_dir: str) -> DataFrame:
    """Exploratory analysis under trim; writes the diet averages with shares,
    the cuisine reports and the cleaning audit under ``out_dir`` and returns
    the diet averages read back from their file.

    The trim survivors are cached while the reports are written.
    """
    cleaned = C.clean_rows(raw, parse_once=True)
    bounds = C.trim_bounds(C.drop_missing(cleaned))
    survivors = C.trim_passes(C.drop_missing(cleaned), bounds=bounds)[-1].persist()
    try:
        result = trim_exploration(raw, cleaned, bounds, survivors)
        diets = result.diets.select("diet_type", *[f"avg_{c}" for c in MACROS],
                                    "protein_pct", "carbs_pct", "fat_pct")
        write_csv(diets, f"{out_dir}/diet_averages")
        write_csv(result.cuisines, f"{out_dir}/cuisine_averages")
        write_csv(result.top_cuisines, f"{out_dir}/top_cuisines")
        write_csv(result.frequent_cuisine_macros, f"{out_dir}/frequent_cuisine_macros")
        write_csv(result.audit, f"{out_dir}/cleaning_audit")
    finally:
        survivors.unpersist()
    return read_csv(raw.sparkSession, f"{out_dir}/diet_averages", schema=diets.schema)


# -------------------------------------------------------------------- skip

DEFAULT_REPORT_DESCRIPTION = "Average macronutrients per diet type from All_Diets.csv"


def skip_averages(raw: DataFrame) -> DataFrame:
    return A.avg_macros_by(C.skip_policy(raw), "diet_type")


def skip_report(raw: DataFrame, generated_at: str, source_file: str, source_container: str,
                description: str = DEFAULT_REPORT_DESCRIPTION) -> DataFrame:
    """One metadata record with the per-diet averages nested in diet order.

    One pass: lines and means per diet (null diets included in the line
    total only), then one row over those groups.
    """
    per = C.skip_policy(raw).groupBy("diet_type").agg(
        F.count(F.lit(1)).alias("_n"),
        *[round_half_even(exact_mean(c), 2).alias(f"avg_{c}") for c in MACROS])
    entry = F.when(F.col("diet_type").isNotNull(),
                   F.struct("diet_type", *[f"avg_{c}" for c in MACROS]))
    report = per.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_recipes_processed"),
                     F.sort_array(F.collect_list(entry)).alias("results"))
    return report.select(
        F.lit(description).alias("description"), F.lit(generated_at).alias("generated_at"),
        F.lit(source_file).alias("source_file"), F.lit(source_container).alias("source_container"),
        "total_recipes_processed", "results")


def skip_report_run(raw: DataFrame, out_path: str, generated_at: str, source_file: str,
                    source_container: str, description: str = DEFAULT_REPORT_DESCRIPTION) -> DataFrame:
    """Write the skip-policy report as JSON (null fields kept) and return it."""
    report = skip_report(raw, generated_at, source_file, source_container, description)
    write_json_report(report, out_path)
    return report


# ------------------------------------------------------------ all policies

def policy_comparison(raw: DataFrame) -> DataFrame:
    """Per diet averages and line counts under impute, trim and skip.

    Each policy treats missing labels in its own way: impute turns them into the
    text 'nan', which real labels may also have, and the others leave them out.
    """
    cleaned = C.clean_rows(raw, parse_once=True)
    filled = C.fill_missing_label(cleaned, ["diet_type"])
    fills = C.impute_fill_values(C.group_macro_stats(filled))
    count = F.col("_n").cast("long").alias("recipe_count")
    impute = fills.select(F.lit("impute").alias("policy"), "diet_type",
                          *[round_half_even(f"_fill_{c}", 2).alias(f"avg_{c}") for c in MACROS],
                          count)
    skip = A.avg_macros_by(cleaned, "diet_type", count_as="recipe_count").select(
        F.lit("skip").alias("policy"), "*")
    trim = A.avg_macros_by(C.trim_outliers(C.drop_missing(cleaned)), "diet_type",
                           count_as="recipe_count").select(F.lit("trim").alias("policy"), "*")
    cols = ["policy", "diet_type", *[f"avg_{c}" for c in MACROS], "recipe_count"]
    return impute.select(*cols).unionByName(trim.select(*cols)).unionByName(skip.select(*cols))
