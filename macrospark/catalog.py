"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``recipe_rows``, ``csv_uploads``, ``stored_recipe_docs``, ``stored_diet_docs``,
``api_requests``; one Parquet file each) and returns a DataFrame. Jobs that
write (exports, reports, upserts) write under a fresh folder inside the
session's shared checkpoint folder. Parameters take the defaults below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrospark.operators import aggregates as A
from macrospark.operators import clean as C
from macrospark.operators import search as S
from macrospark.operators.ratios import add_ratios as _add_ratios
from macrospark.operators.ratios import preview
from macrospark.operators.rankings import most_frequent
from macrospark.operators.views import diet_bar_widths, macro_series as _macro_series
from macrospark.operators.views import macro_share as _macro_share
from macrospark.operators.views import overview_kpis as _overview_kpis
from macrospark.operators.windows import row_ordinal as _row_ordinal
from macrospark.plans import analysis as P
from macrospark.plans import refresh as R
from macrospark.plans import snapshots as U
from macrospark.plans.history import dashboard_states
from macrospark.schema import (DIET_DOC_COLUMNS, DIET_DOC_SCHEMA, MACROS,
                               RECIPE_DOC_SCHEMA)
from macrospark.session import shared_work_dir, spread
from macrospark.sources import uploads as UP
from macrospark.sources.files import read_csv, write_csv
from macrospark.sources.store import DocumentCollection

GENERATED_AT = "2027-01-01T00:00:00+00:00"
SOURCE = "blob://raw-recipes/All_Diets.csv"
REPORT_TIME = "2027-01-01 00:00:00"
REPORT_FILE = "All_Diets.csv"
REPORT_CONTAINER = "raw-recipes"
DIET = " Vegan "
TERM = " Tofu "
PAGE, PAGE_SIZE = "2", "15"
LOOKUP_ID = "dash-100"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, spread over all cores when it scans as few tasks."""
    return spread(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"))


# Columns of the extract each kind of job reads; selecting them before the
# cleaning step keeps the scan pruned to what the job uses.
STATS = ["diet_type", *MACROS]
LINE_STATS = ["line_no", "diet_type", *MACROS]
ROWS = ["line_no", "diet_type", "cuisine_type", "recipe_name", *MACROS]


def extract(spark, tables_dir, cols=None) -> DataFrame:
    """The recipe extract, optionally pruned to ``cols`` before any cleaning."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/recipe_rows.parquet")
    return spread(df.select(*cols) if cols else df)


def _cleaned(spark, tables_dir, cols=None) -> DataFrame:
    return C.clean_rows(extract(spark, tables_dir, cols))


def _avgs(cols=MACROS):
    return [f"avg_{c}" for c in cols]


# ------------------------------------------------------------ cleaning steps

def normalize_labels(spark, tables_dir):
    return C.normalize_labels(extract(spark, tables_dir, ["line_no", "diet_type", "cuisine_type"])).select(
        "line_no", "diet_type", "cuisine_type")


def coerce_numeric(spark, tables_dir):
    return C.coerce_numeric(extract(spark, tables_dir, ["line_no", *MACROS]))


def impute_group_mean(spark, tables_dir):
    cleaned = C.fill_missing_label(_cleaned(spark, tables_dir, LINE_STATS), ["diet_type"])
    return C.impute_group_mean(cleaned).select("line_no", "diet_type", *MACROS)


def impute_macros(spark, tables_dir):
    return P.impute_rows(extract(spark, tables_dir, ["line_no", "diet_type", "cuisine_type",
                                                     *MACROS])).select(
        "line_no", "diet_type", "cuisine_type", *MACROS)


def drop_missing(spark, tables_dir):
    return C.drop_missing(_cleaned(spark, tables_dir, ROWS)).select(
        "line_no", "diet_type", "cuisine_type", "recipe_name", *MACROS)


def trim_outliers(spark, tables_dir):
    return P.trim_rows(extract(spark, tables_dir, ROWS)).select(
        "line_no", "diet_type", "cuisine_type", "recipe_name", *MACROS)


def add_ratios(spark, tables_dir):
    return _add_ratios(P.impute_rows(extract(spark, tables_dir, LINE_STATS))).select(
        "line_no", "diet_type", *MACROS, "protein_to_carbs_ratio", "carbs_to_fat_ratio")


def row_ordinal(spark, tables_dir):
    return _row_ordinal(extract(spark, tables_dir, ["line_no"]), "line_no")


def null_profile(spark, tables_dir):
    return A.null_profile(P.impute_cleaned(extract(spark, tables_dir, STATS)))


def cleaning_audit(spark, tables_dir):
    cleaned = C.clean_rows(extract(spark, tables_dir, MACROS), parse_once=True)
    return A.cleaning_audit(cleaned, C.trim_bounds(C.drop_missing(cleaned)))


# ---------------------------------------------------------------- averages

def avg_macros_by_diet_impute(spark, tables_dir):
    return A.avg_macros_by_diet_impute(P.impute_cleaned(extract(spark, tables_dir, STATS)))


def avg_macros_by_diet_trim(spark, tables_dir):
    return A.avg_macros_by(P.trim_rows(extract(spark, tables_dir, STATS)), "diet_type")


def avg_macros_by_diet_skip(spark, tables_dir):
    return P.skip_averages(extract(spark, tables_dir, STATS))


def avg_macros_by_cuisine(spark, tables_dir):
    return A.avg_macros_by(P.trim_rows(extract(spark, tables_dir, ["cuisine_type", *MACROS])),
                           "cuisine_type", count_as="recipe_count")


def count_by_diet(spark, tables_dir):
    g = A.impute_group_averages(P.impute_cleaned(extract(spark, tables_dir, STATS)))
    return g.select("diet_type", F.col("recipe_count").cast("long"))


def highest_protein_diet(spark, tables_dir):
    return A.highest_protein_diet(P.impute_cleaned(extract(spark, tables_dir, STATS)))


def most_common_cuisine(spark, tables_dir):
    return A.most_common(P.impute_cleaned(extract(spark, tables_dir, ["diet_type", "cuisine_type",
                                                                       *MACROS])),
                         "diet_type", "cuisine_type", "cuisine_count")


def policy_comparison(spark, tables_dir):
    return P.policy_comparison(extract(spark, tables_dir, STATS))


def macro_series(spark, tables_dir):
    return _macro_series(avg_macros_by_diet_impute(spark, tables_dir))


# -------------------------------------------------------- rankings and views

def top_protein_per_diet(spark, tables_dir):
    return P.top_protein(P.impute_rows(extract(spark, tables_dir, ROWS)), 5)


def scatter_top_recipes(spark, tables_dir):
    return top_protein_per_diet(spark, tables_dir).select(
        "diet_type", "rank", "cuisine_type", "protein_g")


def most_frequent_cuisines(spark, tables_dir):
    return most_frequent(P.trim_rows(extract(spark, tables_dir, ["cuisine_type", *MACROS])),
                         "cuisine_type", 10)


def top_cuisines_by_macro(spark, tables_dir):
    return P.top_cuisines_by_macro(avg_macros_by_cuisine(spark, tables_dir), 5)


def top_cuisine_macros(spark, tables_dir):
    return P.top_cuisine_macros(avg_macros_by_cuisine(spark, tables_dir), 10)


def preview_ratios(spark, tables_dir):
    rows = _add_ratios(P.impute_rows(extract(spark, tables_dir, ROWS)))
    return preview(rows, "line_no", 5).select(
        "line_no", "diet_type", "recipe_name", "protein_to_carbs_ratio", "carbs_to_fat_ratio")


def scatter_points(spark, tables_dir):
    survivors = P.trim_rows(extract(spark, tables_dir, LINE_STATS))
    return survivors.where(F.col("diet_type").isNotNull()).select(
        "line_no", "diet_type", "protein_g", "fat_g")


def dataset_profile(spark, tables_dir):
    raw = extract(spark, tables_dir)
    return A.dataset_profile(raw, C.normalize_labels(raw.select("diet_type"), ["diet_type"]))


def approx_dataset_profile(spark, tables_dir):
    raw = extract(spark, tables_dir, ["diet_type", "cuisine_type", "recipe_name"])
    return A.approx_profile(raw, C.normalize_labels(raw))


def approx_frequent_cuisines(spark, tables_dir):
    labels = C.normalize_labels(extract(spark, tables_dir, ["cuisine_type"]), ["cuisine_type"])
    return A.approx_top_counts(labels.select("cuisine_type"), "cuisine_type", 10)


# ------------------------------------------------------ stored collections

def stored_diets(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "stored_diet_docs")


def stored_recipes(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "stored_recipe_docs")


def scan_documents(spark, tables_dir):
    return stored_diets(spark, tables_dir).select(*DIET_DOC_COLUMNS)


def lowest_carbs_diet(spark, tables_dir):
    return A.best_by(stored_diets(spark, tables_dir), "diet_type", "avg_carbs_g", highest=False)


def macro_share(spark, tables_dir):
    return _macro_share(stored_diets(spark, tables_dir))


def overview_kpis(spark, tables_dir):
    return _overview_kpis(stored_diets(spark, tables_dir))


def scale_to_max(spark, tables_dir):
    return diet_bar_widths(stored_diets(spark, tables_dir), "all", 70.0)


def filter_by_diet(spark, tables_dir):
    return S.filter_by_diet(stored_recipes(spark, tables_dir), DIET).select(
        "id", "diet_type", "recipe_name", "cuisine_type", *MACROS)


def search_by_name(spark, tables_dir):
    return S.search_by_name(stored_recipes(spark, tables_dir), TERM).select(
        "id", "diet_type", "recipe_name", "recipe_name_lower")


def search_page(spark, tables_dir):
    return S.search_page(stored_recipes(spark, tables_dir), DIET, TERM, PAGE, PAGE_SIZE)


def lookup_by_id(spark, tables_dir):
    return S.lookup_by_id(stored_recipes(spark, tables_dir), LOOKUP_ID)


def search_requests_batch(spark, tables_dir):
    return S.search_requests_batch(table(spark, tables_dir, "api_requests"),
                                   stored_recipes(spark, tables_dir),
                                   f"{shared_work_dir(spark, 'search')}/answers")


def lookup_requests_batch(spark, tables_dir):
    return S.lookup_requests_batch(table(spark, tables_dir, "api_requests"),
                                   stored_recipes(spark, tables_dir))


def search_demand(spark, tables_dir):
    return S.search_demand(table(spark, tables_dir, "api_requests"), stored_recipes(spark, tables_dir))


# --------------------------------------------------------------- documents

def diet_documents(spark, tables_dir):
    return R.extract_diet_documents(extract(spark, tables_dir, STATS), GENERATED_AT, SOURCE)


def recipe_documents(spark, tables_dir):
    return R.extract_recipe_documents(extract(spark, tables_dir, ROWS), GENERATED_AT, SOURCE)


def run_summary(spark, tables_dir):
    return R.summary_of(diet_documents(spark, tables_dir), GENERATED_AT, SOURCE)


def _collections(spark, tables_dir):
    root = shared_work_dir(spark, "collections")
    diets = DocumentCollection(spark, f"{root}/diets", f"{tables_dir}/stored_diet_docs.parquet",
                               DIET_DOC_SCHEMA)
    recipes = DocumentCollection(spark, f"{root}/recipes",
                                 f"{tables_dir}/stored_recipe_docs.parquet", RECIPE_DOC_SCHEMA,
                                 partition_by="diet_type")
    return diets, recipes


def upsert_diet_documents(spark, tables_dir):
    diets, _ = _collections(spark, tables_dir)
    return R.upsert_extract_diets(extract(spark, tables_dir, STATS), diets, GENERATED_AT, SOURCE)


def upsert_recipe_documents(spark, tables_dir):
    _, recipes = _collections(spark, tables_dir)
    return R.upsert_extract_recipes(extract(spark, tables_dir, ROWS), recipes, GENERATED_AT,
                                    SOURCE)


def refresh_collections(spark, tables_dir):
    diets, recipes = _collections(spark, tables_dir)
    return R.refresh_collections(extract(spark, tables_dir, ROWS), diets, recipes, GENERATED_AT,
                                 SOURCE)


def refresh_diet_collection(spark, tables_dir):
    diets, _ = _collections(spark, tables_dir)
    return R.refresh_diet_collection(extract(spark, tables_dir, STATS), diets, GENERATED_AT,
                                     SOURCE)


def prune_collections(spark, tables_dir):
    return R.prune_collections(*_collections(spark, tables_dir))


# ------------------------------------------------------------ end to end

def impute_analysis_run(spark, tables_dir):
    return P.impute_analysis_run(extract(spark, tables_dir), shared_work_dir(spark, "analysis"))


def export_enriched_csv(spark, tables_dir):
    out = shared_work_dir(spark, "export")
    result = P.impute_analysis(extract(spark, tables_dir))
    write_csv(result.enriched, f"{out}/enriched")
    write_csv(result.averages, f"{out}/averages")
    return read_csv(spark, f"{out}/enriched", schema=result.enriched.schema)


def trim_exploration_run(spark, tables_dir):
    return P.trim_exploration_run(extract(spark, tables_dir, ["diet_type", "cuisine_type", *MACROS]),
                                  shared_work_dir(spark, "trim"))


def skip_report_run(spark, tables_dir):
    out = shared_work_dir(spark, "report")
    return P.skip_report_run(extract(spark, tables_dir, STATS), f"{out}/results.json", REPORT_TIME,
                             REPORT_FILE, REPORT_CONTAINER)


# ------------------------------------------------------------- snapshots

def uploads(spark, tables_dir) -> DataFrame:
    return table(spark, tables_dir, "csv_uploads")


def scan_csv_uploads(spark, tables_dir):
    recs = UP.scan_records(UP.parse_uploads(uploads(spark, tables_dir)), keep=("upload_id",))
    return recs.select("upload_id", "row_idx", "diet_type", "recipe_name", "cuisine_type",
                       *MACROS, "extraction_day", "extraction_time")


def normalize_headers(spark, tables_dir):
    return UP.normalize_headers(UP.parse_uploads(uploads(spark, tables_dir)))


def require_columns(spark, tables_dir):
    return UP.require_columns(UP.parse_uploads(uploads(spark, tables_dir)))


def diet_documents_per_upload(spark, tables_dir):
    return U.diet_documents_per_upload(uploads(spark, tables_dir)).select(
        "upload_id", "diet_type", *_avgs(), "recipe_count", "is_highest_protein")


def recipe_documents_per_upload(spark, tables_dir):
    return U.recipe_documents_per_upload(uploads(spark, tables_dir)).select(
        "upload_id", "id", "diet_type", "recipe_name", "recipe_name_lower", "cuisine_type",
        *MACROS)


def dashboard_history(spark, tables_dir):
    return dashboard_states(uploads(spark, tables_dir), stored_diets(spark, tables_dir))
