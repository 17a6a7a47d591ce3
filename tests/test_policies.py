"""The three cleaning policies and the aggregates over them."""

from __future__ import annotations

from pyspark.sql import functions as F

from macrospark.operators import aggregates as A
from macrospark.operators import clean as C
from macrospark.operators.documents import diet_documents
from macrospark.plans import analysis as P
from tests.fixtures import edge_rows, outlier_rows


def as_dict(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_impute_uses_the_diet_mean_then_the_post_fill_column_mean(spark):
    avgs = as_dict(A.avg_macros_by_diet_impute(P.impute_cleaned(edge_rows(spark))), "diet_type")
    assert (avgs["keto"]["avg_protein_g"], avgs["keto"]["avg_carbs_g"], avgs["keto"]["avg_fat_g"]) == (20.0, 4.0, 30.0)
    # Paleo has no protein: it takes the column mean after the diet fill
    # (3*20 + 2*8) / 5 = 15.2; the mean of the raw values would be 14.
    assert (avgs["paleo"]["avg_protein_g"], avgs["paleo"]["avg_carbs_g"]) == (15.2, 10.0)
    assert (avgs["vegan"]["avg_protein_g"], avgs["vegan"]["avg_carbs_g"], avgs["vegan"]["avg_fat_g"]) == (8.0, 60.0, 5.0)


def test_imputed_rows_match_the_group_averages(spark):
    imputed = P.impute_rows(edge_rows(spark))
    assert imputed.count() == 6
    assert imputed.where(F.col("protein_g").isNull() | F.col("fat_g").isNull()).count() == 0
    direct = as_dict(imputed.groupBy("diet_type").agg(F.avg("protein_g").alias("p")), "diet_type")
    assert abs(direct["paleo"]["p"] - 15.2) < 1e-12


def test_skip_leaves_a_diet_without_values_null(spark):
    avgs = as_dict(P.skip_averages(edge_rows(spark)), "diet_type")
    assert avgs["paleo"]["avg_protein_g"] is None
    assert avgs["keto"]["avg_protein_g"] == 20.0


def test_mode_and_top_recipe_break_ties(spark):
    cleaned = P.impute_cleaned(edge_rows(spark))
    modes = as_dict(A.most_common(cleaned, "diet_type", "cuisine_type", "n"), "diet_type")
    assert {k: v["cuisine_type"] for k, v in modes.items()} == {
        "keto": "french", "paleo": "british", "vegan": "chinese"}
    top = P.top_protein(P.impute_rows(edge_rows(spark)), 1).collect()
    assert sorted(r.line_no for r in top) == [2, 5, 8]


def test_highest_protein_and_documents_flag_one_diet(spark):
    cleaned = P.impute_cleaned(edge_rows(spark))
    assert A.highest_protein_diet(cleaned).first().diet_type == "keto"
    docs = diet_documents(cleaned, "2027-01-01T00:00:00+00:00", "src")
    assert docs.where("is_highest_protein").count() == 1
    assert docs.where("is_highest_protein").first().id == "keto"


def test_trim_passes_are_sequential(spark):
    passes = C.trim_passes(C.drop_missing(C.clean_rows(outlier_rows(spark))))
    assert [p.count() for p in passes] == [21, 20, 20]


def test_trim_with_one_row_keeps_nothing(spark):
    one = outlier_rows(spark).where("line_no = 0")
    assert C.trim_policy(one).count() == 0


def test_missing_label_is_its_own_group_under_impute_only(spark):
    rows = edge_rows(spark).unionByName(edge_rows(spark).limit(1).withColumn(
        "diet_type", F.lit(None).cast("string")).withColumn("line_no", F.lit(99).cast("long")))
    impute = as_dict(A.impute_group_averages(P.impute_cleaned(rows)), "diet_type")
    assert "nan" in impute and impute["nan"]["recipe_count"] == 1
    skip = as_dict(P.skip_averages(rows), "diet_type")
    assert "nan" not in skip and None not in skip


def test_empty_input_gives_no_rows(spark):
    empty = edge_rows(spark).limit(0)
    assert A.highest_protein_diet(P.impute_cleaned(empty)).count() == 0
    assert diet_documents(P.impute_cleaned(empty), "t", "s").count() == 0
    assert C.trim_policy(empty).count() == 0


def test_a_column_without_values_stays_null(spark):
    rows = edge_rows(spark).withColumn("fat_g", F.lit("oops"))
    imputed = P.impute_rows(rows)
    assert imputed.where(F.col("fat_g").isNotNull()).count() == 0
    prof = A.null_profile(P.impute_cleaned(rows)).first()
    assert prof.missing_fat == 6 and prof.missing_after_impute == 6


def test_results_do_not_depend_on_partitioning(spark):
    a = A.avg_macros_by_diet_impute(P.impute_cleaned(edge_rows(spark))).collect()
    b = A.avg_macros_by_diet_impute(P.impute_cleaned(edge_rows(spark).repartition(5))).collect()
    assert sorted(a) == sorted(b)
