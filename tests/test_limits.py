"""Values, fields and labels at the edges of what the jobs accept."""

import pytest
from pyspark.sql import functions as F

from macrospark.functions.numeric import exact_mean
from macrospark.operators.search import int_arg_column
from macrospark.plans import analysis
from macrospark.sources.uploads import parse_uploads, scan_records


def test_means_of_huge_and_tiny_values(spark):
    huge = spark.range(200_000).select(F.lit(9e14).alias("x"))
    tiny = spark.createDataFrame([(1e-20,), (3e-20,)], "x double")
    assert huge.agg(exact_mean("x")).first()[0] == 9e14
    assert tiny.agg(exact_mean("x")).first()[0] == pytest.approx(2e-20, rel=1e-14, abs=0)


def test_mean_on_a_rounding_tie_ignores_partitioning(spark):
    rows = spark.range(1000).select((72.465 + (F.col("id") % 7 - 3) * 0.01).alias("x")).limit(994)
    means = {rows.repartition(n).agg(exact_mean(F.round("x", 3))).first()[0] for n in (1, 3, 8)}
    assert len(means) == 1


def test_large_page_numbers_stay(spark):
    rows = spark.createDataFrame([("5000000000000000",), ("9" * 30,), ("-7",)], "page string")
    _, value = int_arg_column("page", 1)
    assert [r[0] for r in rows.select(value).collect()] == [5 * 10 ** 15, 2 ** 63 - 1, -7]


def test_long_fields_and_stray_quotes(spark):
    # A made-up upload: only a quote at a field's start opens a quoted section.
    long = "x" * 200_000
    content = (f'Diet_type,Recipe_name,Cuisine_type\nvegan,Pan 5" pie,thai\n"{long}","a ""b"",\nc",x\n'
               f'{long},"q"r,""\n\n')
    uploads = spark.createDataFrame([(1, "f", None, content)],
                                    "upload_id long, file_name string, landed_at timestamp, content string")
    rows = scan_records(parse_uploads(uploads)).orderBy("row_idx").collect()
    assert [(r.diet_type, r.recipe_name, r.cuisine_type) for r in rows] == [
        ("vegan", 'Pan 5" pie', "thai"), (long, 'a "b",\nc', "x"), (long, "qr", None)]


def test_policy_comparison_keeps_labels_that_read_nan(spark):
    # Made-up lines: a real label ' NAN ' and a missing one.
    rows = [(i, label, "r", "thai", "1", "2", "3") for i, label in enumerate([" NAN ", "nan", None, "vegan"])]
    raw = spark.createDataFrame(rows, "line_no long, diet_type string, recipe_name string, cuisine_type string, "
                                      "protein_g string, carbs_g string, fat_g string")
    found = {(r.policy, r.diet_type): r.recipe_count for r in analysis.policy_comparison(raw).collect()}
    assert found["skip", "nan"] == 1 and found["impute", "nan"] == 3 and found["trim", "nan"] == 1
