"""Sketch-based profiles against exact counts, and file outputs that read
back unchanged."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from macrospark import catalog
from macrospark.operators import clean as C
from macrospark.plans import analysis as P
from tests.fixtures import edge_rows


def folder(name):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{root}/{name}"


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_approx_profile_within_bounds(spark, name):
    d = folder(name)
    got = catalog.approx_dataset_profile(spark, d).first()
    raw = spark.read.parquet(f"{d}/recipe_rows.parquet")
    labels = C.normalize_labels(raw)
    exact = labels.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("diet_type").alias("d"),
                       F.count_distinct("cuisine_type").alias("c"),
                       F.count_distinct("recipe_name").alias("r")).first()
    assert got.row_count == exact.n
    for approx, true in [(got.approx_diets, exact.d), (got.approx_cuisines, exact.c),
                         (got.approx_names, exact.r)]:
        if true < 100:
            assert approx == true
        else:
            assert abs(approx - true) <= 0.05 * true


def test_approx_frequent_cuisines_within_bounds(spark):
    d = folder("sf0.01")
    got = catalog.approx_frequent_cuisines(spark, d).collect()
    labels = C.normalize_labels(spark.read.parquet(f"{d}/recipe_rows.parquet"), ["cuisine_type"])
    total = labels.count()
    exact = {r.cuisine_type: r["count"] for r in
             labels.where("cuisine_type is not null").groupBy("cuisine_type").count().collect()}
    nth = sorted(exact.values(), reverse=True)[9]
    assert len(got) <= 10 and [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.approx_count - exact[r.cuisine_type]) <= 0.001 * total
    names = {r.cuisine_type for r in got}
    for c, n in exact.items():
        if n > nth + 0.002 * total:
            assert c in names
        if n < nth - 0.002 * total:
            assert c not in names


def test_json_report_writes_null_fields(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = P.skip_report_run(edge_rows(spark), f"{out}/report", "2027-01-01 00:00:00",
                               "All_Diets.csv", "raw")
    row = report.first()
    assert row.total_recipes_processed == 6
    assert [r.diet_type for r in row.results] == ["keto", "paleo", "vegan"]
    text = open(glob.glob(f"{out}/report/*.json")[0]).read()
    doc = json.loads(text)
    paleo = [r for r in doc["results"] if r["diet_type"] == "paleo"][0]
    assert "avg_protein_g" in paleo and paleo["avg_protein_g"] is None


def test_required_columns(spark):
    with pytest.raises(ValueError, match="cuisine_type"):
        P.impute_analysis(edge_rows(spark).drop("cuisine_type"))
