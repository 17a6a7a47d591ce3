"""Counting matches of many terms, and missing names in the approximate profile.
All rows are made up for the tests."""

from __future__ import annotations

import pickle

from macrospark.operators import terms
from macrospark.operators.aggregates import approx_profile
from tests.fixtures import recipe_docs

NAMES = ["bean soup", "soup soup", "100% bean_pie", "", "nan", "ünï soup", "bean soup"]
TERMS = ["soup", "bean", "an s", "%", "_", "ï", "s", "nothing", "x" * 500]


def test_counts_equal_a_plain_search_for_any_number_of_blocks(spark, monkeypatch):
    docs = recipe_docs(spark, [(str(i), "ab"[i % 2], n, n, "x", 1.0, 1.0, 1.0, "t", "s") for i, n in enumerate(NAMES)])
    expected = {(d, t): n for d in "ab" for t in TERMS
                if (n := sum(t in name for i, name in enumerate(NAMES) if "ab"[i % 2] == d))}
    searched = spark.createDataFrame([(t,) for t in TERMS], "term string")
    for size in (1 << 24, 10):
        monkeypatch.setattr(terms, "BLOCK_CHARS", size)
        rows = terms.count_matches(docs, searched, "diet_type").collect()
        assert {(r.diet_type, r.term): r.match_count for r in rows} == expected
    assert terms.count_matches(docs, searched.limit(0), "diet_type").count() == 0
    assert terms.count_matches(docs.limit(0), searched, "diet_type").count() == 0


def test_missing_names_are_no_names(spark):
    rows = spark.createDataFrame([("a", "b", n) for n in ("NA", "", "Soup", None, "soup")],
                                 "diet_type string, cuisine_type string, recipe_name string")
    assert approx_profile(rows, rows).first().approx_names == 2


def test_tasks_that_count_matches_hold_no_terms(spark, monkeypatch):
    long = ["soup " * 120 + str(i) for i in range(500)]
    docs = recipe_docs(spark, [(str(i), "a", n, n, "x", 1.0, 1.0, 1.0, "t", "s") for i, n in enumerate(long[:3] + NAMES)])
    counted, sizes = terms._counted, []
    monkeypatch.setattr(terms, "_counted", lambda docs, held, by: sizes.append(len(pickle.dumps(held))) or counted(docs, held, by))
    searched = spark.createDataFrame([(t,) for t in long], "term string")
    assert {(r.term, r.match_count) for r in terms.count_matches(docs, searched, "diet_type").collect()} == {
        (t, 1) for t in long[:3]}
    assert sum(sizes) < sum(map(len, long)) / 5
