"""Scalar expressions: rounding, stripping, missing tokens, numbers, ratios."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from macrospark.functions import clean_label, parse_number, round_half_even
from macrospark.functions.text import WHITESPACE_CHARS


def test_whitespace_set_is_exactly_what_python_strips():
    every = {chr(i) for i in range(0x110000) if chr(i).isspace()}
    assert set(WHITESPACE_CHARS) == every


def test_round_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (8.345,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 8.35, None]


@pytest.mark.parametrize("raw, expected", [
    (" Keto ", "keto"), ("　\xa0Vegan\x85\n", "vegan"), ("\tDASH", "dash"),
    ("NA", None), (" NA", "na"), ("", None), ("   ", ""), (None, None),
    ("Middle Eastern", "middle eastern"), ("nan", None), ("\x1cpaleo\x1f", "paleo"),
])
def test_clean_label(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(clean_label("s")).first()[0] == expected


@pytest.mark.parametrize("raw, expected", [
    (" 1.5 ", 1.5), ("1e3", 1000.0), ("4.530e+01", 45.3), ("+.5", 0.5), ("7.", 7.0),
    ("-Infinity", float("-inf")), ("inf", float("inf")), ("0", 0.0),
    ("12d", None), ("0x1p3", None), ("1_000", None), ("1,000", None), ("NaN", None),
    ("30-35", None), ("12g", None), ("oops", None), ("", None), (" ", None), (".", None),
    ("e5", None), ("1e", None), ("--1", None), ("N/A", None), (None, None),
])
def test_parse_number(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "s string")
    assert df.select(parse_number("s")).first()[0] == expected


def test_parse_never_returns_nan(spark):
    df = spark.createDataFrame([("NaN",), ("-nan",), ("nan",), ("NAN",)], "s string")
    assert all(r[0] is None for r in df.select(parse_number("s")).collect())
    assert df.select(F.count_if(F.isnan(parse_number("s")))).first()[0] == 0
