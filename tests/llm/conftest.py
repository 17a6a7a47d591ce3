"""Small tables with awkward rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import SparkSession

# Null, empty and blank texts, repeated rows, one long text, and columns whose
# names the operators use themselves.
ODD_TEXTS = [None, "", " \n\t\n", "a", "a", "É é\x00 𝄞", "one two three\n" * 3, "w " * 30_000]


@pytest.fixture(scope="session")
def odd(spark: SparkSession):
    rows = [(i, t, None if i % 3 else "s", "x", 1, 2) for i, t in enumerate(ODD_TEXTS)] + [(3, "a", "s", "x", 1, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, line string, n_words int, row int")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(20)
