"""Every job with reference SQL returns the same rows as DuckDB running that
SQL over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from macrospark import catalog
from macrospark.sql import reference_sql
from tests.conftest import assert_same_rows

TABLES = ["recipe_rows", "csv_uploads", "stored_recipe_docs", "stored_diet_docs", "api_requests"]
SQL = reference_sql()


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(catalog, name)(spark, sf001).collect()
    expected = duck(sf001, SQL[name])
    assert_same_rows(got, expected, name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, name):
    got = getattr(catalog, name)(spark, odd_dir).collect()
    assert_same_rows(got, duck(odd_dir, SQL[name]), name)
