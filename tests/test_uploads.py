"""Landed CSV snapshots: parsing, header mapping and validation, checked
against pandas' CSV reader on the same text."""

from __future__ import annotations

import io
import os
import tempfile

import pandas as pd
import pytest

from macrospark.schema import HEADER_MAP, KNOWN_COLUMNS, UPLOAD_SCHEMA
from macrospark.sources import uploads as U


def uploads_df(spark, contents):
    # Made-up snapshots for the test; each content is one whole CSV file.
    import datetime as dt
    rows = [(i + 1, f"landing/f{i + 1}.csv", dt.datetime(2026, 1, 1 + i), len(c), c)
            for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


TRICKY = (
    'Diet_type,Recipe_name," Cuisine_type ",Protein (g),Carbs(g),Fat(g),Notes\r\n'
    'keto,"Egg, ""Bowl""",french, 10 ,0,20,"two\nlines"\r\n'
    '\r\n'
    'VEGAN,Bean Soup,,NA,50,0,\n'
    '   \n'
    'paleo,"",british,1e3,10,\n'
)


def pandas_records(content: str):
    df = pd.read_csv(io.StringIO(content), dtype=str)
    names = {c: HEADER_MAP.get(c.strip().lower().replace(" ", ""), c) for c in df.columns}
    df = df.rename(columns=names)
    out = []
    for i, row in enumerate(df.itertuples(index=False)):
        rec = dict(zip(df.columns, row))
        out.append((i, *[rec.get(c) if isinstance(rec.get(c), str) else None
                         for c in KNOWN_COLUMNS]))
    return out


def spark_records(spark, contents):
    recs = U.scan_records(U.parse_uploads(uploads_df(spark, contents)), keep=("upload_id",))
    return recs.select("upload_id", "row_idx", *KNOWN_COLUMNS).collect()


def test_tricky_file_matches_pandas(spark):
    got = [tuple(r)[1:] for r in spark_records(spark, [TRICKY])]
    assert sorted(got) == sorted(pandas_records(TRICKY))
    assert len(got) == 3


def test_headers_map_and_clash(spark):
    content = "Protein (g), DIET_TYPE ,Diet type,protein(g),Cuisine_type,Carbs(g),Fat(g)\n1,keto,x,2,thai,3,4\n"
    parsed = U.parse_uploads(uploads_df(spark, [content]))
    rows = {r.position: r for r in U.normalize_headers(parsed).collect()}
    assert rows[0].mapped_name == "protein_g" and rows[0].clash
    assert rows[1].mapped_name == "diet_type" and not rows[1].clash
    assert rows[2].mapped_name == "Diet type"
    req = U.require_columns(parsed).first()
    assert req.passed and req.missing == []


def test_empty_and_header_only_files(spark):
    parsed = U.parse_uploads(uploads_df(spark, ["", "Diet type,Cuisine_type,Protein(g)\n",
                                                "Diet_type,Cuisine_type,Protein(g),Carbs(g),Fat(g)\n"]))
    req = {r.upload_id: r for r in U.require_columns(parsed).collect()}
    assert req[1].missing == ["diet_type", "cuisine_type", "protein_g", "carbs_g", "fat_g"]
    assert req[1].found == []
    assert req[2].missing == ["diet_type", "carbs_g", "fat_g"] and not req[2].passed
    assert req[3].passed
    assert U.scan_records(parsed).count() == 0
    assert U.normalize_headers(parsed).where("upload_id = 1").count() == 0


def test_repeated_notifications_count_once(spark):
    df = uploads_df(spark, [TRICKY])
    twice = df.unionByName(df)
    assert U.scan_records(U.parse_uploads(twice)).count() == 3


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_tables_match_pandas(spark, folder):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    up = spark.read.parquet(f"{root}/{folder}/csv_uploads.parquet")
    recs = U.scan_records(U.parse_uploads(up), keep=("upload_id",)).select(
        "upload_id", "row_idx", *KNOWN_COLUMNS).collect()
    mine = {}
    for r in recs:
        mine.setdefault(r.upload_id, []).append(tuple(r)[1:])
    for row in up.dropDuplicates(["upload_id"]).select("upload_id", "content").collect():
        if not row.content.strip():
            assert row.upload_id not in mine
            continue
        expected = pandas_records(row.content)
        assert sorted(mine.get(row.upload_id, [])) == sorted(expected), row.upload_id
