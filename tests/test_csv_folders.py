"""Folders of CSV files: a header for each file, and files that land in any order.
All files are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from macrospark.streaming import refresh
from macrospark.streaming.refresh import (RefreshStream, all_summaries, final_diets, final_recipes,
                                          run_refresh_stream, stored_per_diet)

HEADER = "Diet_type,Cuisine_type,Protein(g),Carbs(g),Fat(g)\n"


def put(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write(text)


def test_the_later_landing_wins_whatever_arrives_first(spark):
    def landed(conf, day, number, text):
        put(conf.landing_dir, f"landed_at=2026-03-{day:02d}T101500.250000Z/upload_id={number}/in/r.csv", text)

    def run(*arrivals):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        conf = RefreshStream(f"{root}/landing", f"{root}/checkpoint", f"{root}/store", None, None,
                             landing_format="csv")
        for batch in arrivals:
            for file in batch:
                landed(conf, *file)
            run_refresh_stream(spark, conf)
        return conf

    old = (1, 1, HEADER + "keto,thai,1,1,1\nketo,thai,3,1,1\ndash,thai,9,9,9\n")
    bad = (2, 2, "Diet type\nketo\n")
    new = (3, 3, HEADER + "keto,thai,8,1,1\n")
    in_order, late = run([old, bad], [new]), run([new], [], [bad], [old])
    for conf in (in_order, late):
        assert {(r.id, r.avg_protein_g, r.generated_at, r.source) for r in final_diets(spark, conf).collect()} == {
            ("keto", 8.0, "2026-03-03T10:15:00+00:00", "blob://raw-recipes/in/r.csv"),
            ("dash", 9.0, "2026-03-01T10:15:00+00:00", "blob://raw-recipes/in/r.csv")}
        assert {(r.id, r.protein_g) for r in final_recipes(spark, conf).collect()} == {
            ("keto-0", 8.0), ("keto-1", 3.0), ("dash-2", 9.0)}
        assert {r.diet_type: r.stored_recipes for r in stored_per_diet(spark, conf).collect()} == {"keto": 2, "dash": 1}
        assert {r.upload_id: r.status for r in all_summaries(spark, conf).collect()} == {1: "ok", 2: "rejected", 3: "ok"}
    # The rejected file, alone in its batch, wrote no version.
    assert late.diets(spark).committed_versions() == [1, 3]


def test_a_stream_lists_many_folders_with_few_tasks(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf = RefreshStream(f"{root}/landing", f"{root}/checkpoint", f"{root}/store", None, None, landing_format="csv")
    put(conf.landing_dir, "landed_at=2026-03-01T101500.250000Z/upload_id=1/in/r.csv", HEADER)
    name, seen = "spark.sql.sources.parallelPartitionDiscovery.parallelism", []
    before = spark.conf.get(name)
    monkeypatch.setattr(refresh, "apply_batch", lambda _, batch, __: seen.append((batch.count(), spark.conf.get(name))))
    run_refresh_stream(spark, conf)
    assert seen == [(1, str(spark.sparkContext.defaultParallelism))] and spark.conf.get(name) == before
