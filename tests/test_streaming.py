"""The streaming refresh: snapshots applied one at a time, restarts resume
from the checkpoint, and the result equals applying the snapshots in batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from macrospark.schema import UPLOAD_SCHEMA
from macrospark.streaming.refresh import (RefreshStream, all_summaries, apply_batch, final_diets,
                                          final_recipes, run_refresh_stream)

# Made-up snapshots for the test.
SNAP1 = ("Diet_type,Recipe_name,Cuisine_type,Protein(g),Carbs(g),Fat(g)\n"
         " Keto ,Egg Bowl,French,10,0,20\nketo,100% Beef_Stew,american,30,4,40\n"
         "KETO,Tuna BOWL, french,oops,8,\nvegan,Bean Soup,indian,8,50,0\n"
         "vegan,Tofu Wrap,chinese,8,70,10\npaleo,Roast,british,,10,15\n")
SNAP2 = "Diet_type,Recipe_name,Cuisine_type,Protein(g),Carbs(g),Fat(g)\nvegan,Seitan Pie,british,50,10,5\n"
BAD = "Diet type,Cuisine_type,Protein(g),Carbs(g),Fat(g)\nvegan,x,1,2,3\n"


def land(spark, folder, upload_id, day, content, seq):
    row = [(upload_id, f"landing/recipes_{upload_id}.csv", dt.datetime(2026, 3, day, 10, 0, 0),
            len(content), content)]
    path = f"{folder}/n{seq:04d}"
    spark.createDataFrame(row, UPLOAD_SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_600_000_000 + seq, 1_600_000_000 + seq))


def conf(root):
    return RefreshStream(landing_dir=f"{root}/landing", checkpoint_dir=f"{root}/ckpt",
                         store_root=f"{root}/store", initial_diets=None, initial_recipes=None)


def test_restart_equals_one_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    c = conf(root)
    land(spark, c.landing_dir, 1, 1, SNAP1, 1)
    run_refresh_stream(spark, c)
    after_one = {r.id: r for r in final_diets(spark, c).collect()}
    assert after_one["keto"].is_highest_protein and after_one["paleo"].avg_protein_g == 15.2
    # Stop, land more (a repeated notification, a rejected file, a new snapshot), restart.
    land(spark, c.landing_dir, 1, 1, SNAP1, 2)
    land(spark, c.landing_dir, 3, 2, BAD, 3)
    land(spark, c.landing_dir, 2, 3, SNAP2, 4)
    run_refresh_stream(spark, c)
    diets = {r.id: r for r in final_diets(spark, c).collect()}
    assert set(diets) == {"keto", "paleo", "vegan"}
    assert (diets["vegan"].avg_protein_g, diets["vegan"].recipe_count) == (50.0, 1)
    assert diets["vegan"].is_highest_protein and diets["keto"].is_highest_protein
    assert diets["vegan"].generated_at == "2026-03-03T10:00:00+00:00"
    assert diets["vegan"].source == "blob://raw-recipes/landing/recipes_2.csv"
    recipes = {r.id for r in final_recipes(spark, c).collect()}
    assert recipes == {"keto-0", "keto-1", "keto-2", "vegan-3", "vegan-4", "paleo-5", "vegan-0"}
    summaries = {r.upload_id: r for r in all_summaries(spark, c).collect()}
    assert summaries[3].status == "rejected" and summaries[3].missing == ["diet_type"]
    assert summaries[1].status == "ok" and summaries[1].total_recipes == 6
    assert summaries[1].documents_written == 3 and summaries[1].highest_protein_diet == "keto"
    # One committed version per applied batch; the repeated notification added none.
    versions = c.diets(spark).committed_versions()

    # Running again applies nothing new.
    run_refresh_stream(spark, c)
    assert c.diets(spark).committed_versions() == versions
    assert {r.id: r for r in final_diets(spark, c).collect()} == diets

    # The same notifications in a single run give the same collections.
    root2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    c2 = conf(root2)
    for seq, (uid, day, content) in enumerate([(1, 1, SNAP1), (1, 1, SNAP1), (3, 2, BAD),
                                               (2, 3, SNAP2)], start=1):
        land(spark, c2.landing_dir, uid, day, content, seq)
    run_refresh_stream(spark, c2)
    assert {r.id: r for r in final_diets(spark, c2).collect()} == diets
    assert {r.id for r in final_recipes(spark, c2).collect()} == recipes


def landed_together(spark):
    """A collection refreshed by four made-up snapshots that land in one batch."""
    c = conf(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    c.max_files_per_trigger = 10
    for seq, (uid, day, content) in enumerate([(4, 4, SNAP1), (2, 2, SNAP2), (3, 3, BAD), (1, 1, SNAP1)], start=1):
        land(spark, c.landing_dir, uid, day, content, seq)
    run_refresh_stream(spark, c)
    return c


def test_each_upload_of_a_batch_writes_its_own_version_of_the_diets(spark):
    c = landed_together(spark)
    diets = c.diets(spark)
    assert diets.committed_versions() == [1, 2, 3]

    def vegan(version):
        return [(r.avg_protein_g, r.generated_at[:10]) for r in diets.read(version).where("id = 'vegan'").collect()]

    assert [vegan(v) for v in range(4)] == [[], [(8.0, "2026-03-01")], [(50.0, "2026-03-02")], [(8.0, "2026-03-04")]]
    # A batch that is repeated after a restart finds its versions.
    apply_batch(c, spark.read.schema(UPLOAD_SCHEMA).parquet(f"{c.landing_dir}/*"), 0)
    assert diets.committed_versions() == [1, 2, 3]
    land(spark, c.landing_dir, 5, 5, SNAP2, 5)
    run_refresh_stream(spark, c)
    # The rejected upload took a number.
    assert diets.committed_versions() == [1, 2, 3, 5] and vegan(5) == [(50.0, "2026-03-05")]


def test_each_upload_of_a_batch_writes_its_own_version_of_the_recipes(spark):
    recipes = landed_together(spark).recipes(spark)
    assert recipes.committed_versions() == [1, 2, 3]
    days = [{r.id: r.generated_at[8:10] for r in recipes.read(v).where("diet_type = 'vegan'").collect()}
            for v in (1, 2, 3)]
    assert days == [{"vegan-3": "01", "vegan-4": "01"}, {"vegan-0": "02", "vegan-3": "01", "vegan-4": "01"},
                    {"vegan-0": "02", "vegan-3": "04", "vegan-4": "04"}]


def test_summaries_name_the_version_of_each_upload(spark):
    c = landed_together(spark)
    rows = spark.read.parquet(c.summaries_path()).select("upload_id", "status", "version").collect()
    assert {tuple(r) for r in rows} == {(1, "ok", 1), (2, "ok", 2), (4, "ok", 3), (3, "rejected", 4)}
    assert all_summaries(spark, c).count() == 4


def test_stream_shuffles_by_no_more_tasks_than_cores(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    c = conf(root)
    land(spark, c.landing_dir, 1, 1, SNAP1, 1)
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    try:
        run_refresh_stream(spark, c)
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, before)
    # The state of repeated notifications has a folder for each partition.
    partitions = [p for p in os.listdir(f"{c.checkpoint_dir}/state/0") if p.isdigit()]
    assert 0 < len(partitions) <= spark.sparkContext.defaultParallelism
    assert len(final_recipes(spark, c).collect()) == 6
