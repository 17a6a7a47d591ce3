"""The dashboard's figures after every landed snapshot, against a plain replay."""

from __future__ import annotations

import datetime as dt
import math

from macrospark.catalog import stored_diets, uploads
from macrospark.operators.views import overview_kpis
from macrospark.plans.history import dashboard_states
from macrospark.plans.snapshots import diet_documents_per_upload
from macrospark.schema import DIET_DOC_SCHEMA, UPLOAD_SCHEMA

HEADER = "Diet_type,Cuisine_type,Protein(g),Carbs(g),Fat(g)\n"


def replay(landed, per_upload, stored):
    state = {r.diet_type: r for r in stored}
    for upload, at in sorted(landed.items(), key=lambda x: (x[1], x[0])):
        docs = [r for r in per_upload if r.upload_id == upload]
        if docs:
            state |= {r.diet_type: r for r in docs}
            best = lambda f, sign: min(((sign * r[f], r.diet_type) for r in state.values()
                                        if r[f] is not None and not math.isnan(r[f])), default=(0, None))[1]
            yield (upload, at, sum(r.recipe_count for r in state.values()), best("avg_protein_g", -1),
                   best("avg_carbs_g", 1), len(state))


def check(ups, stored):
    landed = {r.upload_id: r.landed_at for r in ups.select("upload_id", "landed_at").collect()}
    got = sorted(map(tuple, dashboard_states(ups, stored).collect()))
    assert got == sorted(replay(landed, diet_documents_per_upload(ups).collect(), stored.collect()))
    return got


def test_figures_of_landed_tables(spark, odd_dir):
    assert check(uploads(spark, odd_dir), stored_diets(spark, odd_dir))


def test_several_uploads_a_day_gaps_and_late_notifications(spark):
    # Made-up snapshots; the last one repeats a notification.
    texts = [(5, 20, 9, "keto,x,50,1,1\ndash,x,5,5,5\n"), (1, 1, 8, "keto,x,10,20,1\n"), (2, 1, 9, "vegan,x,10,,1\n"),
             (3, 1, 9, ""), (4, 7, 0, "keto,x,,,\n"), (4, 7, 0, "keto,x,,,\n")]
    ups = spark.createDataFrame([(i, f"f{i}", dt.datetime(2026, 3, day, hour), 1, HEADER + text)
                                 for i, day, hour, text in texts], UPLOAD_SCHEMA)
    old = spark.createDataFrame([("paleo", "paleo", 10.0, 2.0, 3.0, 4, True, "t", "s")], DIET_DOC_SCHEMA)
    got = check(ups, old)
    assert [r[0] for r in got] == [1, 2, 4, 5] and got[-1][2:] == (7, "keto", "keto", 4)
    assert check(ups, old.limit(0))
    assert dashboard_states(ups.limit(0), old).count() == 0


def test_the_last_state_is_the_overview_of_the_collection(spark):
    stored = spark.createDataFrame([("a", "a", 1.0, 2.0, 3.0, 4, True, "t", "s")], DIET_DOC_SCHEMA)
    up = spark.createDataFrame([(1, "f", dt.datetime(2026, 3, 1), 1, HEADER + "a,x,7,7,7\n")], UPLOAD_SCHEMA)
    docs = diet_documents_per_upload(up)
    assert tuple(dashboard_states(up, stored).first())[2:] == tuple(overview_kpis(docs).first())
