"""Columns that share a name with the operators' own, and values at the limits."""

from pyspark.sql import functions as F

from macrospark.llm import decontaminate, mixing, quality, secrets, simhash, substrings


def test_columns_of_any_name_keep_their_values(spark):
    text = " ".join(f"word{k}" for k in range(60))
    docs = spark.createDataFrame([(k, f"{text} {k * 'x '}", "s", f"kept {k}", f"leaked {k}", f"passes {k}", f"row {k}")
                                  for k in range(2)],
                                 "doc_id long, text string, source string, kept_id string, leaked string, "
                                 "passes string, row string")
    rows = sorted(docs.collect())
    items = spark.createDataFrame([(1, "no such words stand in any document")], "item_id long, text string")
    assert sorted(quality.keep_good(docs).collect()) == rows
    assert sorted(decontaminate.drop_leaks(docs, items).collect()) == rows
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and set(kept.collect()) <= set(rows)
    assert {r.row for r in secrets.scan_secrets(docs, "doc_id", "source").collect()} == {"row 0", "row 1"}


def test_private_keys_are_told_apart_by_what_follows_their_header(spark):
    # Made-up keys: four owners hold one of their own, and all of them the same example.
    def key(body):
        return f"-----BEGIN RSA PRIVATE KEY-----\nDEK-Info: AES-128-CBC,00\n{body}\n-----END RSA PRIVATE KEY-----\n"
    docs = spark.createDataFrame([(k, f"{key(f'MIIE{k}')} and {key('MIIExample')}", f"owner {k}") for k in range(4)],
                                 "doc_id long, text string, source string")
    for r in secrets.scan_secrets(docs, "doc_id", "source").collect():
        assert (r.n_live, r.n_examples) == (1, 1)
        assert [s.end - s.start for s in r.secrets if s.kind == "pem"] == [31, 31]


def test_blocks_of_very_large_sources_change_places_one_to_one(spark):
    n, some = 9_000_000_000_000, 10_000
    found = spark.range(n - some, n).select(mixing.moved(F.col("id"), F.lit(n), F.lit(-77)).alias("to"))
    assert found.agg(F.count_distinct("to"), F.min(F.col("to") >= 0), F.max("to") < n).first() == (some, True, True)
    assert sorted(r[0] for r in spark.range(97).select(mixing.moved(F.col("id"), F.lit(97), F.lit(5))).collect()) \
        == list(range(97))


def test_repeats_are_cut_from_documents_with_text_ids(spark):
    passage = "This passage of more than fifty characters stands in both documents."
    docs = spark.createDataFrame([("b", f"Second. {passage}"), ("a", passage)], "doc_id string, text string")
    assert {r.doc_id: bytes(r.kept).decode() for r in substrings.cut_repeats(docs).collect()} == {
        "a": passage, "b": "Second. "}
