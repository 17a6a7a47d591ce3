"""Notices of licenses that resemble one another."""

from macrospark.llm import licenses


def test_every_notice_is_told_from_similar_ones(spark):
    rows = [(i, f"a b c d e f {wording} g h i j k l") for i, (_, wording) in enumerate(licenses.NOTICES)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [
        (i, name) for i, (name, _) in enumerate(licenses.NOTICES)]
    assert {"LGPL-2.1", "AGPL-3.0", "ISC", "Unlicense", "EPL-2.0", "Zlib", "CC0-1.0", "CC-BY-SA-4.0"} <= {
        name for name, _ in licenses.NOTICES}
