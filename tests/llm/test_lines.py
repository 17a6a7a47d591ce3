"""Lines that differ in a single character."""

from macrospark.llm import lines


def test_lines_that_differ_in_one_character_repeat(spark, chance):
    rows = []
    for k, size in enumerate((52, 60, 80, 100)):
        line = "".join(chance.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(size))
        rows += [(2 * k, line), (2 * k + 1, f"{line[:size // 2]}7{line[size // 2 + 1:]}")]
    found = lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.kept_doc_id) for r in found} == {(2 * k + 1, 2 * k) for k in range(4)}
