"""Quality rules on texts in several scripts."""

from macrospark.llm import quality


def test_capitals_count_among_latin_letters_only(spark):
    # Made-up sentences.
    russian = " ".join(f"слово{i} идёт через USB" if i == 3 else f"слово{i} идёт" for i in range(40))
    korean = " ".join(f"단어{i} 간다" for i in range(40)) + " USB"
    german = " ".join(f"ÜBER{i} ALLE STRASSEN" for i in range(40))
    rows = [(1, russian), (2, korean), (3, german), (4, german.lower())]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
