"""The compression classifier on made-up texts: sentences are good, shouting is bad."""

from pyspark.sql import functions as F

from macrospark.llm import compression

WORDS = "river stone walks under bright morning window while seven quiet birds carry green letters home".split()


def text(chance, good, size):
    words = [chance.choice(WORDS) for _ in range(size)]
    return " ".join(words) + "." if good else " ".join(w.upper() + "!!$$" for w in words)


def tables(spark, chance, n):
    rows = [(i, text(chance, i % 4 > 0, chance.randint(30, 400)), "x", 0.5) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(n)] + [(1, None), (n + 5, 1)],
                                   "doc_id long, quality int")
    return docs, labels


def test_held_out_texts_get_the_right_side(spark, chance):
    docs, labels = tables(spark, chance, 400)
    model = compression.fit(docs, labels.where("doc_id % 5 > 0"))
    held = docs.where("doc_id % 5 = 0").select("doc_id", model.score(F.col("text")).alias("p")).collect()
    assert sum((r.p > 0.5) == (r.doc_id % 4 > 0) for r in held) >= 0.95 * len(held)


def test_odd_texts_and_few_labels(spark, chance, odd):
    docs, labels = tables(spark, chance, 12)
    model = compression.fit(docs.select("doc_id", "text").union(odd.select(F.col("doc_id") + 100, "text")), labels)
    scores = [r.p for r in odd.select(model.score(F.col("text")).alias("p")).collect()]
    assert len(scores) == odd.count() and all(0 <= p <= 1 for p in scores)
    assert scores[0] == scores[1]


def test_labels_of_one_kind_or_none(spark, chance):
    docs, labels = tables(spark, chance, 12)
    score = lambda few: docs.select(compression.fit(docs, few).score(F.col("text")).alias("p")).distinct().collect()
    assert [r.p for r in score(labels.where("quality = 1"))] == [1.0]
    assert [r.p for r in score(labels.where("quality > 1"))] == [0.5]
