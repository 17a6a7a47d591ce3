"""The text operators applied to the tables of a folder.

Every job takes the session and the folder that holds ``documents.parquet``,
``pages.parquet``, ``benchmark.parquet``, ``labels.parquet`` and
``embeddings.parquet`` and covers its table whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrospark.llm import (centroids, compression, decontaminate, licenses, lines, mixing, pages, pii,
                            quality, secrets, simhash, substrings, whitening)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))


def _count(spans: Column, kind: str) -> Column:
    return F.size(_of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    out = pages.extract_main_text(_table(spark, tables_dir, "pages"))
    return out.withColumn("n_chars", F.length("text").cast("long"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly, and the line
    that stays for it."""
    return lines.repeated_lines(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash of every document as 16 hexadecimal digits, and its group of
    near-duplicates."""
    out = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return out.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that documents hold, and where."""
    return licenses.find_licenses(_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document; each source is an owner, each document a
    repository. The digest covers the spans of the first three kinds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    found = secrets.scan_secrets(docs, repository="doc_id", owner="source")
    spans, main = F.col("secrets"), ("assign", "access", "hex")
    return found.select("doc_id", *[_count(spans, k) for k in main],
                        F.sha2(secrets.listed(_of_kinds(spans, main)), 256).alias("base_sha256"),
                        secrets.listed(spans).alias("spans"), "n_live", "n_examples")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left."""
    out = substrings.cut_repeats(_table(spark, tables_dir, "documents"))
    return out.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold benchmark items, and where."""
    return decontaminate.find_leaks(_table(spark, tables_dir, "documents"),
                                    _table(spark, tables_dir, "benchmark"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    judged = quality.judge(docs, measures=True, keep_text=False)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & F.col("passes")}).drop("passes")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes."""
    taken = mixing.words_taken(mixing.mix_sources(_table(spark, tables_dir, "documents")))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document. The digest covers the first four kinds."""
    found = pii.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    spans, main = F.col("pii"), ("email", "ip", "card", "phone")
    return found.select("doc_id", *[_count(spans, k) for k in main],
                        F.sha2(pii.listed(_of_kinds(spans, main)), 256).alias("base_sha256"),
                        pii.listed(spans).alias("spans"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is a good one. Labels of a fifth of all doc_ids
    are held out, so that the scores there can be judged."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = compression.fit(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's values on the eight largest principal components, scaled
    to variance one. ``deviation`` is null where a long cannot hold it."""
    found = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    if found is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    values = found.rows.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation")
    explained = F.array(*[F.lit(v) for v in found.explained])
    return values.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(found.size).cast("long").alias("n"),
                         F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
                         F.get(explained, F.col("at")).alias("explained"),
                         F.lit(found.identity_error).alias("identity_error"))


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding after five rounds over 40 centroids, with a
    digest of its final centroid."""
    found = centroids.cluster(_table(spark, tables_dir, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
