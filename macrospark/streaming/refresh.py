"""Refresh the stored collections as CSV snapshots land.

Snapshots arrive as CSV files in a landing zone, or as upload notifications that
carry the file's text. The stream drops repeated notifications of an upload with
a stateful ``dropDuplicates`` and hands each micro-batch to ``foreachBatch``. For
every upload in the batch, alone, it validates the headers, cleans and imputes
the rows, and builds diet and recipe documents.

Documents carry the landing time of their file, and the later landing wins for
the same id, whatever the order in which files arrive or are read. Every upload
writes the documents it changes as a version of each collection of its own, in the
order of landing; one job writes and commits those of a batch. Uploads are numbered
through all batches, so a batch replayed after a restart finds its versions and
changes nothing. Rejected files write no version. Each batch also writes a summary
row per upload, applied or rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macrospark.operators.clean import impute_macros
from macrospark.operators.documents import diet_documents, recipe_documents
from macrospark.plans.snapshots import SCOPE, utc_iso_seconds, valid_records
from macrospark.session import CacheScope, tasks_by_cores
from macrospark.schema import (DIET_DOC_COLUMNS, DIET_DOC_SCHEMA, RECIPE_DOC_COLUMNS,
                               RECIPE_DOC_SCHEMA, UPLOAD_SCHEMA)
from macrospark.sources.files import landed_files
from macrospark.sources.store import VERSION, DocumentCollection
from macrospark.sources.uploads import missing_columns, parse_uploads

SUMMARY_COLUMNS = ["upload_id", "file_name", "status", "missing", "total_recipes",
                   "highest_protein_diet", "documents_written", "recipe_documents_written",
                   "generated_at"]


# Batches after which the collections are written in full once, so that readers
# never have many changes to lay over each other.
COMPACT_EVERY = 50


@dataclass
class RefreshStream:
    """Where the streaming refresh keeps its state and output."""
    landing_dir: str
    checkpoint_dir: str
    store_root: str
    initial_diets: str | None
    initial_recipes: str | None
    source_prefix: str = "blob://raw-recipes/"
    # Files in a micro-batch. A batch takes about the same time for one as for many.
    max_files_per_trigger: int = 1
    # "csv": the files themselves, see ``landed_files``; "parquet": notifications.
    landing_format: str = "parquet"

    def diets(self, spark: SparkSession) -> DocumentCollection:
        return DocumentCollection(spark, f"{self.store_root}/diets", self.initial_diets,
                                  DIET_DOC_SCHEMA)

    def recipes(self, spark: SparkSession) -> DocumentCollection:
        return DocumentCollection(spark, f"{self.store_root}/recipes", self.initial_recipes,
                                  RECIPE_DOC_SCHEMA, partition_by="diet_type")

    def summaries_path(self) -> str:
        return f"{self.store_root}/summaries"


def numbered(conf: RefreshStream, summaries: DataFrame, batch_id: int) -> DataFrame:
    """``summaries`` of a batch with the version each upload writes: uploads count on
    from earlier batches in the order of landing, the rejected ones last."""
    before = 0
    if batch_id:
        earlier = summaries.sparkSession.read.schema("version long, batch long").parquet(conf.summaries_path())
        # A batch without uploads takes a number, too.
        last = F.max(F.greatest("version", F.col("batch") + 1))
        before = earlier.where(F.col("batch") < batch_id).agg(last).first()[0] or batch_id
    # One short row for each file of the batch.
    turn = F.row_number().over(Window.orderBy(F.col("status") != "ok", "landed_at", "upload_id"))
    return summaries.withColumn("version", turn.cast("long") + before)


def batch_outputs(batch: DataFrame, source_prefix: str, cache: CacheScope):
    """Summaries, diet documents and recipe documents of one batch of uploads.

    The parsed uploads, cleaned records and both document sets are cached in
    ``cache`` for the batch, so each is computed once for the three writes.
    """
    # The stream has already dropped repeated notifications.
    parsed = cache.keep(parse_uploads(batch, distinct=True))
    meta = parsed.select(
        "upload_id", "file_name", "landed_at",
        utc_iso_seconds(F.col("landed_at")).alias("generated_at"),
        F.concat(F.lit(source_prefix), F.col("file_name")).alias("source"),
        missing_columns(F.col("mapped")).alias("missing"),
        F.size("records").cast("long").alias("n_records"))
    cleaned = cache.keep(valid_records(parsed))

    diet_docs = diet_documents(cleaned, F.lit(None).cast("string"), F.lit(None).cast("string"),
                               scope=SCOPE).drop("generated_at", "source")
    diet_docs = cache.keep(diet_docs.join(
        meta.select("upload_id", "landed_at", "generated_at", "source"), on="upload_id", how="inner"))

    imputed = impute_macros(cleaned, scope=SCOPE)
    recipe_docs = recipe_documents(imputed, F.lit(None).cast("string"),
                                   F.lit(None).cast("string"),
                                   has_name=F.col("has_recipe_name"),
                                   has_cuisine=F.col("has_cuisine_type"), scope=SCOPE)
    recipe_docs = cache.keep(recipe_docs.drop("generated_at", "source").join(
        meta.select("upload_id", "landed_at", "generated_at", "source"), on="upload_id",
        how="inner"))

    per_upload = diet_docs.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("documents_written"),
        F.min(F.when(F.col("is_highest_protein"), F.col("diet_type"))).alias("highest_protein_diet"))
    ok = F.size("missing") == 0
    summaries = meta.join(per_upload, on="upload_id", how="left").select(
        "upload_id", "file_name",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        "missing",
        F.when(ok, F.col("n_records")).alias("total_recipes"),
        F.when(ok, F.col("highest_protein_diet")).alias("highest_protein_diet"),
        F.when(ok, F.coalesce(F.col("documents_written"), F.lit(0))).cast("long")
        .alias("documents_written"),
        F.when(ok, F.col("n_records")).alias("recipe_documents_written"),
        "generated_at", "landed_at")
    return summaries, diet_docs, recipe_docs


def apply_batch(conf: RefreshStream, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch; what it has committed already stays as it is."""
    spark = batch.sparkSession
    cache = CacheScope()
    try:
        summaries, diet_docs, recipe_docs = batch_outputs(batch, conf.source_prefix, cache)
        path = f"{conf.summaries_path()}/batch={batch_id}"
        summaries = numbered(conf, summaries, batch_id)
        summaries.write.mode("overwrite").parquet(path)
        applied = spark.read.schema(summaries.schema).parquet(path).where("status = 'ok'").select(
            "upload_id", F.col("version").alias(VERSION))
        first, last = applied.agg(F.min(VERSION), F.max(VERSION)).first()
        if first is None:
            return
        landed = F.struct(F.col("landed_at").alias("at"), "upload_id")
        for collection, docs in ((conf.diets(spark), diet_docs), (conf.recipes(spark), recipe_docs)):
            collection.upsert_in_turn(docs.join(applied, "upload_id"), first, last, landed)
            if (batch_id + 1) % COMPACT_EVERY == 0:
                collection.compact()
    finally:
        cache.release()


def notifications(spark: SparkSession, conf: RefreshStream) -> DataFrame:
    """The stream of uploads, each once, however often it was notified."""
    # Every landed file counts, however old it is.
    reader = spark.readStream.options(maxFilesPerTrigger=conf.max_files_per_trigger, maxFileAge="36500d")
    if conf.landing_format == "csv":
        landed = landed_files(reader, conf.landing_dir)
    else:
        landed = reader.schema(UPLOAD_SCHEMA).option("recursiveFileLookup", "true").parquet(conf.landing_dir)
    return landed.dropDuplicates(["upload_id"])


def run_refresh_stream(spark: SparkSession, conf: RefreshStream, timeout_s: float | None = None):
    """Process every landed notification not yet applied, then stop.

    Resumes from ``conf.checkpoint_dir``: notifications already applied are
    neither re-read nor re-applied.
    """
    with tasks_by_cores(spark):
        query = (notifications(spark, conf).writeStream
                 .foreachBatch(lambda df, bid: apply_batch(conf, df, bid))
                 .option("checkpointLocation", conf.checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


def final_diets(spark: SparkSession, conf: RefreshStream) -> DataFrame:
    return conf.diets(spark).read().select(*DIET_DOC_COLUMNS)


def final_recipes(spark: SparkSession, conf: RefreshStream) -> DataFrame:
    return conf.recipes(spark).read().select(*RECIPE_DOC_COLUMNS)


def all_summaries(spark: SparkSession, conf: RefreshStream) -> DataFrame:
    """Every upload's summary; an upload seen in a replayed batch counts once."""
    s = spark.read.parquet(conf.summaries_path())
    w = Window.partitionBy("upload_id").orderBy(F.col("batch").desc())
    return s.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*SUMMARY_COLUMNS)


def stored_per_diet(spark: SparkSession, conf: RefreshStream) -> DataFrame:
    """Every diet found in either collection: its diet document's fields (null if
    it has none) and stored_recipes, the number of its recipe documents."""
    counts = final_recipes(spark, conf).groupBy("diet_type").agg(F.count(F.lit(1)).alias("stored_recipes"))
    joined = final_diets(spark, conf).drop("id").join(counts, "diet_type", "full")
    return joined.withColumn("stored_recipes", F.coalesce("stored_recipes", F.lit(0)).cast("long"))
