"""Recipe search over the stored recipe collection: diet filter, literal
name search, id lookup, paging, and batch answering of logged requests.

Batch search avoids both a cross join of requests and documents and any
single-task window over a large match list:

* Requests collapse to distinct queries (diet, term).
* Documents are cut into id ranges of bounded size. One pass over the names
  counts the matches of all queries in each range, so that running totals tell
  which range holds a position.
* Only the ranges that a requested page reaches into are read again. Each walks
  its names in id order and returns the documents at the requested positions.
  Pages that many requests ask for are looked up once; matches are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrospark.functions import strip_ws, unicode_lower
from macrospark.functions.text import WHITESPACE_CHARS
from macrospark.operators.terms import TermFinder, count_matches, term_hashes
from macrospark.session import CacheScope, ensure_checkpoint_dir, join_small

DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100
# The largest value of the paging columns.
LARGEST_LONG = 2 ** 63 - 1
INT_TEXT_PATTERN = r"^[+-]?[0-9]+(_[0-9]+)*$"
# Different pages that one task looks up in an id range.
MAX_WINDOWS = 20_000
# Upper bound on the number of id ranges of the index.
MAX_BUCKETS = 100_000


# ---------------------------------------------------------------- arguments

def normalize_arg(value: str | None) -> str:
    """A filter argument as the API reads it: stripped, lower-cased; '' means none."""
    if value is None:
        return ""
    return value.strip(WHITESPACE_CHARS).lower()


def parse_int_arg(text: str | None, default: int) -> int:
    """An integer paging argument: white space, a sign, digits and single
    underscores between digits; other text raises ValueError."""
    if text is None:
        return default
    import re
    t = text.strip(WHITESPACE_CHARS)
    if not re.fullmatch(INT_TEXT_PATTERN, t):
        raise ValueError(f"not an integer: {text!r}")
    return int(t)


def clamp_paging(page: int, page_size: int) -> tuple[int, int]:
    return max(page, 1), min(max(page_size, 1), MAX_PAGE_SIZE)


def int_arg_column(c, default: int):
    """(valid, value) columns for an integer paging argument; null text means
    ``default``. Values too large for a long saturate at the largest one."""
    t = strip_ws(F.col(c))
    ok = t.rlike(INT_TEXT_PATTERN)
    digits = F.ltrim(F.regexp_replace(t, r"[+_-]", ""), F.lit("0"))
    magnitude = F.when(F.length(digits) == 0, F.lit(0)) \
        .otherwise(F.coalesce(digits.try_cast("long"), F.lit(LARGEST_LONG)))
    value = F.when(t.startswith("-"), -magnitude).otherwise(magnitude)
    valid = F.col(c).isNull() | ok
    return valid, F.when(F.col(c).isNull(), F.lit(default)).when(ok, value)


# ------------------------------------------------------- single-call search

def filter_by_diet(docs: DataFrame, diet: str | None) -> DataFrame:
    """Documents of one diet; the argument is stripped and lower-cased and an
    empty or null argument selects every document."""
    d = normalize_arg(diet)
    return docs if d == "" else docs.where(F.col("diet_type") == F.lit(d))


def search_by_name(docs: DataFrame, term: str | None) -> DataFrame:
    """Documents whose lower-case name contains the term literally ('%' and '_'
    are ordinary characters); an empty or null term matches everything."""
    t = normalize_arg(term)
    return docs if t == "" else docs.where(F.col("recipe_name_lower").contains(F.lit(t)))


def lookup_by_id(docs: DataFrame, doc_id: str) -> DataFrame:
    """The document with exactly this id (case-sensitive, untrimmed), if any."""
    return docs.where(F.col("id") == F.lit(doc_id)).limit(1)


# ---------------------------------------------------------------- the index

@dataclass
class RecipeIndex:
    """Documents cut into id ranges ("buckets"), with per-range positions.

    ``docs`` holds id, diet_type, recipe_name_lower and bucket. Buckets are
    consecutive id ranges of about ``rows_per_bucket`` documents, fixed by a
    checkpoint so every later use sees the same ranges.
    """
    docs: DataFrame
    n_buckets: int


def build_index(docs: DataFrame, rows_per_bucket: int = 1 << 14) -> RecipeIndex:
    slim = docs.select("id", "diet_type", "recipe_name_lower")
    n = slim.count()
    nb = min(max(1, -(-n // rows_per_bucket)), MAX_BUCKETS)
    ranged = slim.repartitionByRange(nb, "id").withColumn("bucket", F.spark_partition_id())
    ensure_checkpoint_dir(docs.sparkSession)
    return RecipeIndex(ranged.checkpoint(eager=True), nb)


def fresh(df: DataFrame) -> DataFrame:
    """The same rows under new column identities.

    Several joins below combine two tables derived from the same index; giving
    one side fresh identities keeps Spark from resolving a join key against
    the wrong side of such a self-join.
    """
    return df.select(*[F.col(f"`{c}`").alias(c) for c in df.columns])


# -------------------------------------------------------------- batch pages

def documents_at(docs: pa.Table, windows: pa.Table) -> pa.Table:
    """The documents of one id range at the positions that ``windows`` ask for:
    per query its matches before the range, and first and last place in it."""
    docs = docs.sort_by("id")
    diets, terms = (pc.unique(windows[c]) for c in ("diet", "term"))

    def known(values: pa.ChunkedArray, among: pa.Array) -> np.ndarray:
        """The number of each value among others, -1 for none."""
        return pc.fill_null(pc.index_in(values, among), -1).to_numpy().astype(np.int64)

    # Every match of a term, as its row and the number of the term.
    hits = [(np.arange(len(docs)), np.full(len(docs), known(pa.chunked_array([[""]]), terms)[0]))]
    finder = TermFinder(*term_hashes(terms.filter(pc.not_equal(terms, ""))))
    hits += [(found["row"].to_numpy(), known(found["term"], terms)) for found in finder.find(docs["recipe_name_lower"])]
    row, term = (np.concatenate(x) for x in zip(*hits))
    # It counts for the document's diet and for the empty one, which is no filter.
    own, every = known(docs["diet_type"], diets)[row], known(pa.chunked_array([[""]]), diets)[0]
    diet = np.concatenate([own, np.where(own == every, -1, every)])
    row, term = np.tile(row, 2), np.tile(term, 2)

    asked = known(windows["diet"], diets) * len(terms) + known(windows["term"], terms)
    query = diet * len(terms) + term
    on = (diet >= 0) & (term >= 0) & np.isin(query, asked)
    order = np.lexsort((row[on], query[on]))
    row, query = row[on][order], query[on][order]
    place = np.arange(len(row)) - np.searchsorted(query, query) + 1

    first, last, before = (windows[c].to_numpy() for c in ("first", "last", "before"))
    size = last - first + 1
    places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
    width = len(docs) + 1
    wanted = np.isin(query * width + place, np.repeat(asked, size) * width + places)
    row, query, place = row[wanted], query[wanted], place[wanted]
    queries, at = np.unique(asked, return_index=True)
    return pa.table([diets.take(pa.array(query // len(terms))), terms.take(pa.array(query % len(terms))),
                     pa.array(before[at][np.searchsorted(queries, query)] + place), docs["id"].take(pa.array(row))],
                    names=["diet", "term", "position", "id"])


def answer_queries(index: RecipeIndex, requests: DataFrame) -> DataFrame:
    """Page rows for normalized requests.

    ``requests`` has request_id, diet, term (normalized, '' for none), page and
    page_size (clamped). Returns request_id, page, page_size, total_count,
    total_pages, position and id: one row per returned document, or one row
    with null position and id for an empty page.
    """
    queries = requests.select("diet", "term").distinct()
    names = fresh(index.docs).withColumnRenamed("diet_type", "diet")

    # Matches of each query in each id range. The empty diet is no filter, not a label.
    found = count_matches(names, queries.select("term").where("term <> ''").distinct(), "diet", "bucket")
    every = names.groupBy("diet", "bucket").agg(F.count(F.lit(1)).alias("match_count"))
    counts = (found.unionByName(every.withColumn("term", F.lit("")))
              .withColumn("diet", F.explode(F.array_distinct(F.array(F.lit(""), "diet"))))
              .groupBy("diet", "term", "bucket").agg(F.sum("match_count").alias("cnt"))
              .join(queries, ["diet", "term"], "left_semi").checkpoint())

    # The window per query spans at most one row per range.
    upto = F.sum("cnt").over(Window.partitionBy("diet", "term").orderBy("bucket"))
    starts = counts.withColumn("before", upto - F.col("cnt"))
    totals = fresh(counts).groupBy("diet", "term").agg(F.sum("cnt").alias("total_count"))

    # Per-query tables are bounded by the number of distinct queries, so they
    # are broadcast when their measured size allows.
    req = join_small(requests, totals, on=["diet", "term"], how="left").withColumn(
        "total_count", F.coalesce(F.col("total_count"), F.lit(0)).cast("long"))
    req = req.withColumn("total_pages", F.greatest(
        F.ceil(F.col("total_count") / F.col("page_size")), F.lit(1)).cast("long"))
    # All pages past the end are alike, so the first of them stands for any.
    reached = F.least(F.col("page"), F.col("total_pages") + 1)
    req = req.withColumns({
        "lo": (reached - 1) * F.col("page_size") + 1,
        "hi": F.least(reached * F.col("page_size"), F.col("total_count")),
    })

    # The different pages, by the id ranges they reach into.
    live = req.where(F.col("lo") <= F.col("hi"))
    windows = (join_small(live.select("diet", "term", "lo", "hi").distinct(), starts, on=["diet", "term"], how="inner")
               .where((F.col("before") < F.col("hi")) & (F.col("before") + F.col("cnt") >= F.col("lo")))
               .select("bucket", "diet", "term", "before",
                       F.greatest(F.col("lo") - F.col("before"), F.lit(1)).alias("first"),
                       F.least(F.col("hi") - F.col("before"), "cnt").alias("last")))
    # Most first pages lie in the same few ranges, whose queries are dealt to several tasks.
    parts = windows.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / MAX_WINDOWS).alias("parts"))
    windows = join_small(windows, fresh(parts), on="bucket", how="inner").withColumn(
        "part", F.pmod(F.xxhash64("diet", "term"), F.col("parts")))
    reread = join_small(fresh(index.docs), fresh(parts), on="bucket", how="inner").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    ranked = (reread.groupBy("bucket", "part").cogroup(windows.groupBy("bucket", "part"))
              .applyInArrow(documents_at, "diet string, term string, position long, id string"))

    # Each request's positions, then the documents at them.
    meta = ["request_id", "page", "page_size", "total_count", "total_pages"]
    slots = live.select(*meta, "diet", "term", F.explode(F.sequence("lo", "hi")).alias("position"))
    hits = slots.join(ranked, on=["diet", "term", "position"], how="inner").select(*meta, "position", "id")
    empty = req.where(F.col("lo") > F.col("hi")).select(
        *meta, F.lit(None).cast("long").alias("position"), F.lit(None).cast("string").alias("id"))
    return hits.unionByName(empty)


def filter_arg(c: str) -> Column:
    """A logged filter argument as the API reads it; '' means no filter."""
    return F.coalesce(unicode_lower(strip_ws(c)), F.lit(""))


def search_demand(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """What users search for and how many documents answer it: one row for each
    different pair of diet and term, with its requests and the latest of them.

    Paging plays no part, so requests with unreadable paging count too.
    """
    logged = requests.where(F.col("route") == "recipes").dropDuplicates(["request_id"])
    demand = logged.groupBy(filter_arg("diet_type").alias("diet"), filter_arg("q").alias("term")).agg(
        F.count(F.lit(1)).alias("request_count"), F.max("requested_at").alias("last_requested_at"))
    every = docs.groupBy(F.col("diet_type").alias("diet"), F.lit("").alias("term")).agg(
        F.count(F.lit(1)).alias("match_count"))
    by_diet = docs.withColumnRenamed("diet_type", "diet")
    found = count_matches(by_diet, demand.select("term").where("term <> ''").distinct(), "diet").union(every)
    # The empty diet is no filter, not a label.
    anywhere = found.groupBy(F.lit("").alias("diet"), "term").agg(F.sum("match_count").alias("match_count"))
    counts = found.where("diet <> ''").union(anywhere)
    return demand.join(counts, ["diet", "term"], "left").withColumn(
        "match_count", F.coalesce("match_count", F.lit(0)).cast("long"))


def normalize_search_requests(requests: DataFrame) -> DataFrame:
    """Search requests (route 'recipes'), one per request_id, with normalized
    filters, parsed paging and a validity flag."""
    r = requests.where(F.col("route") == "recipes").dropDuplicates(["request_id"])
    page_ok, page = int_arg_column("page", 1)
    size_ok, size = int_arg_column("page_size", DEFAULT_PAGE_SIZE)
    return r.select(
        "request_id",
        (page_ok & size_ok).alias("valid"),
        filter_arg("diet_type").alias("diet"),
        filter_arg("q").alias("term"),
        F.greatest(page, F.lit(1)).cast("long").alias("page"),
        F.least(F.greatest(size, F.lit(1)), F.lit(MAX_PAGE_SIZE)).cast("long").alias("page_size"),
    )


def search_requests_batch(requests: DataFrame, docs: DataFrame, out_path: str,
                          rows_per_bucket: int = 1 << 14) -> DataFrame:
    """Answer every logged search: one row per request and returned document;
    invalid paging text gives one row with valid false and null fields.

    The answers are written to ``out_path`` (Parquet) and returned read back;
    only the normalized requests are cached while the answers are written.
    """
    spark = requests.sparkSession
    scope = CacheScope()
    try:
        norm = scope.keep(normalize_search_requests(requests))
        valid = norm.where(F.col("valid"))
        index = build_index(docs, rows_per_bucket)
        answered = answer_queries(index, valid).withColumn("valid", F.lit(True))
        invalid = norm.where(~F.col("valid")).select(
            "request_id", F.lit(False).alias("valid"),
            *[F.lit(None).cast("long").alias(c) for c in
              ["page", "page_size", "total_count", "total_pages", "position"]],
            F.lit(None).cast("string").alias("id"))
        cols = ["request_id", "valid", "page", "page_size", "total_count", "total_pages",
                "position", "id"]
        answered.select(*cols).unionByName(invalid.select(*cols)) \
            .write.mode("overwrite").parquet(out_path)
    finally:
        scope.release()
    return spark.read.parquet(out_path)


# Pages ending at or before this position are served by a bounded top-k.
SHALLOW_PAGE_LIMIT = 10_000
PAGE_SCHEMA = ("position bigint, id string, page bigint, page_size bigint, "
               "total_count bigint, total_pages bigint")


def search_page(docs: DataFrame, diet: str | None, term: str | None,
                page: str | None, page_size: str | None,
                rows_per_bucket: int = 1 << 14) -> DataFrame:
    """One page of the search API: position, id, page, page_size, total_count
    and total_pages, in position order. Unreadable paging text returns no rows.

    The filters reach the Parquet scan. A page ending within the first
    SHALLOW_PAGE_LIMIT matches is a top-k by id (each task keeps at most that
    many ids); deeper pages rank matches inside bounded id ranges instead.
    """
    spark = docs.sparkSession
    try:
        p = parse_int_arg(page, 1)
        s = parse_int_arg(page_size, DEFAULT_PAGE_SIZE)
    except ValueError:
        return spark.createDataFrame([], PAGE_SCHEMA)
    p, s = clamp_paging(min(p, LARGEST_LONG), s)
    d, t = normalize_arg(diet), normalize_arg(term)
    matches = search_by_name(filter_by_diet(docs, d), t).select("id")
    total = matches.count()
    pages = max(-(-total // s), 1)
    lo, hi = (p - 1) * s + 1, min(p * s, total)
    if lo > hi:
        return spark.createDataFrame([(None, None, p, s, total, pages)], PAGE_SCHEMA)
    if hi <= SHALLOW_PAGE_LIMIT:
        top = matches.orderBy("id").limit(hi)
        # At most SHALLOW_PAGE_LIMIT rows remain, so one ordered window is bounded.
        ranked = top.withColumn("position", F.row_number().over(Window.orderBy("id")).cast("long"))
        out = ranked.where(F.col("position") >= lo).select(
            "position", "id", F.lit(p).cast("long").alias("page"),
            F.lit(s).cast("long").alias("page_size"), F.lit(total).cast("long").alias("total_count"),
            F.lit(pages).cast("long").alias("total_pages"))
        return out.orderBy("position")
    req = spark.createDataFrame([(0, d, t, p, s)],
                                "request_id long, diet string, term string, page long, "
                                "page_size long")
    out = answer_queries(build_index(docs, rows_per_bucket), req)
    # One page holds at most MAX_PAGE_SIZE rows, so ordering it is trivial.
    return out.select("position", "id", "page", "page_size", "total_count",
                      "total_pages").orderBy("position")


def lookup_requests_batch(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Answer every logged lookup by exact id: found with the document's
    fields, or not found with nulls.

    A left join on id; documents are unique by id, so each request gets at most
    one match, and adaptive execution splits a hot requested id.
    """
    r = requests.where(F.col("route") == "recipes/{id}").dropDuplicates(["request_id"]) \
        .select("request_id", F.col("recipe_id").alias("id"))
    d = docs.select("id", "diet_type", "recipe_name", "cuisine_type",
                    "protein_g", "carbs_g", "fat_g").withColumn("_hit", F.lit(True))
    j = r.join(d, on="id", how="left")
    return j.select("request_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("found"),
                    F.when(F.col("_hit"), F.col("id")).alias("id"),
                    "diet_type", "recipe_name", "cuisine_type", "protein_g", "carbs_g", "fat_g")


__all__ = ["filter_by_diet", "search_by_name", "lookup_by_id", "search_page",
           "search_requests_batch", "lookup_requests_batch", "build_index",
           "answer_queries"]
