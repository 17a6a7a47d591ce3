"""Mixing sources to target weights.

The documents of each source form one stream of words, packed into blocks of a
fixed length. A source's target says how many words the mix takes of it. Every
slot of the mix draws its output shard at random, so the counts of a source
over the shards are one multinomial draw of its exact total. Slots are mapped
through a pseudorandom permutation of the source's block indices, once per
round through the source, and joined with the blocks by index. The mix holds
the words themselves, with the white space behind each as it was.

Texts count in words; a null text has none, takes no part and is listed with
zero words. Null is a source like any other. Rows that repeat are separate
documents. All draws hash the seed with stable indices: reruns agree.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrospark.llm.shared import written

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"
# Large primes; one of them never divides a given number of blocks below 2^60.
STEPS = (1_618_033_999, 1_414_213_573)


class Mix(NamedTuple):
    """``documents``: every document with source_index, start (its first word's
    place in the source's stream, null if it has no words), size, source_size
    and target. ``pieces``: what each slot of the mix takes of a document:
    shard, place (sort key in the shard), source_index, source, start (tells
    documents of a source apart and orders the pieces of a slot), doc_id,
    first_word, words (their number) and text."""

    documents: DataFrame
    pieces: DataFrame


def source_targets(sizes: DataFrame, weights=(3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of each source: ``share`` of all words dealt out by weight,
    at most ``most`` times the source's size.

    Sources take the weights in turn, by name with null last. Where a target
    would exceed its limit, the excess goes to the others by weight; the level
    that balances all is found from running sums over the sources in order of
    limit per weight. The windows span one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((rank - 1) % len(weights) + 1).cast("int"))
    per = per.withColumn("source_index", rank).withColumn("weight", turn)
    limit = F.lit(most) * F.col("source_size")
    order = Window.orderBy(limit / F.col("weight"), "source_index")
    every = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.lit(share) * F.sum("source_size").over(every) - before) / after
    per = per.withColumn("level", F.when(limit / F.col("weight") > level, level))
    shared = F.col("weight") * F.max("level").over(every)
    return per.select("source", "source_index", "source_size",
                      F.least(limit, F.coalesce(shared, limit)).alias("target"))


def draw(seed: int, *parts: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), *parts)


def moved(index: Column, n: Column, shift: Column) -> Column:
    """The place of ``index`` in a permutation of 0 to ``n`` - 1 that depends on
    ``shift``. The products can exceed a long, so they are decimals."""
    step = F.when(n % STEPS[0] == 0, STEPS[1]).otherwise(STEPS[0]) % n
    return F.pmod(index.cast("decimal(19,0)") * step.cast("decimal(10,0)") + F.pmod(shift, n), n).cast("long")


def split_words(text: str | Column) -> Column:
    """The words of a text, each with the white space behind it."""
    return F.regexp_extract_all(text, F.lit(WORD_AND_SPACE), F.lit(0))


def joined(words: Column, first: Column, n: Column) -> Column:
    """The text of ``n`` words from the one with index ``first``."""
    return F.array_join(F.slice(words, (first + 1).cast("int"), n.cast("int")), "")


def mix_sources(docs: DataFrame, weights=(3, 1, 2), share: float = 1.5, most: float = 2.0,
                block_words: int = 1024, shard_slots: int = 4096, seed: int = 11,
                text: str = "text") -> Mix:
    """Mix ``docs`` (doc_id, source, text) to the target weights.

    Words taken of a source equal its target, rounded down; no document is
    taken more than ``most`` times, rounded up. Memory per task depends on
    ``block_words`` only: a source's stream is numbered in buckets of its
    documents, whose running totals are then added up.
    """
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    whole = F.col(text).cast("string")
    # Tells documents with one doc_id, or with none, apart by their texts.
    digest = F.xxhash64("doc_id", whole).alias("digest")
    sizes = written(docs.select("doc_id", "source", digest, size.alias("size")), "mix-sizes")
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    named = targets.withColumnRenamed("source", "name")

    buckets = max(1, sizes.count() // 50_000)
    full = (sizes.where("size > 0")
            .join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
            .withColumn("bucket", F.pmod(draw(seed, "digest"), F.lit(buckets))))
    inside = Window.partitionBy("source_index", "bucket").orderBy("doc_id", "size", "digest")
    earlier = Window.partitionBy("source_index").orderBy("bucket")
    offsets = (full.groupBy("source_index", "bucket").agg(F.sum("size").alias("words"))
               .select("source_index", "bucket",
                       (F.sum("words").over(earlier) - F.col("words")).alias("offset")))
    placed = (full.withColumn("upto", F.sum("size").over(
                  inside.rowsBetween(Window.unboundedPreceding, 0)))
              .join(offsets, ["source_index", "bucket"])
              .withColumn("start", F.col("offset") + F.col("upto") - F.col("size"))
              .select("doc_id", "source", "digest", "source_index", "start", "size", "source_size", "target"))
    placed = written(placed, "mix-documents")
    empty = (sizes.where("size = 0")
             .join(named, F.col("source").eqNullSafe(F.col("name"))).drop("name")
             .withColumn("start", F.lit(None).cast("long")).select(*placed.columns))

    block, length = F.col("block"), F.lit(block_words)
    numbers = F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))
    blocks = placed.withColumn("block", F.explode(numbers))

    def cut(words: Column) -> Column:
        """The document's share of each block it reaches into."""
        def share_of(k: Column) -> Column:
            begin = F.greatest(F.col("start"), k * length)
            n = F.least(F.col("start") + F.col("size"), (k + 1) * length) - begin
            first = begin - F.col("start")
            return F.struct(k.alias("block"), (begin - k * length).alias("at"), first.alias("first_word"),
                            n.alias("n"), joined(words, first, n).alias("text"))
        return F.transform(numbers, share_of)
    texts = docs.select(digest, size.alias("size"), whole.alias("text")).dropDuplicates(["digest", "size"])
    # As an element of an array, the words are split once and not for every block.
    pieces = (placed.join(texts, ["digest", "size"])
              .select("source_index", "source", "start", "doc_id",
                      F.explode(F.transform(F.array(split_words("text")), cut)[0]).alias("piece"))
              .select("source_index", "source", "start", "doc_id", "piece.*"))

    # One row for each block, from the document in which the block begins.
    rounds = F.floor(F.col("target") / F.col("source_size"))
    indices = (blocks.where(F.col("start") <= block * length)
               .withColumn("rounds", rounds)
               .withColumn("rest", F.floor("target") - F.col("rounds") * F.col("source_size"))
               .withColumn("last", F.expr(f"(source_size - 1) div {block_words}"))
               .withColumn("partial", F.col("rest") > block * length)
               .where("rounds > 0 or partial"))
    slots = indices.select(
        "source_index", "block", "last", "rest", "rounds",
        F.explode(F.sequence(F.lit(0).cast("long"), F.when(F.col("partial"), F.col("rounds"))
                             .otherwise(F.col("rounds") - 1))).alias("round"))
    # The last block may be short, so it keeps its index and the others change places.
    drawn = moved(block, F.col("last"), draw(seed, "source_index", "round"))
    taken = F.when(F.col("round") == F.col("rounds"),
                   F.least(length, F.col("rest") - block * length)).otherwise(length)
    number = F.struct("source_index", "round", "block")
    n_slots = targets.agg(F.sum(F.col("target") / block_words)).first()[0] or 0
    shards = max(1, round(n_slots / shard_slots))
    slots = slots.select(
        F.pmod(draw(seed + 1, number), F.lit(shards)).alias("shard"),
        draw(seed + 2, number).alias("place"), "source_index", taken.alias("taken"),
        F.when(block < F.col("last"), drawn).otherwise(block).alias("block"))

    words = F.least(F.col("n"), F.col("taken") - F.col("at"))
    part = F.when(F.col("words") < F.col("n"), joined(split_words("text"), F.lit(0), F.col("words")))
    mixed = (slots.join(pieces, ["source_index", "block"]).withColumn("words", words)
             .where("words > 0").withColumn("text", part.otherwise(F.col("text")))
             .select("shard", "place", "source_index", "source", "start", "doc_id", "first_word", "words", "text"))
    return Mix(placed.unionByName(empty).drop("digest"), mixed)


def words_taken(mix: Mix) -> DataFrame:
    """Every document with the number of its words in the mix's texts, repeats counted."""
    count = F.regexp_count("text", F.lit(WORD)).cast("long")
    taken = mix.pieces.groupBy("source_index", "start").agg(F.sum(count).alias("taken"))
    return (mix.documents.join(taken, ["source_index", "start"], "left")
            .withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))))
