"""A quality classifier that compares how well texts compress.

Two zstandard dictionaries are built, one from texts labelled good and one from
texts labelled bad. A text is compressed with both. What the good dictionary
saves over the bad one, per byte of text, is turned into a probability by an
isotonic regression on labelled texts that went into neither dictionary.
Dividing by the length of the text, not by a compressed size, leaves texts that
repeat themselves near zero: neither dictionary helps them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import written

# Texts are compressed in blocks of this many bytes, each with the dictionary at
# hand. In one piece, a long text would soon be its own dictionary.
BLOCK = 1000
LEVEL = 3
# With fewer texts of a label than this, the same ones train and calibrate.
FEW = 20


@dataclass(frozen=True)
class Classifier:
    """The two dictionaries, and the probability of a good text at some values of
    what the good one saves; between these it is interpolated."""

    bad: bytes
    good: bytes
    at: list[float]
    probability: list[float]

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is good. A null text counts as
        empty, and an empty one gets the score of a text that neither dictionary
        helps."""
        at, probability = self.at, self.probability

        @F.pandas_udf("double")
        def curve(x: pd.Series) -> pd.Series:
            return pd.Series(np.interp(x, at, probability))

        return curve(saved(text, self.bad, self.good))


def saved(text: Column, bad: bytes, good: bytes) -> Column:
    """Bytes that the good dictionary saves over the bad one, per byte of text."""
    def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        held = zstandard.ZstdCompressionDict(dictionary)
        held.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False)

    @F.pandas_udf("double")
    def measure(texts: pd.Series) -> pd.Series:
        with_bad, with_good = compressor(bad).compress, compressor(good).compress

        def one(data: bytes) -> float:
            blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
            return sum(len(with_bad(b)) - len(with_good(b)) for b in blocks) / max(1, len(data))

        return pd.Series([one(t.encode()) for t in texts], dtype=float)

    return measure(F.coalesce(text.cast("string"), F.lit("")))


def dictionary(blocks: list[bytes], size: int) -> bytes:
    """A dictionary of up to ``size`` bytes for texts like ``blocks``. Where there
    are too few blocks to train one, it is the blocks themselves."""
    try:
        return zstandard.train_dictionary(size, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 4000,
        blocks_per_class: int = 8000, dictionary_size: int = 200_000) -> Classifier:
    """Learn from documents whose ``label`` is 1 (good) or 0 (bad).

    Up to ``per_class`` documents of either label are taken by the hash of their
    doc_id. A quarter of them calibrate; of the others up to ``blocks_per_class``
    different blocks, spread over whole texts, build the dictionaries. These bounds hold for
    what the driver gets, too. Other labels, null ones included, teach nothing; a
    doc_id with both labels counts for both. Without texts of both labels, every
    score is the share of good ones (0.5 if there are none).
    """
    classes = [labels.where(F.col(label) == k).select("doc_id", F.lit(k).alias("good"))
               .orderBy(F.xxhash64("doc_id")).limit(per_class) for k in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text <> ''")
    sample = written(texts.join(F.broadcast(classes[0].union(classes[1])), "doc_id")
                     .withColumn("calibrates", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4)) == 0), "sample")
    count = {k: 0 for k in (0, 1)} | {r.good: r["count"] for r in sample.groupBy("good").count().collect()}
    if not count[0] or not count[1]:
        return Classifier(b"", b"", [0.0], [count[1] / (count[0] + count[1]) if any(count.values()) else 0.5])

    def blocks(good: int) -> list[bytes]:
        pieces = F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)))
        own = sample.where((F.col("good") == good) & (~F.col("calibrates") | F.lit(count[good] < FEW)))
        rows = own.select(pieces.alias("block")).distinct().orderBy(F.xxhash64("block"), "block")
        return [r.block.encode() for r in rows.limit(blocks_per_class).collect()]

    bad, good = (dictionary(blocks(k), dictionary_size) for k in (0, 1))
    measured = sample.select(F.col("good").cast("double").alias("label"), "calibrates",
                             saved(F.col("text"), bad, good).alias("features"))
    if min(count.values()) >= FEW:
        measured = measured.where("calibrates")
    curve = IsotonicRegression().fit(measured.drop("calibrates"))
    return Classifier(bad, good, curve.boundaries.toArray().tolist(), curve.predictions.toArray().tolist())
