"""Counting which names contain which search terms, for many terms at once.

All terms are looked for in one pass over the names, by hashes of the terms: a
task holds a few bytes for each, however long it is. What is found is read from
the name itself, so two texts with one hash are never taken for each other.
Matches are counted where they are found and never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Terms are looked for in blocks of about this many characters, which bounds the
# hashes that every task holds.
BLOCK_CHARS = 1 << 26
# Names are searched in groups of about this many bytes.
SLICE = 1 << 19
# Only places where a longer term begins with these bytes are followed further.
PREFIX = 32
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins; null is empty."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def term_hashes(terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size in bytes, hash, and hash of the first PREFIX bytes of each term."""
    data, offsets = _bytes(terms)
    sizes = np.diff(offsets)
    hashes, prefixes = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
    left = np.arange(len(sizes))
    for n in range(int(sizes.max(initial=0))):
        left = left[sizes[left] > n]
        hashes[left] = (hashes[left] + data[offsets[left] + n] + np.uint64(1)) * FACTOR
        if n < PREFIX:
            prefixes[left] = hashes[left]
    return sizes, hashes, prefixes


class HashSet:
    """A set of hashes. A table of their first bits answers most questions."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = min(max(len(self.hashes).bit_length() + 3, 8), 26)
        self.shift = np.uint64(64 - bits)
        self.table = np.zeros(1 << bits, bool)
        self.table[self.hashes >> self.shift] = True

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where ``hashes`` holds one of the set."""
        maybe = np.flatnonzero(self.table[hashes >> self.shift])
        at = np.searchsorted(self.hashes, hashes[maybe])
        return maybe[self.hashes[np.minimum(at, len(self.hashes) - 1)] == hashes[maybe]] if len(self.hashes) else maybe


class TermFinder:
    """Finds terms, given as ``term_hashes``, in texts."""

    def __init__(self, sizes: np.ndarray, hashes: np.ndarray, prefixes: np.ndarray):
        self.sizes = set(sizes.tolist())
        self.terms, self.longer = HashSet(hashes), HashSet(prefixes[sizes > PREFIX])

    def find(self, texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Table]:
        """row and term of every term in every text, each once."""
        data, offsets = _bytes(texts)
        first = 0
        while first < len(offsets) - 1:
            end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
            yield self._find(data, offsets[first:end + 1], first)
            first = end

    def _find(self, data: np.ndarray, offsets: np.ndarray, first: int) -> pa.Table:
        at = np.arange(offsets[0], offsets[-1])
        ends = np.repeat(offsets[1:], np.diff(offsets))
        hashes = np.zeros(len(at), np.uint64)
        starts, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in range(1, max(self.sizes, default=0) + 1):
            on = self.longer.places(hashes) if size == PREFIX + 1 else np.arange(len(at))
            on = on[at[on] + size <= ends[on]]
            if not len(on):
                break
            at, ends = at[on], ends[on]
            hashes = (hashes[on] + data[at + size - 1] + np.uint64(1)) * FACTOR
            if size in self.sizes:
                starts.append(at[self.terms.places(hashes)])
                sizes.append(np.full(len(starts[-1]), size))
        start, size = np.concatenate(starts), np.concatenate(sizes)
        cuts = np.append(0, np.cumsum(size))
        found = data[np.arange(cuts[-1]) + np.repeat(start - cuts[:-1], size)]
        term = pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(found))
        row = np.searchsorted(offsets, start, "right") - 1 + first
        return pa.table({"row": row, "term": term.cast(pa.string())}).group_by(["row", "term"]).aggregate([])


def _counted(docs: DataFrame, finder: TermFinder, by: tuple[str, ...]) -> DataFrame:
    schema = T.StructType([*docs.select(*by).schema.fields, T.StructField("term", T.StringType()),
                           T.StructField("matches", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in finder.find(batch.column(0)):
                groups = {c: batch.column(i + 1).take(found["row"]) for i, c in enumerate(by)}
                counts = pa.table({**groups, "term": found["term"]}).group_by([*by, "term"]).aggregate([([], "count_all")])
                yield from counts.select([*by, "term", "count_all"]).rename_columns(schema.names).to_batches()

    return docs.select("recipe_name_lower", *by).mapInArrow(run, schema)


def count_matches(docs: DataFrame, terms: DataFrame, *by: str) -> DataFrame:
    """Columns ``by``, term and match_count: how many documents of each group have
    a ``recipe_name_lower`` that contains the term literally. ``terms`` holds
    different, non-empty terms. Groups without a match have no row.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in term_hashes(batch.column(0))],
                                             names=["size", "hash", "prefix"])

    longest = docs.agg(F.max(F.length("recipe_name_lower"))).first()[0] or 0
    # A term longer than every name matches nothing.
    terms = terms.where(F.length("term") <= longest).select("term")
    chars = terms.agg(F.sum(F.length("term"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS)
    counts = docs.select(*by, F.lit("").alias("term"), F.lit(0).cast("long").alias("matches")).limit(0)
    for k in range(blocks):
        block = terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k)
        size, *hashes = block.mapInArrow(hashed, "size long, hash long, prefix long").toArrow().columns
        finder = TermFinder(size.to_numpy(), *[h.to_numpy().view(np.uint64) for h in hashes])
        counts = counts.union(_counted(docs, finder, by))
    # Other texts may have the hash of a term.
    return (counts.groupBy(*by, "term").agg(F.sum("matches").alias("match_count"))
            .join(terms.withColumnRenamed("term", "_term"), F.col("term") == F.col("_term"), "left_semi"))
