"""Benchmark passages in documents, found by the SimHash of item-sized windows.

For every item length, windows of that many words slide over the texts. An
index holds the items' fingerprints under eight blocks of eight bits, each with
all values up to two bits away, so it returns every item within RADIUS bits of a
window. The similarity of the two multisets of word shingles then decides.

A window without any shingle of any item has similarity zero and is skipped
before it gets a fingerprint. Capital and small letters are alike. Items with
fewer words than a shingle never match, null and empty texts neither. Repeated
documents and items each give their own rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark.llm.shared import identity, unused
from macrospark.llm.text import RollingHash, slices, words

WIDTH = 5
BLOCKS, BLOCK_BALL = 8, 2
# A distance of 24 needs 3 bits in every one of the 8 blocks.
RADIUS = BLOCKS * (BLOCK_BALL + 1) - 1
# Shingles whose bits are summed up at a time.
REGION = 1 << 14
# Bytes of items that one pass over the documents carries to the tasks.
PASS_BYTES = 16 << 20

NEAR_VALUES = np.array([0] + [sum(1 << b for b in bits) for n in range(1, BLOCK_BALL + 1)
                              for bits in combinations(range(8), n)], np.uint8)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of WIDTH words, and the first of each row."""
    starts, ends, of = words(data, offsets)
    hashes = RollingHash(RollingHash(data).spans(starts, ends))
    counts = np.maximum(np.diff(of) - WIDTH + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(bounds[-1]) + np.repeat(of[:-1] - bounds[:-1], counts)
    return hashes.spans(first, first + WIDTH), bounds


def bit_sums(hashes: np.ndarray) -> np.ndarray:
    """Running sums of each of the 64 bits, from zero."""
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared over all shingles, repeats counted."""
    return sum((a & b).values()) / sum((a | b).values())


class Items:
    """The benchmark's fingerprints by length, indexed by block.

    For each length, block and block value, a bitmap marks the items that have a
    value at most BLOCK_BALL bits away in that block.
    """

    def __init__(self, texts: list[str]):
        hashes, bounds = shingles(*next(slices(pc.utf8_lower(pa.array(texts, pa.string())), 1 << 60))[2:])
        self.known = np.unique(hashes)
        self.weights = [Counter(hashes[a:b].tolist()) for a, b in zip(bounds[:-1], bounds[1:])]
        self.prints = np.array([np.packbits(2 * bit_sums(hashes[a:b])[-1] > b - a)
                                for a, b in zip(bounds[:-1], bounds[1:])], np.uint8)
        sizes = np.diff(bounds)
        self.by_size = {int(n): np.flatnonzero(sizes == n) for n in np.unique(sizes[sizes > 0])}
        self.longest = max(self.by_size, default=0)
        self.tables = {}
        for size, of_size in self.by_size.items():
            near = np.zeros((BLOCKS, 256, len(of_size)), dtype=bool)
            for block in range(BLOCKS):
                values = self.prints[of_size, block][:, None] ^ NEAR_VALUES
                near[block, values, np.arange(len(of_size))[:, None]] = True
            self.tables[size] = np.packbits(near, axis=2)

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``prints`` and the items of ``size`` shingles within RADIUS bits."""
        table, of_size = self.tables[size], self.by_size[size]
        met = np.bitwise_or.reduce([table[k, prints[:, k]] for k in range(BLOCKS)])
        some = np.flatnonzero(met.any(axis=1))
        row, item = np.nonzero(np.unpackbits(met[some], axis=1, count=len(of_size)))
        row, item = some[row], of_size[item]
        close = np.bitwise_count(self.prints[item] ^ prints[row]).sum(axis=1) <= RADIUS
        return row[close], item[close]

    def find(self, hashes: np.ndarray, least: float) -> dict[int, tuple[float, int]]:
        """For each item that a text with these shingles holds: the similarity
        of the best window and its first word."""
        best: dict[int, tuple[float, int]] = {}
        at = np.searchsorted(self.known, hashes)
        hit = self.known[np.minimum(at, len(self.known) - 1)] == hashes
        places = np.flatnonzero(hit)
        while len(places):
            # Hits that one window might join stay in a region, up to a limit.
            gap = np.flatnonzero((np.diff(places) > self.longest) | (places[1:] - places[0] > REGION))
            end = gap[0] + 1 if len(gap) else len(places)
            low = max(0, places[0] - self.longest)
            high = min(len(hashes), places[end - 1] + self.longest + 1)
            self.search(hashes[low:high], hit[low:high], low, len(hashes), least, best)
            places = places[end:]
        return best

    def search(self, hashes: np.ndarray, hit: np.ndarray, low: int, total: int, least: float,
               best: dict[int, tuple[float, int]]) -> None:
        sums = bit_sums(hashes)
        hits = np.concatenate([[0], np.cumsum(hit)])
        for size in self.by_size:
            window = min(size, total)  # a text shorter than the item is one window
            if window < least * size or window > len(hashes):
                continue
            first = np.flatnonzero(hits[window:] > hits[:-window])
            prints = np.packbits(2 * (sums[first + window] - sums[first]) > window, axis=1)
            rows, items = self.near(size, prints)
            for item in np.unique(items).tolist():
                inside = np.isin(hashes, np.fromiter(self.weights[item], np.uint64))
                shared = np.concatenate([[0], np.cumsum(inside)])
                starts = first[rows[items == item]]
                most = shared[starts + window] - shared[starts]
                most = most / (window + size - most)  # the similarity if no shingle repeats
                for k in np.argsort(-most, kind="stable"):
                    if most[k] < least or most[k] <= best.get(item, (0.0, 0))[0]:
                        break
                    a = int(starts[k])
                    alike = similarity(Counter(hashes[a:a + window].tolist()), self.weights[item])
                    if alike >= least and alike > best.get(item, (0.0, 0))[0]:
                        best[item] = (alike, int(low) + a)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, text: str = "text",
               item_text: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, similarity
    (``least`` or more) and first_word of the best window.

    The items travel to the tasks in passes of bounded size; a benchmark beyond
    one pass costs further passes over the documents.
    """
    items = benchmark.select("item_id", F.col(item_text).cast("string").alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, ceil(size / PASS_BYTES))
    ids = T.StructType([docs.schema["doc_id"], benchmark.schema["item_id"]])
    schema = T.StructType([*ids.fields, T.StructField("similarity", T.DoubleType()),
                           T.StructField("first_word", T.LongType())])
    texts = docs.select("doc_id", F.col(text).cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        if part:
            found = found.union(texts.mapInArrow(leak_finder(part, least, schema), schema))
    return found


def leak_finder(part: list, least: float, schema: T.StructType):
    """The function that searches batches of documents for these items."""
    names = [r.item_id for r in part]
    items = Items([r.text for r in part])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, _, data, offsets in slices(pc.utf8_lower(batch.column(1))):
                hashes, bounds = shingles(data, offsets)
                known = np.isin(hashes, items.known)
                held = np.unique(np.searchsorted(bounds, np.flatnonzero(known), "right") - 1)
                for r in held:
                    best = items.find(hashes[bounds[r]:bounds[r + 1]], least)
                    rows += [(i + r, names[k], *best[k]) for k in sorted(best)]
            if rows:
                row, item, alike, first = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(item), pa.array(alike),
                     pa.array(first, pa.int64())], names=schema.names)
    return run


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8,
               text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    rows = docs.select(identity(text).alias("doc_id"), text)
    key = unused(docs, "leaked")
    leaks = find_leaks(rows, benchmark, least, text).select(F.col("doc_id").alias(key)).distinct()
    return docs.join(leaks, identity(text) == F.col(key), "left_anti")
