"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Two fingerprints that differ in at most 3 bits
agree in one half up to a single bit. So every fingerprint enters a table under
both halves and under their one-bit neighbours, and fingerprints that meet
there are compared in full.

Letters A-Z count as small letters. A text with fewer words than a shingle is
one shingle; null and empty texts have fingerprint zero and link like others.
Repeated rows are separate documents with equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.graph import components
from macrospark.llm.shared import identity, unused, written
from macrospark.llm.text import LOWER, SPACE, append, running, words

SEED = 42
HALF = 32
# The primes of the XXH64 algorithm.
PRIMES = (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
          0x27D4EB2F165667C5)
# Fingerprints under one key that are compared all with all in one go.
SMALL_RUN = 16


def turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The XXH64 hashes, with seed SEED, of many spans of bytes.

    Spans under 32 bytes, nearly all shingles, go through the algorithm's steps
    together; the xxhash library takes the longer ones one by one.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in PRIMES)
    size = end - start
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    h = np.uint64((SEED + PRIMES[4]) % (1 << 64)) + size.astype(np.uint64)
    at = start.copy()
    for k in (1, 2, 3):
        on = np.flatnonzero((size >= 8 * k) & (size < 32))
        h[on] = turn(h[on] ^ (turn(eight[at[on]] * p2, 31) * p1), 27) * p1 + p4
        at[on] += 8
    on = np.flatnonzero((size % 8 >= 4) & (size < 32))
    h[on] = turn(h[on] ^ ((eight[at[on]] & np.uint64(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[on] += 4
    for k in (1, 2, 3):
        on = np.flatnonzero((size % 4 >= k) & (size < 32))
        h[on] = turn(h[on] ^ (padded[at[on]] * p5), 11) * p1
        at[on] += 1
    h = (h ^ (h >> np.uint64(33))) * p2
    h = (h ^ (h >> np.uint64(29))) * p3
    h ^= h >> np.uint64(32)
    for k in np.flatnonzero(size >= 32):
        h[k] = xxhash.xxh64_intdigest(data[start[k]:end[k]], SEED)
    return h


def majority(hashes: np.ndarray) -> int:
    """The bits that are set in over half of the hashes, as a signed integer."""
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # so that each sum fits a byte
        bits = np.unpackbits(hashes[k:k + 255].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprints_of(data: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """The SimHash of each text over its shingles of ``width`` words."""
    starts, ends, of = words(data, offsets)
    # Words joined by one space: each keeps one of the white spaces behind it.
    solid = ~SPACE[data]
    kept = solid.copy()
    kept[1:] |= solid[:-1]
    place = running(kept)
    joined = np.where(solid, LOWER[data], np.uint8(32))[kept]
    row = np.repeat(np.arange(len(of) - 1), np.diff(of))
    index = np.arange(len(starts))
    first = np.flatnonzero((index + width <= of[row + 1]) | (index == of[row]))
    last = np.minimum(first + width, of[row[first] + 1]) - 1
    hashes = xxh64(joined, place[starts[first]], place[ends[last]])
    bounds = np.searchsorted(first, of)
    return np.array([majority(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.int64)


def fingerprints(docs: DataFrame, width: int = 3, text: str = "text") -> DataFrame:
    """``docs`` without its text and with ``fingerprint`` (long)."""
    return append(docs, lambda data, offsets: (fingerprints_of(data, offsets, width),),
                  "fingerprint long", text, keep_text=False)


def table_entries(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and fingerprints of the table: each half, and each half with one of
    its zero bits set. Of two halves that differ in one bit, one has a zero
    there, so the other's own key meets it."""
    keys, owners = [], []
    bits = np.uint64(1) << np.arange(HALF, dtype=np.uint64)
    for side in (0, 1):
        half = (prints >> np.uint64(HALF * side)) & np.uint64((1 << HALF) - 1)
        row, bit = np.nonzero((half[:, None] & bits) == 0)
        # The side goes into the highest bit: half values take all lower ones.
        mark = np.uint64(side << HALF)
        keys += [half | mark, half[row] | bits[bit] | mark]
        owners += [prints, prints[row]]
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected within ``distance`` bits, one
    for each fingerprint at most: each is compared with those not yet reached."""
    left = prints[1:]
    frontier = [prints[0]] if len(prints) else []
    while frontier:
        one = frontier.pop()
        near = np.bitwise_count(left ^ one) <= distance
        if near.any():
            yield np.full(int(near.sum()), one), left[near]
            frontier.extend(left[near])
            left = left[~near]
        if not frontier and len(left):
            frontier, left = [left[0]], left[1:]


def links_in_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints with equal keys; equal keys stand together."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    edges = np.concatenate([[0], edges, [len(keys)]])
    sizes = np.diff(edges)
    found = [link for k in np.flatnonzero(sizes > SMALL_RUN)
             for link in spanning_links(np.unique(prints[edges[k]:edges[k + 1]]), distance)]
    short = np.repeat(sizes <= SMALL_RUN, sizes)
    keys, prints = keys[short], prints[short]
    for lag in range(1, SMALL_RUN):
        meet = np.flatnonzero(keys[lag:] == keys[:-lag])
        if len(meet) == 0:
            break
        a, b = prints[meet], prints[meet + lag]
        near = (np.bitwise_count(a ^ b) <= distance) & (a != b)
        found.append((a[near], b[near]))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    pairs = np.unique(np.stack([np.concatenate(side) for side in zip(*found)]), axis=1)
    return pairs[0], pairs[1]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all those within
    ``distance`` bits (3 at most) of each other. Fingerprints that meet under
    one key yield a spanning set of links, not all pairs."""
    if not 0 <= distance <= 3:
        raise ValueError("halves with one-bit neighbours cover distances up to 3")

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, owners = table_entries(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)),
                                              pa.array(owners.view(np.int64))], ["key", "print"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = [np.zeros(0, np.int64)] * 2

        def links(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
            a, b = links_in_runs(keys, owners.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                              ["a", "b"])

        for batch in batches:
            keys, owners = (np.concatenate([w, c.to_numpy()]) for w, c in zip(waiting, batch.columns))
            if len(keys):
                whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
                waiting = [keys[whole:], owners[whole:]]
                if whole:
                    yield links(keys[:whole], owners[:whole])
        if len(waiting[0]):
            yield links(*waiting)

    table = prints.select("fingerprint").distinct().mapInArrow(enter, "key long, print long")
    return table.repartition("key").sortWithinPartitions("key").mapInArrow(meet, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, text: str = "text") -> DataFrame:
    """For every row of ``docs``: doc_id, fingerprint and component_id, the
    smallest doc_id reachable over links of at most ``distance`` bits."""
    prints = written(fingerprints(docs.select("doc_id", text), width, text), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(fingerprint_links(prints, distance), "a", "b")
    joined = firsts.join(roots, firsts.fingerprint == roots.node, "left")
    grouped = written(joined.select("fingerprint", "first",
                                    F.coalesce("component", "fingerprint").alias("root")), "classes")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3,
                         text: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id,
    null first. Different texts with one doc_id, or without any, are different
    documents."""
    rows = docs.select(identity(text).alias("doc_id"), text)
    kept = written(near_duplicates(rows, width, distance, text)
                   .where(F.col("doc_id") == F.col("component_id")).select("doc_id"), "kept")
    n = kept.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    key = unused(docs, "kept_id")
    ids = kept.distinct().withColumnRenamed("doc_id", key)
    out = docs.join(ids, identity(text) == F.col(key), "left_semi")
    if n[0] == n[1]:
        return out
    return out.withColumn(key, identity(text)).dropDuplicates([key]).select(*docs.columns)
