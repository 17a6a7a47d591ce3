"""Line-level near-duplicates over a whole corpus.

Every line gets a MinHash signature over its character shingles. Lines that
share a band of their signatures meet; those whose exact Jaccard similarity
reaches the threshold are linked, and one line of each connected group stays:
the first, by doc_id and line number.

With BANDS bands of ROWS hashes, lines that are 0.8 alike meet with a
probability of 99.8 %, more similar ones nearly always. Capital and small
letters of A-Z are alike in signatures only. Lines without a word are never
compared and always stay. Null and empty texts have none. Equal lines are one
line with many places, told apart from others by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark.llm.graph import components
from macrospark.llm.shared import identity, written
from macrospark.llm.text import LOWER, SPACE, RollingHash, append, lines, mix, running, slices

# Short, so that one changed character leaves lines of 50 characters or more alike.
WIDTH = 5
BANDS, ROWS = 16, 5
BINS = BANDS * ROWS
TURNS = 6
EMPTY = np.uint64((1 << 64) - 1)
# So many lines of a band, outside its largest group, are compared with all its others.
# One task holds their shingles.
STRANGERS = 5000
# Neighbours of a band whose sketches are compared; larger bands are kept whole.
NEAR = 64
# Lines and shingles that one matrix of shared shingles covers.
BLOCK, COLUMNS = 1000, 4096
# Bits of a sketch, each from another hash of the signature.
BITS = 64
# Texts are signed in groups of about this many bytes, whose shingles fit the processor's cache.
SLICE = 1 << 18
# Counters of shingles, which tell rare from common ones; a table of 2 MB.
SLOTS = 1 << 18


def full_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, row and number in its row of every line with a word."""
    starts, ends, row = lines(data, offsets)
    number = np.arange(len(row)) - np.searchsorted(row, row)
    solid = running(~SPACE[data])
    full = solid[ends] > solid[starts]
    return starts[full], ends[full], row[full], number[full]


def shingle_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line and the hash of every shingle, repeats included."""
    rolling = RollingHash(data)
    sums, shift = rolling.sums, rolling.shift
    a, b, chars = starts, ends, None
    if (data & 0x80).any():
        chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where characters begin
        a, b = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
        sums, shift = sums[chars], shift[chars]
    # The hash of the WIDTH characters from each one on, whichever lines they are in.
    every = np.zeros(max(len(sums) - WIDTH, 1), np.uint64)
    if len(sums) > WIDTH:
        every = mix((sums[WIDTH:] - sums[:-WIDTH]) * shift[:len(every)])
    counts = np.maximum(b - a - WIDTH + 1, 1)
    begin = np.cumsum(counts) - counts
    line = np.repeat(np.arange(len(starts)), counts)
    hashes = every.take(np.arange(len(line)) + np.repeat(a - begin, counts), mode="clip")
    short = np.flatnonzero(b - a < WIDTH)
    hashes[begin[short]] = rolling.spans(starts[short], ends[short])
    return line, hashes


def signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """MinHash signatures of lines, one row of BINS hashes each.

    In each turn, every shingle falls into one bin, and bins that were empty keep
    their smallest hash. Bins that stay empty, mostly those of short lines, then
    take the smallest of all the line's shingles under a hash of their own. So
    the bins of short lines are as independent as those of long ones.
    """
    line, hashes = shingle_hashes(LOWER[data], starts, ends)
    bins = np.full(len(starts) * BINS, EMPTY)
    table = bins.reshape(-1, BINS)
    for k in range(TURNS):
        drawn = mix(hashes + np.uint64(k))
        # The remainder, as numpy divides faster than it takes remainders.
        at = line * BINS + (drawn - drawn // np.uint64(BINS) * np.uint64(BINS)).view(np.int64)
        if k:
            free = np.flatnonzero(bins[at] == EMPTY)
            at, drawn = at[free], drawn[free]
        np.minimum.at(bins, at, drawn)
        left = np.flatnonzero((table == EMPTY).any(axis=1)[line])
        line, hashes = line[left], hashes[left]
    row, gap = np.nonzero(table == EMPTY)
    if len(row):
        first = np.searchsorted(line, row)
        count = np.searchsorted(line, row, "right") - first
        begin = np.cumsum(count) - count
        at = np.arange(count.sum()) + np.repeat(first - begin, count)
        own = np.repeat((gap + TURNS).astype(np.uint64), count)
        table[row, gap] = np.minimum.reduceat(mix(hashes[at] + own), begin)
    return table


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    sums = (signature.reshape(-1, BANDS, ROWS) * odd).sum(axis=2, dtype=np.uint64)
    return mix(sums + np.arange(BANDS, dtype=np.uint64))


def sketches(signature: np.ndarray) -> np.ndarray:
    """One bit of each of BITS hashes of each signature. Lines that are j alike
    agree in a share of (1 + j) / 2 of them. The bit is from the middle: the lowest
    ones follow from the bin, and the highest are zero in small hashes."""
    bits = (signature[:, :BITS] >> np.uint64(24) & np.uint64(1)) << np.arange(BITS, dtype=np.uint64)
    return np.bitwise_or.reduce(bits, axis=1)


def least_agreement(least: float) -> float:
    """In how many bits the sketches of lines agree that are ``least`` alike, less
    4.5 standard deviations: such lines reach it but for one pair in 100,000. Of
    lines that met in a band by chance, one pair in 100 does, and only these are
    read and compared."""
    agree = (1 + least) / 2
    return BITS * agree - 4.5 * (BITS * agree * (1 - agree)) ** 0.5


def may_be_alike(a: str, b: str, least: float) -> Column:
    """Whether two sketches agree in ``least_agreement`` bits."""
    return BITS - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) >= least_agreement(least)


def every_line(docs: DataFrame, text: str) -> DataFrame:
    """doc_id, number and hash (line) of every line with a word."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("number", T.LongType()),
                           T.StructField("line", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in slices(batch.column(1)):
                a, b, row, number = full_lines(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + i)), pa.array(number),
                     pa.array(RollingHash(data).spans(a, b).view(np.int64))], names=schema.names)

    return docs.select("doc_id", F.col(text).cast("string")).mapInArrow(run, schema)


def banded_lines(docs: DataFrame, text: str) -> DataFrame:
    """The band keys of every distinct line: key, line and sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), SLICE):
                a, b, _, _ = full_lines(data, offsets)
                hashes, at = np.unique(RollingHash(data).spans(a, b), return_index=True)
                if len(at):
                    signature = signatures(data, a[at], b[at])
                    columns = [band_keys(signature).ravel(), *[np.repeat(x, BANDS) for x in
                                                               (hashes, sketches(signature))]]
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in columns],
                                                     names=["key", "line", "sketch"])

    return docs.select(F.col(text).cast("string")).mapInArrow(run, "key long, line long, sketch long")


def partners(key: np.ndarray, sketch: np.ndarray, least: float) -> np.ndarray:
    """How many lines of its band each line may be similar to, by their sketches.
    Lines of bands that may go on outside these rows, or that have more than NEAR
    lines, count as similar to one at least."""
    found = np.zeros(len(key), np.int64)
    for d in range(1, min(NEAR, len(key) - 1) + 1):
        same = np.flatnonzero(key[d:] == key[:-d])
        if not len(same):
            break
        near = same[BITS - np.bitwise_count(np.bitwise_xor(sketch[same], sketch[same + d]).view(np.uint64))
                    >= least_agreement(least)]
        found[near] += 1
        found[near + d] += 1
    first, last = np.searchsorted(key, key), np.searchsorted(key, key, "right")
    whole = (first > 0) & (last < len(key)) & (last - first <= NEAR)
    return np.where(whole, found, np.maximum(found, 1))


def meet(batches: Iterator[pa.RecordBatch], least: float = 0.8) -> Iterator[pa.RecordBatch]:
    """Every line that may be similar to another one under its key, with one of them
    (pivot) and both sketches, from rows sorted by key and line. The pivot is the
    line with the most such partners, so that most of a family are similar to it.
    Nothing waits for the end of a key, so no key is too large."""
    last = pivot = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([c.to_numpy() for c in batch.columns])  # key, line, sketch
        before = np.vstack([rows[:1] if last is None else last, rows[:-1]])
        new = (rows[:, :2] != before[:, :2]).any(axis=1)
        new[0] |= last is None
        last, rows = rows[-1:], rows[new]
        if not len(rows):
            continue
        found = partners(rows[:, 0], rows[:, 2], least)
        rows, found = rows[found > 0], found[found > 0]
        _, starts, band = np.unique(rows[:, 0], return_index=True, return_inverse=True)
        order = np.lexsort((-found, band))  # stable: the first of equals leads
        pivots = rows[order[starts]]
        if pivot is not None and pivot[0] == pivots[0, 0]:
            pivots[0] = pivot
        pivot, held = pivots[-1], pivots[band]
        on = rows[:, 1] != held[:, 1]
        yield pa.RecordBatch.from_arrays([pa.array(x[on]) for x in (*rows.T, held[:, 1], held[:, 2])],
                                         ["key", "line", "sketch", "pivot", "pivot_sketch"])


def jaccard(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Similarity of the sets of character shingles of each two lines."""
    found = [np.zeros(0)]
    for _, _, data, offsets in slices(pc.binary_join_element_wise(left, right, "\n")):
        n = len(offsets) - 1
        middle = np.flatnonzero(data == 10)  # no line holds a line feed itself
        side, hashes = shingle_hashes(data, np.column_stack([offsets[:-1], middle + 1]).ravel(),
                                      np.column_stack([middle, offsets[1:]]).ravel())
        # The number of the pair stands in front of the hash, so one sort serves all.
        bits = np.uint64(n.bit_length())
        rest = np.uint64(64) - bits
        marks = ((side >> 1).astype(np.uint64) << rest) | (hashes >> bits)
        sets = [np.sort(marks[side & 1 == k]) for k in (0, 1)]
        both = np.sort(np.concatenate([m[np.append(True, m[1:] != m[:-1])] for m in sets]))
        shared, all_ = (np.bincount((m >> rest).astype(np.int64), minlength=n)
                        for m in (both[1:][both[1:] == both[:-1]], both))
        found.append(shared / (all_ - shared))
    return np.concatenate(found)


def set_sizes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray]:
    """The number of different shingles of each line."""
    line, hashes = shingle_hashes(data, offsets[:-1], offsets[1:])
    _, at = np.unique(mix(hashes + line.astype(np.uint64)), return_index=True)
    return (np.bincount(line[at], minlength=len(offsets) - 1),)


def line_texts(docs: DataFrame, pairs: DataFrame, all_lines: DataFrame, text: str) -> DataFrame:
    """line and text of the lines of ``pairs``, read at their first places."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    places = all_lines.join(wanted, "line").groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("place"))
    # Written, so that its size is known: few lines are sent to the documents, many
    # meet them in a shuffle.
    at = written(places.groupBy(F.col("place.doc_id").alias("at_id"))
                 .agg(F.collect_list(F.struct("place.number", "line")).alias("lines")), "line-places")
    held = docs.select("doc_id", F.col(text).cast("string").alias("text")).join(
        at, F.col("doc_id").eqNullSafe(F.col("at_id")))
    parts = held.select(F.split("text", "\n", -1).alias("parts"), F.explode("lines").alias("one"))
    texts = parts.select("one.line", F.try_element_at("parts", (F.col("one.number") + 1).cast("int")).alias("text"))
    return written(texts.dropDuplicates(["line"]), "line-texts")


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) that are ``least`` or more alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = jaccard(batch.column(2), batch.column(3)) >= least
            yield batch.select(["a", "b"]).filter(pa.array(alike))

    both = pairs.select("a", "b").join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many lines hold the shingles of each of SLOTS hash slots."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                _, hashes = shingle_hashes(data, offsets[:-1], offsets[1:])
                counts += np.bincount((hashes % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(counts[slot])], ["slot", "n"])

    sums = texts.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    sums = sums.toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return counts


def rare_shingles(texts: DataFrame, counts: np.ndarray, least: float) -> DataFrame:
    """line, shingle and rank of the rarest shingles of each line: as many as
    hold one in common with every line that is ``least`` alike."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, data, offsets in slices(batch.column(1)):
                line, hashes = shingle_hashes(data, offsets[:-1], offsets[1:])
                order = np.lexsort((hashes, counts[(hashes % np.uint64(SLOTS)).astype(np.int64)], line))
                line, hashes = line[order], hashes[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1]))
                line, hashes = line[new], hashes[new]
                first = np.searchsorted(line, np.arange(len(offsets)))
                size, rank = np.diff(first)[line], np.arange(len(line)) - first[line]
                rare = rank <= size - np.ceil(least * size - 1e-6)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(line[rare] + i)), pa.array(hashes[rare].view(np.int64)),
                     pa.array(rank[rare])], ["line", "shingle", "rank"])

    return texts.select("line", "text").mapInArrow(run, "line long, shingle long, rank long")


def pairs_by_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of lines of different groups, among them all that are
    ``least`` alike. ``texts`` has line, text, size and group.

    Shingles are ranked from rare to common. Two similar lines share so many
    that the first one in common ranks low in both, and lowest in the smaller
    line. Passages that very many lines share are common, so they pair none.
    """
    rare = rare_shingles(texts, shingle_counts(texts), least).join(texts.select("line", "size", "group"), "line")
    rare = written(rare, "rare-shingles")
    share = least / (1 + least)  # of both sizes, which similar lines have in common
    small = rare.where(F.col("size") - F.col("rank") >= F.lit(2 * share) * F.col("size") - 1e-6)
    small = small.toDF(*[c if c == "shingle" else f"{c}_b" for c in small.columns])
    after = F.least(F.col("size") - F.col("rank"), F.col("size_b") - F.col("rank_b"))
    return (rare.join(small, "shingle")
            .where((F.struct("size", "line") > F.struct("size_b", "line_b")) & (F.col("group") != F.col("group_b"))
                   & (after >= F.lit(share) * (F.col("size") + F.col("size_b")) - 1e-6))
            .select(F.greatest("line", "line_b").alias("a"), F.least("line", "line_b").alias("b")).distinct())


def repeated_lines(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """Every line that goes: doc_id and number, with kept_doc_id and kept_number,
    the line that stays for its group. Different texts with one doc_id, or
    without any, are different documents."""
    found = _repeats(docs.select(identity(text).alias("doc_id"), text), least, text)
    return found.select("doc_id.doc_id", "number", F.col("kept_doc_id.doc_id").alias("kept_doc_id"), "kept_number")


def grouped(lines_: DataFrame, groups: DataFrame) -> DataFrame:
    """``lines_`` with the group of each line, which may be the line alone."""
    return lines_.join(groups.toDF("line", "component"), "line", "left").withColumn(
        "group", F.coalesce("component", "line")).drop("component")


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line and the hash of every different shingle of up to 2**18 lines, sorted."""
    line, hashes = shingle_hashes(data, offsets[:-1], offsets[1:])
    marks = np.sort((line.astype(np.uint64) << np.uint64(46)) | (hashes >> np.uint64(18)))
    marks = marks[np.append(True, marks[1:] != marks[:-1])]
    return (marks >> np.uint64(46)).astype(np.int64), marks & np.uint64((1 << 46) - 1)


def shared_shingles(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray],
                    shape: tuple[int, int]) -> np.ndarray:
    """How many shingles each line of ``left`` has in common with each of ``right``."""
    both = np.intersect1d(left[1], right[1])
    sides = []
    for line, hashes in (left, right):
        at = np.searchsorted(both, hashes)
        known = np.append(both, 0)[at] == hashes
        known &= at < len(both)
        order = np.argsort(at[known], kind="stable") if len(both) > COLUMNS else slice(None)
        sides.append((line[known][order], at[known][order]))
    shared = np.zeros(shape)
    for start in range(0, len(both), COLUMNS):
        width, parts = min(COLUMNS, len(both) - start), []
        for (line, at), n in zip(sides, shape):
            if len(both) > COLUMNS:
                a, b = np.searchsorted(at, (start, start + width))
                line, at = line[a:b], at[a:b]
            part = np.zeros((n, width), np.float32)
            part[line, at - start] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared


def forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the links (a, b) are enough to connect all that they connect."""
    names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label, kept = np.arange(len(names)), [np.zeros(0, np.int64)]
    while len(apart := np.flatnonzero(label[a] != label[b])):
        ends = np.sort([label[a[apart]], label[b[apart]]], axis=0)
        high, at = np.unique(ends[1], return_index=True)
        kept.append(apart[at])
        under = np.arange(len(names))
        under[high] = ends[0][at]
        while (under[under] != under).any():
            under = under[under]
        label = under[label]
    return np.concatenate(kept)


def link_strangers(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between lines of a band that are ``least`` alike and in different
    groups, as many as connect these groups.

    Rows (key, line, group, stranger, text) come sorted by key, strangers first.
    Only the strangers of one band are held, as sets of shingles.
    """
    key, held = None, []  # parts of strangers: line, group, size, shingles
    for batch in batches:
        keys, lines_, groups, strange = (c.to_numpy(zero_copy_only=False) for c in batch.columns[:4])
        for i, j, data, offsets in slices(batch.column(4), 1 << 18):
            row, hashes = shingle_sets(data, offsets)
            first = np.searchsorted(row, np.arange(j - i + 1))
            size, found = np.diff(first), []
            starts = np.flatnonzero(np.append(True, keys[i + 1:j] != keys[i:j - 1]))
            for a, b in zip(starts.tolist(), np.append(starts[1:], j - i).tolist()):
                if keys[i + a] != key:
                    key, held = keys[i + a], []
                mine = row[first[a]:first[b]] - a, hashes[first[a]:first[b]]
                line, group = lines_[i + a:i + b], groups[i + a:i + b]
                for k in range(a, a + int(strange[i + a:i + b].sum()), BLOCK):
                    e = min(k + BLOCK, a + int(strange[i + a:i + b].sum()))
                    held.append((lines_[i + k:i + e], groups[i + k:i + e], size[k:e],
                                 (row[first[k]:first[e]] - k, hashes[first[k]:first[e]])))
                for other, other_group, other_size, sets in held:
                    shared = shared_shingles(sets, mine, (len(other), b - a))
                    alike = shared / (other_size[:, None] + size[a:b] - shared) >= least
                    x, y = np.nonzero(alike & (other_group[:, None] != group))
                    if len(x):
                        found.append((other[x], line[y], other_group[x], group[y]))
            if found:
                x, y, *ends = (np.concatenate(c) for c in zip(*found))
                on = forest(*ends)
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)[on]), pa.array(np.minimum(x, y)[on])], ["a", "b"])


def pairs_apart(met: DataFrame, groups: DataFrame, texts: Callable[[DataFrame], DataFrame],
                least: float) -> DataFrame:
    """Pairs (a, b) of lines that share a band and are ``least`` alike but in different
    groups: as many as connect these groups. ``texts`` reads lines.

    In most bands nearly all lines are in one group. The few others are compared
    with every line of the band in one task, so that only links become rows. Bands
    with more than STRANGERS of them pair their lines by rare shingles, which loses
    no similar pair.
    """
    pivots = met.select("key", F.col("pivot").alias("line")).distinct()
    lines_ = written(grouped(met.select("key", "line").union(pivots), groups), "band-lines")
    bands = (lines_.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("n"))
             .where("n > 2 and n > top.n").select("key", "top.group", (F.col("n") - F.col("top.n")).alias("strangers")))
    bands = written(bands, "bands-apart")
    few = bands.where(F.col("strangers") <= STRANGERS).select("key", F.col("group").alias("top"))
    near = written(lines_.join(few, "key").select("key", "line", "group", (F.col("group") != F.col("top")).alias("stranger")),
                   "lines-near")
    held = texts(near.select(F.col("line").alias("a"), F.col("line").alias("b")))
    links = (near.join(held.select("line", "text"), "line").select("key", "line", "group", "stranger", "text")
             .repartition("key").sortWithinPartitions("key", F.desc("stranger"), "line")
             .mapInArrow(lambda batches: link_strangers(batches, least), "a long, b long"))
    many = lines_.join(bands.where(F.col("strangers") > STRANGERS).select("key"), "key").select("line", "group")
    many = written(many.distinct(), "lines-apart")
    if many.isEmpty():
        return links.distinct()
    held = texts(many.select(F.col("line").alias("a"), F.col("line").alias("b")))
    pairs = pairs_by_rare_shingles(append(many.join(held, "line"), set_sizes, "size long"), least)
    return links.union(verified(pairs, held, least)).distinct()


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after links (a, b) between lines of different groups."""
    ends = grouped(links.select(F.col("a").alias("line"), "b"), groups).select(F.col("group").alias("a"), F.col("b").alias("line"))
    ends = grouped(ends, groups).select("a", F.col("group").alias("b"))
    merged = components(ends, "a", "b").toDF("old", "new")
    known = groups.join(merged, F.col("component") == F.col("old"), "left").select(
        "node", F.coalesce("new", "component").alias("component"))
    return known.union(merged.join(groups, F.col("old") == F.col("node"), "left_anti"))


def _repeats(docs: DataFrame, least: float, text: str) -> DataFrame:
    """``repeated_lines`` of documents whose doc_id is their identity.

    The first round compares every line of a band with its pivot. Most copies are
    then in one group, and the second round compares only lines still apart.
    Before a text is read, sketches rule out lines that met by chance: those grow
    with the square of the corpus.
    """
    all_lines = written(every_line(docs, text), "lines")
    met = written(banded_lines(docs, text).repartition("key").sortWithinPartitions("key", "line")
                  .mapInArrow(lambda batches: meet(batches, least),
                              "key long, line long, sketch long, pivot long, pivot_sketch long"), "line-bands")
    texts = line_texts(docs, met.select(F.col("line").alias("a"), F.col("pivot").alias("b")), all_lines, text)
    first = (met.where(may_be_alike("sketch", "pivot_sketch", least))
             .select(F.col("line").alias("a"), F.col("pivot").alias("b")).distinct())
    groups = components(verified(first, texts, least), "a", "b")
    links = written(pairs_apart(met, groups, lambda _: texts, least), "line-links")
    if not links.isEmpty():
        groups = written(joined(groups, links), "line-groups")

    equal = all_lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    alone = equal.join(groups.select(F.col("node").alias("line")), "line", "left_anti")
    members = groups.toDF("line", "group").union(alone.select("line", F.col("line").alias("group")))
    members = written(all_lines.join(members, "line").select("group", "doc_id", "number"), "repeated-lines")
    place = F.struct("doc_id", "number")
    kept = members.groupBy("group").agg(F.min(place).alias("kept"))
    return (members.join(kept, "group").where(~place.eqNullSafe(F.col("kept")))
            .select("doc_id", "number", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.number").alias("kept_number")))


def drop_repeated_lines(docs: DataFrame, least: float = 0.8, text: str = "text") -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` cut from their texts, and
    without documents of which nothing but white space is left."""
    rows = docs.select(identity(text).alias("doc_id"), text)
    gone = _repeats(rows, least, text).groupBy("doc_id").agg(F.collect_set("number").alias("gone"))
    # As one column, the documents may have columns of any name.
    whole = docs.select(F.struct("*").alias("doc"), identity(text).alias("doc_id"))
    body = F.col("doc").getField(text)
    rest = F.array_join(F.filter(F.split(body, "\n", -1), lambda _, i: ~F.array_contains(
        "gone", i.cast("long"))), "\n")
    cut = F.when(F.col("gone").isNull(), body).otherwise(rest)
    left = whole.join(gone, "doc_id", "left").select(F.col("doc").withField(text, cut).alias("doc"), "gone")
    return left.where(F.col("gone").isNull() | F.col("doc").getField(text).rlike(r"[^\x20\x09-\x0D]")).select("doc.*")
