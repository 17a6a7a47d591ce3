"""Removal of long repeated substrings across documents by prefix-free parsing.

A rolling hash cuts the corpus into phrases: the trigger of a 50-byte string is
the 16-byte piece in it with the smallest hash, and neighbouring strings with
one trigger form a phrase. Equal strings have equal triggers wherever they
stand, so only phrases under one trigger can share any. The phrases are sorted
by trigger, phrase and document: that order of the dictionary and its
occurrences tells for each phrase which document had it first. Where different
phrases meet under one trigger, the order of their suffixes settles which of
their strings an earlier document holds. Where very many meet, their strings are
sorted across the cluster instead, so no trigger is too large.

Each byte is removed that a 50-byte string covers which also starts in a
document with a smaller doc_id. Texts count as UTF-8 bytes; null and empty ones
have none. Matches never cross documents. A null doc_id comes before all others.
Different texts with one doc_id, or without any, are different documents in a
fixed order; rows that repeat whole are one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from macrospark.llm.shared import identity, written
from macrospark.llm.text import RollingHash, slices

LENGTH, TRIGGER = 50, 16
# Phrases under one trigger that are compared in one task.
MOST = 1000


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start in the row, number of strings, trigger and hash of each phrase."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    rolling = RollingHash(data)
    at = np.arange(len(data) - TRIGGER + 1)
    trigger = window_minima(rolling.spans(at, at + TRIGGER), LENGTH - TRIGGER + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.arange(len(trigger))
    inside = row[start] == row[start + LENGTH - 1]
    start, trigger = start[inside], trigger[inside]
    if not len(start):
        return (start,) * 3 + (trigger,) * 2
    new = (trigger[1:] != trigger[:-1]) | (row[start[1:]] != row[start[:-1]])
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    return (row[begin], begin - offsets[row[begin]], count, trigger[first],
            rolling.spans(begin, begin + count + LENGTH - 1))


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The phrases of every document: trigger, phrase, doc, start and strings."""
    for batch in batches:
        for i, _, data, offsets in slices(batch.column(1)):
            row, start, count, trigger, phrase = phrases(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger.view(np.int64)), pa.array(phrase.view(np.int64)),
                 batch.column(0).take(pa.array(row + i)), pa.array(start), pa.array(count.astype(np.int32))],
                names=["trigger", "phrase", "doc", "start", "strings"])


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that an earlier document has, with a null trigger, and first
    occurrences of phrases that share their trigger with other phrases.

    Rows come sorted by trigger, phrase and doc. Between batches only the first
    occurrences of a trigger's first and last phrase are held.
    """
    held = None
    for batch in batches:
        columns = [c.to_numpy() for c in batch.columns] + [np.zeros(batch.num_rows, dtype=bool)]
        if held is not None:
            columns = [np.concatenate(pair) for pair in zip(held, columns)]
        trigger, phrase, doc, start, strings, told = columns
        if not len(trigger):
            continue
        new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])
        new_phrase = new_trigger | np.concatenate([[True], phrase[1:] != phrase[:-1]])
        group, kind = np.cumsum(new_trigger) - 1, np.cumsum(new_phrase) - 1
        first = doc == doc[np.flatnonzero(new_phrase)][kind]
        several = np.bincount(group[new_phrase])[group] > 1
        gone, compare = ~first & ~told, first & several & ~told
        out = gone | compare
        yield pa.RecordBatch.from_arrays(
            [pa.array(trigger[out], mask=gone[out]), pa.array(doc[out]), pa.array(start[out]),
             pa.array(strings[out])], names=["trigger", "doc", "start", "strings"])
        last = np.flatnonzero((group == group[-1]) & first)
        told = told | compare
        # Of what has been told, one row of the first and the last phrase will do.
        ends = np.array([kind[last[0]], kind[-1]])
        last = last[np.isin(kind[last], ends) & (~told[last] | new_phrase[last])]
        held = [c[last] for c in (trigger, phrase, doc, start, strings, told)]


def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the phrases to compare, cut from their documents."""
    names = ["trigger", "doc", "start", "bytes"]
    for batch in batches:
        asked = batch.column(2)
        for k in np.flatnonzero(asked.is_valid().to_numpy(zero_copy_only=False)).tolist():
            raw = batch.column(1)[k].as_buffer()
            trigger, start, strings = (c.to_numpy() for c in asked[k].values.flatten())
            cut = [raw[a:a + n + LENGTH - 1] for a, n in zip(start.tolist(), strings.tolist())]
            doc = pa.array(np.full(len(cut), batch.column(0)[k].as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(trigger), doc, pa.array(start), pa.array(map(bytes, cut), pa.binary())], names=names)


def strings_in(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, place in the phrase and hash of every string of some phrases."""
    count = np.diff(offsets) - LENGTH + 1
    item = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
    begin = at + offsets[item]
    return item, at, RollingHash(data).spans(begin, begin + LENGTH)


def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the phrases to compare: its hash, doc and start."""
    for batch in batches:
        doc, start = batch.column(1).to_numpy(), batch.column(2).to_numpy()
        for i, _, data, offsets in slices(batch.column(3)):
            item, at, strings = strings_in(data, offsets)
            yield pa.RecordBatch.from_arrays([pa.array(strings.view(np.int64)), pa.array(doc[item + i]),
                                              pa.array(start[item + i] + at)], names=["string", "doc", "start"])


def settle_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that a smaller doc holds, too, from rows sorted by string and doc.
    Between batches only the last string and its first doc are held."""
    last = first = None
    for batch in batches:
        if not batch.num_rows:
            continue
        string, doc, start = (c.to_numpy() for c in batch.columns)
        new = np.append(True, string[1:] != string[:-1])
        least = doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        if string[0] == last:
            least[string == last] = first
        last, first = string[-1], least[-1]
        gone = least < doc
        yield pa.RecordBatch.from_arrays([pa.array(doc[gone]), pa.array(start[gone]), pa.array(np.ones(gone.sum(), np.int32))],
                                         ["doc", "start", "strings"])


def earlier_strings(trigger: np.ndarray, doc: np.ndarray, start: np.ndarray,
                    texts: pa.Array) -> pa.RecordBatch:
    """Runs of strings in these phrases that a smaller doc holds, too."""
    _, _, data, offsets = next(slices(texts, 1 << 60))
    item, at, strings = strings_in(data, offsets)
    order = np.lexsort((doc[item], strings))
    new = np.concatenate([[True], strings[order][1:] != strings[order][:-1]])
    least = np.empty_like(doc, shape=len(item))
    least[order] = doc[item][order][np.flatnonzero(new)][np.cumsum(new) - 1]
    gone = np.flatnonzero(least < doc[item])
    if len(gone):
        run = np.concatenate([[0], np.flatnonzero((np.diff(gone) > 1) | (np.diff(item[gone]) > 0)) + 1])
        size, gone = np.diff(np.append(run, len(gone))), gone[run]
    else:
        size = gone
    return pa.RecordBatch.from_arrays([pa.array(doc[item[gone]]), pa.array(start[item[gone]] + at[gone]),
                                       pa.array(size.astype(np.int32))], ["doc", "start", "strings"])


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``earlier_strings`` of whole triggers, from rows sorted by trigger. The
    phrases held for one trigger are distinct: copies were settled before."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        trigger = batch.column(0).to_numpy()
        whole = int(np.searchsorted(trigger, trigger[-1]))
        if whole:
            yield _compared([*held, batch.slice(0, whole)])
            held = []
        elif held and held[0].column(0)[0].as_py() != trigger[0]:
            yield _compared(held)
            held = []
        held.append(batch.slice(whole))
    if held:
        yield _compared(held)


def _compared(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
    return earlier_strings(*[rows.column(k).to_numpy() for k in range(3)], rows.column(3))


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without the bytes that the given runs of strings cover."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    for batch in batches:
        rows = []
        for k in range(batch.num_rows):
            raw = np.frombuffer(batch.column(1)[k].as_buffer() or b"", np.uint8)
            gone = np.zeros(len(raw) + 1, np.int64)
            if batch.column(2)[k].is_valid:
                start, strings = (c.to_numpy() for c in batch.column(2)[k].values.flatten())
                np.add.at(gone, start, 1)
                np.subtract.at(gone, start + strings + LENGTH - 1, 1)
            gone = np.cumsum(gone) > 0
            rows.append((len(raw), int(gone.sum()), int(gone[0]) + int((gone[1:] > gone[:-1]).sum()),
                         raw[~gone[:-1]].tobytes()))
        if rows:
            sizes, removed, spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(removed), pa.array(spans),
                 pa.array(kept, pa.binary())], names=names)


def numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` (doc_id, text) with numbers in the order of their identity as
    doc, and the table of identities (row) and numbers."""
    rows = docs.select(identity().alias("row")).distinct().orderBy("row")
    numbers = written(rows.withColumn("doc", F.monotonically_increasing_id()), "numbers")
    return written(docs.join(numbers, identity() == F.col("row")).select("doc", "text"), "numbered"), numbers


def phrase_bytes(texts: DataFrame, found: DataFrame) -> DataFrame:
    """trigger, doc, start and bytes of the phrases in ``found``."""
    asked = found.groupBy("doc").agg(F.collect_list(F.struct("trigger", "start", "strings")).alias("asked"))
    return texts.join(asked, "doc", "left").mapInArrow(
        contexts, "trigger long, doc long, start long, bytes binary")


def cut_repeats(docs: DataFrame, text: str = "text", most: int = MOST) -> DataFrame:
    """For every row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept, the bytes that are left. Up to ``most`` phrases
    under one trigger are compared in one task; memory depends on that.

    The joins below read the texts in one and the same partitioning by doc_id,
    so Spark moves them once.
    """
    docs = docs.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    key, numbers = F.col("doc_id").cast("long").alias("doc"), None
    n = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if n[0] == n[1] and isinstance(docs.schema["doc_id"].dataType, T.IntegralType):
        docs = docs.select(key, "text")
    else:
        docs, numbers = numbered(docs)
    texts = docs.select("doc", F.encode("text", "UTF-8").alias("raw"))
    found = (docs.select("doc", "text")
             .mapInArrow(parse, "trigger long, phrase long, doc long, start long, strings int")
             .repartition("trigger").sortWithinPartitions("trigger", "phrase", "doc")
             .mapInArrow(settle, "trigger long, doc long, start long, strings int"))
    found = written(found, "phrases")
    asked = found.where("trigger is not null")
    large = written(asked.groupBy("trigger").count().where(F.col("count") > most).select("trigger"),
                    "large-triggers")
    apart = None
    if not large.isEmpty():
        apart = (phrase_bytes(texts, asked.join(large, "trigger", "left_semi"))
                 .mapInArrow(list_strings, "string long, doc long, start long")
                 .repartition("string").sortWithinPartitions("string", "doc")
                 .mapInArrow(settle_strings, "doc long, start long, strings int"))
        asked = asked.join(large, "trigger", "left_anti")
    partly = (phrase_bytes(texts, asked)
              .repartition("trigger").sortWithinPartitions("trigger")
              .mapInArrow(compare, "doc long, start long, strings int"))
    if apart is not None:
        partly = partly.union(apart)
    gone = (found.where("trigger is null").select("doc", "start", "strings").union(partly).groupBy("doc")
            .agg(F.collect_list(F.struct("start", "strings")).alias("gone")))
    left = texts.join(gone, "doc", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    if numbers is None:
        return left
    return (left.withColumnRenamed("doc_id", "doc").join(numbers, "doc")
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept"))
