"""Words and rolling hashes of whole batches of texts, as numpy arrays.

A batch of texts is handled as one array of UTF-8 bytes with row offsets, so
no Python code runs per word. Words are maximal runs of characters other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# The regular expression of a word, for Spark's and Python's engines alike.
WORD = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(texts: pa.Array, limit: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into groups of rows of about ``limit`` bytes (one
    row at least): first row, end row, bytes, offsets of the rows in them.
    A null text counts as empty."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) else "")
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    n = len(texts)
    if not n:
        return
    at = np.frombuffer(ends, wide)[texts.offset:texts.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, j, raw[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each row (with the
    number of words last)."""
    solid = ~SPACE[data]
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first] = solid[first]
    end[last] = solid[last]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for k, base in enumerate((BASE, INVERSE)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            _powers[k] = np.cumprod(p)
    return _powers[0][:n], _powers[1][:n]


class RollingHash:
    """Hashes of any spans of an array of values, from one running sum."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        p, self.shift = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * p[:n], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the values from each start to each end (exclusive)."""
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])


def append(docs: DataFrame, measure: Callable[[np.ndarray, np.ndarray], tuple], added: str,
           text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with columns that ``measure`` derives from each whole text.

    ``measure`` takes the bytes of some texts and their offsets and returns one
    array per column of ``added`` (a DDL string). Texts pass through in small
    groups, so memory depends on the longest text, not on the table. Columns of
    ``docs`` with an added name are replaced; the text itself is left out on demand.
    """
    new = T.StructType.fromDDL(added)
    docs = docs.drop(*new.names).withColumn(text, F.col(text).cast("string"))
    at = docs.columns.index(text)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    kept = [i for i in range(len(docs.columns)) if keep_text or i != at]
    schema = T.StructType([*[docs.schema.fields[i] for i in kept], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(data, offsets) for _, _, data, offsets in slices(batch.column(at))]
            if parts:
                made = [pa.array(np.concatenate(x), t) for x, t in zip(zip(*parts), types)]
                yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *made],
                                                 names=schema.names)

    return docs.mapInArrow(run, schema)


def running(flags: np.ndarray) -> np.ndarray:
    """How many of the flags before each place are set; one more entry than flags."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the flags between each two offsets are set."""
    return np.diff(running(flags)[offsets])


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every line; a line feed ends a line."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([offsets[1:], breaks]))
    count = 1 + np.diff(np.searchsorted(breaks, offsets))
    return starts, ends, np.repeat(np.arange(len(offsets) - 1), count)
