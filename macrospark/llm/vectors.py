"""Embedding vectors as whole numbers, and sums over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vectors with a larger component count as damaged, like those that hold NaN:
# sums of squares of what is below stay exact in 64 bits.
LARGEST = float(1 << 19)


def whole_numbers(vectors: DataFrame, scale: int, shift: int = 0, dimension: int | None = None) -> DataFrame:
    """Columns vec_id and x: floor(scale * component) + shift for every component
    of ``embedding``, as an array of int.

    Rows are left out whose vector is null, holds null, NaN, an infinity or a
    component beyond ``LARGEST``, or has another length than ``dimension`` if given.
    """
    sound = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    if dimension is not None:
        sound = (F.size("embedding") == dimension) & sound
    x = F.transform("embedding", lambda c: (F.floor(c.cast("double") * scale) + shift).cast("int"))
    return vectors.where(sound).select("vec_id", x.alias("x"))


def matrix(column: pa.Array, dimension: int) -> np.ndarray:
    """A column of arrays of equal length as a matrix with a row for each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def totals(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray | None:
    """The sum of ``measure`` over all batches of ``df``, as long or double.

    ``measure`` returns arrays of one fixed shape. Each task adds up its own and
    Spark sums them place by place, so the driver gets one number for each
    place, however many rows there are. None for a table without rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                one = measure(batch)
                total = one if total is None else total + one
        if total is not None:
            shape = pa.array([list(total.shape)] * total.size, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), shape,
                                              pa.array(total.ravel())], names=["at", "shape", "total"])

    parts = df.mapInArrow(run, f"at int, shape array<int>, total {kind}")
    rows = parts.groupBy("at", "shape").agg(F.sum("total").alias("total")).orderBy("at").collect()
    return np.array([r.total for r in rows]).reshape(rows[0]["shape"]) if rows else None
