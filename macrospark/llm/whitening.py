"""Whitening of embeddings: uncorrelated components of variance one.

Equal vectors are grouped first. Their number of copies is the weight with which
they enter means and covariance, so each distinct vector is multiplied and
whitened once, whatever its copies, and then joined back to its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.shared import written
from macrospark.llm.vectors import matrix, totals, whole_numbers

SCALE, SHIFT = 1024, 100_000


@dataclass
class Whitening:
    """``rows`` has vec_id, deviation and whitened (an array with one value for
    each component) of every vector; ``size`` is the number of vectors fitted,
    ``explained`` each component's share of the whole variance, and
    ``identity_error`` how far the covariance of the whitened values is from the
    identity at most."""

    rows: DataFrame
    size: int
    explained: list[float]
    identity_error: float


def covariance(vectors: DataFrame, column: str, dimension: int, size: int, centre: np.ndarray) -> np.ndarray:
    """The covariance of ``column`` with the weights in ``weight``, which sum to
    ``size``. ``centre`` is subtracted before anything is multiplied; what it
    differs from the mean is corrected after."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        z = matrix(batch.column(column), dimension) - centre
        weighted = z * batch.column("weight").to_numpy()[:, None]
        return np.vstack([weighted.T @ z, weighted.sum(axis=0)])

    found = totals(vectors.select(column, "weight"), products, "double") / size
    return found[:-1] - np.outer(found[-1], found[-1])


def whiten(vectors: DataFrame, components: int = 8, weights: str = "copies") -> Whitening | None:
    """Project ``embedding`` of every sound vector on the largest principal
    components, each scaled to variance one.

    Components of vectors count as whole numbers x = floor(1024 c) + 100000, so
    sums are exact and reruns agree. With ``weights`` "copies" every row counts
    in the fit; with "one" every distinct vector counts once. ``deviation`` is
    the sum over dimensions of (n x - S)^2, with n the fitted vectors and S
    their sums, as an exact decimal.

    Null vectors, and those with null, non-finite or huge entries, are left out;
    so are vectors of another length than most have. A component without any
    variance, as when all vectors are equal, has the value null. None is
    returned if no vector is left. Repeated vec_ids stay as they are.
    """
    if weights not in ("copies", "one"):
        raise ValueError(f"weights must be copies or one, not {weights!r}")
    rows = whole_numbers(vectors, SCALE, SHIFT)
    weight = F.count(F.lit(1)) if weights == "copies" else F.max(F.lit(1).cast("long"))
    distinct = written(rows.where(F.size("x") > 0).groupBy("x").agg(weight.alias("weight")), "vectors")
    lengths = distinct.groupBy(F.size("x").alias("length")).agg(F.sum("weight").alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if usual is None:
        return None
    d, n = usual.length, usual.n
    distinct = distinct.where(F.size("x") == d)

    sums = totals(distinct, lambda b: (matrix(b.column("x"), d).astype(np.int64)
                                       * b.column("weight").to_numpy()[:, None]).sum(axis=0), "long")
    # With a whole number as centre, the products are whole and their sums exact.
    spread = covariance(distinct, "x", d, n, np.rint(sums / n))
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    varied = int((values > values[0] * d * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    project = axes[:, :varied] / np.sqrt(values[:varied])
    flat = [None] * (len(values) - varied)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), d).astype(np.int64)
            apart = (n * x - sums).astype(object)
            deviation = pa.array([Decimal(v) for v in (apart * apart).sum(axis=1)], pa.decimal128(38, 0))
            # (n x - S) / n keeps all digits that x - S / n would lose.
            white = pa.array([[*v, *flat] for v in ((n * x - sums) / n @ project).tolist()],
                             pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), deviation, white],
                                             names=["x", "weight", "deviation", "whitened"])

    white = written(distinct.mapInArrow(
        run, "x array<int>, weight long, deviation decimal(38,0), whitened array<double>"), "whitened")
    error = 0.0
    if varied:
        head = white.select(F.slice("whitened", 1, varied).alias("head"), "weight")
        error = float(np.abs(covariance(head, "head", varied, n, np.zeros(varied)) - np.eye(varied)).max())
    trace = float(np.trace(spread))
    return Whitening(rows.join(white.drop("weight"), "x").drop("x"), n,
                     [float(v) / trace if trace else 0.0 for v in values], error)
