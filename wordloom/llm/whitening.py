"""Whitened coordinates of vectors, from the leading eigenvectors of their covariance.

The covariance matrix is never built.  A pass over the centred vectors X multiplies it with
a narrow block of directions Q, as X'(XQ) / n: every task adds up its own vectors, and Spark
sums the parts.  Between two passes a three-term recurrence builds a Chebyshev polynomial of
the covariance, which is small wherever unwanted eigenvalues lie and steep above them.  The
filtered block is made orthonormal (QR) and turned into approximate eigenvectors
(Rayleigh-Ritz), until their residuals certify every wanted one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import fresh_dir

# Vectors stored together, which a pass reads as one matrix.
BLOCK_ROWS = 4096
# Directions iterated beyond the wanted ones; more need fewer passes.
GUARD = 16
# Residual of a certified eigenvector, as a share of the largest eigenvalue, and filters tried before giving up.
TOLERANCE = 1e-13
MAX_ROUNDS = 40
# Steps that bound the smallest eigenvalue, and the highest degree of one filter.
BOUND_STEPS = 10
MAX_DEGREE = 12


@dataclass(frozen=True)
class Whitening:
    """``n`` distinct vectors with their ``sums`` by dimension; eigenvalues fall, ``directions`` has a column for each."""

    n: int
    sums: np.ndarray
    variance: float
    eigenvalues: np.ndarray
    directions: np.ndarray
    identity_error: float

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ self.directions / np.sqrt(self.eigenvalues)


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _packed(dims: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(parts: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([np.concatenate(parts).tobytes()], type=pa.binary())], names=["block"])

        held, size = [], 0
        for batch in batches:
            held.append(_matrix(batch.column(0), dims))
            size += len(held[-1])
            if size >= BLOCK_ROWS:
                yield block(held)
                held, size = [], 0
        if held:
            yield block(held)

    return run


def _sum_over(blocks: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors)``, a matrix, over all blocks; its rows meet by number, so tasks never send whole blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                own = part(np.frombuffer(block.as_buffer(), dtype=np.float64).reshape(-1, dims))
                total = own if total is None else total + own
        if total is not None:
            columns = [pa.array(np.arange(len(total), dtype=np.int32)), *(pa.array(np.ascontiguousarray(c)) for c in total.T)]
            yield pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])

    width = part(np.zeros((0, dims))).shape[1]
    names = [f"c{k}" for k in range(width)]
    sums = blocks.mapInArrow(run, ", ".join(["line int", *(f"{c} double" for c in names)])).groupBy("line").agg(*[F.sum(c) for c in names])
    return np.array([row[1:] for row in sorted(sums.collect())], dtype=np.float64).reshape(-1, width)


def _smallest(apply: Callable, dims: int, draw: np.random.Generator) -> float:
    """A lower bound of all eigenvalues, from a few Lanczos steps and what they leave over."""
    basis, diagonal, beside = [draw.standard_normal(dims)], [], []
    basis[0] /= np.linalg.norm(basis[0])
    for _ in range(min(BOUND_STEPS, dims)):
        image = apply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ image)
        known = np.stack(basis, axis=1)
        for _ in range(2):
            image = image - known @ (known.T @ image)
        beside.append(np.linalg.norm(image))
        if beside[-1] <= 1e-12 * max(diagonal):
            break
        basis.append(image / beside[-1])
    steps = np.diag(diagonal) + np.diag(beside[: len(diagonal) - 1], 1) + np.diag(beside[: len(diagonal) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(steps)[0] - beside[-1]))


def _filtered(apply: Callable, block: np.ndarray, image: np.ndarray, low: float, high: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``block``: at most 1 between ``low`` and ``high``, growing up to ``top``.

    ``image`` is the covariance times ``block``.  The degree keeps the growth within
    what the weakest direction of the block survives in floating point.
    """
    middle, half = (high + low) / 2, (high - low) / 2
    degree = int(np.clip(18 / np.arccosh(max((top - middle) / half, 1 + 1e-9)), 1, MAX_DEGREE))
    before, now = block, (image - middle * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) - middle * now) / half - before
    return now / np.linalg.norm(now, axis=0)


def leading_eigenvectors(apply: Callable, dims: int, wanted: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``apply`` multiplies it with a block of directions.  Directions without variance are left out.
    """
    draw = np.random.default_rng(seed)
    wanted = min(wanted, dims)
    width = min(dims, wanted + GUARD)
    low = _smallest(apply, dims, draw) if width < dims else 0.0
    block = np.linalg.qr(draw.standard_normal((dims, width)))[0]
    for _ in range(MAX_ROUNDS):
        image = apply(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        kept = values[:wanted] > 1e-12 * max(values[0], 0.0)
        residuals = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if values[0] <= 0 or (residuals <= TOLERANCE * values[0]).all():
            return values[:wanted][kept], block[:, :wanted][:, kept]
        high = max(values[-1], low + 1e-9 * values[0])
        block = np.linalg.qr(_filtered(apply, block, image, low, high, values[0]))[0]
    raise ArithmeticError(f"eigenvectors not certified after {MAX_ROUNDS} filters; residuals {residuals}")


def fit(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Learn a whitening from the distinct arrays of the one column of ``vectors``; None for an empty table.

    Arrays hold finite numbers, none null, and have one length.  Repeated ones count
    once.  Sums of whole numbers are exact below 2**53.
    """
    column = vectors.columns[0]
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    dims, spark, path = first[0], vectors.sparkSession, fresh_dir(vectors.sparkSession, "vectors")
    vectors.distinct().mapInArrow(_packed(dims), "block binary").write.parquet(path)
    blocks = spark.read.parquet(path)
    counted = _sum_over(blocks, dims, lambda x: np.append(x.sum(axis=0), len(x))[:, None])[:, 0]
    sums, n = counted[:-1], int(counted[-1])
    centre = sums / n

    def apply(block: np.ndarray) -> np.ndarray:
        return _sum_over(blocks, dims, lambda x: (x - centre).T @ ((x - centre) @ block)) / n

    variance = float(_sum_over(blocks, dims, lambda x: np.square(x - centre).sum(axis=0)[:, None]).sum()) / n
    values, directions = leading_eigenvectors(apply, dims, components)
    found = Whitening(n, sums, variance, values, directions, 0.0)
    if not len(values):
        return found

    def spread(x: np.ndarray) -> np.ndarray:
        own = found.project(x)
        return own.T @ own

    error = float(np.abs(_sum_over(blocks, dims, spread) / n - np.eye(len(values))).max())
    return Whitening(n, sums, variance, values, directions, error)


def add_whitened(rows: DataFrame, vector: str, whitening: Whitening, name: str = "whitened") -> DataFrame:
    """``rows`` with the whitened coordinates of ``vector``, an array column, in an array column ``name``.

    A column already called ``name`` is replaced.  Vectors are as :func:`fit` takes them.
    """
    rows = rows.drop(*[c for c in rows.columns if c.lower() == name.lower() != vector.lower()])
    at = next(i for i, c in enumerate(rows.columns) if c.lower() == vector.lower())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = whitening.project(_matrix(batch.column(at), len(whitening.sums)))
                offsets = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[str(i) for i in range(batch.num_columns + 1)])

    fields = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in rows.schema.fields]
    return rows.mapInArrow(run, ", ".join([*fields, f"`{name}` array<double>"]))
