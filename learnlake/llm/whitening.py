"""Whiten embeddings: uncorrelated components of variance one, from exactly known covariances.

Vectors are put on a whole-number grid, so sums are exact whatever their order.  Covariances come by
polarisation: Spark sums the squares of every centred dimension and of every sum of two dimensions, and
Var(a + b) - Var(a) - Var(b) is twice the covariance of a and b.  What reaches the driver is one number for
each pair of dimensions, however many vectors there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlake.llm.text import free_name

#: An entry c becomes floor(STEPS * c) + SHIFT.
STEPS = 64
SHIFT = 1_000_000
#: Grid values lie within this distance of SHIFT, so that sums of squares fit a decimal of 38 digits.
FARTHEST = 2**40
#: Components with a smaller share of the variance than this are rounding errors.
LEAST_SHARE = 1e-12
COMPONENTS = 32
BLOCK_ROWS = 4_096
WHOLE = pa.decimal128(38, 0)


def usable_rows(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(length, start, entries): the length of each vector, -1 if it can't be used, and where it starts.

    A vector is of no use if it is null or has an entry that is null, not finite or too far out.
    """
    length = pc.list_value_length(vectors).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.fill_null(vectors.flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
    start = np.cumsum(length) - length
    with np.errstate(over="ignore", invalid="ignore"):
        bad = np.r_[0, np.cumsum(~(np.abs(entries * STEPS) < FARTHEST))]
    wrong = (bad[start + length] > bad[start]) | (length == 0)
    return np.where(wrong, -1, length), start, entries


def grid_rows(start: np.ndarray, entries: np.ndarray, dimensions: int) -> Iterator[np.ndarray]:
    """Vectors of equal length on the grid, SHIFT left out, in blocks of bounded size."""
    for k in range(0, len(start), BLOCK_ROWS):
        yield np.floor(entries[start[k:k + BLOCK_ROWS, None] + np.arange(dimensions)] * STEPS).astype(np.int64)


def square_sums(values: np.ndarray, axis: int) -> np.ndarray:
    """Exact sums of squares; Python's own integers take over where 64 bits might not do."""
    most = int(np.abs(values).max(initial=0))
    if most * most * values.shape[axis] >= 2**63:
        values = values.astype(object)
        return (values * values).sum(axis=axis)
    return np.einsum("ij,ij->j" if axis == 0 else "ij,ij->i", values, values)


def sum_over_tasks(vectors: DataFrame, column: str, work: Callable[[Iterator[pa.Array]], dict[tuple[int, int], int]]
                   ) -> dict[tuple[int, int], int]:
    """Add up what ``work`` makes of each partition: exact whole numbers under two-part keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(batch.column(0) for batch in batches)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k[0] for k in found], pa.int32()), pa.array([k[1] for k in found], pa.int32()),
             pa.array([Decimal(int(v)) for v in found.values()], WHOLE)], ["a", "b", "total"])

    sums = vectors.select(column).mapInArrow(run, "a int, b int, total decimal(38,0)")
    return {(r.a, r.b): int(r.total) for r in sums.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}


def sum_dimensions(vectors: DataFrame, column: str) -> tuple[int, list[int]]:
    """Number of vectors and the sum of each dimension, over the vectors of the most frequent length."""
    def work(arrays: Iterator[pa.Array]) -> dict[tuple[int, int], int]:
        sums: dict[tuple[int, int], int] = {}
        for array in arrays:
            lengths, start, entries = usable_rows(array)
            for length in np.unique(lengths[lengths > 0]).tolist():
                rows = start[lengths == length]
                sums[length, -1] = sums.get((length, -1), 0) + len(rows)
                for block in grid_rows(rows, entries, length):
                    for i, total in enumerate(block.sum(axis=0).tolist()):
                        sums[length, i] = sums.get((length, i), 0) + total
        return sums

    sums = sum_over_tasks(vectors, column, work)
    n, length = max(((n, length) for (length, i), n in sums.items() if i < 0), default=(0, 0))
    return n, [sums[length, i] for i in range(length)]


def pair_squares(vectors: DataFrame, column: str, middle: list[int]) -> dict[tuple[int, int], int]:
    """Sums of squares of each dimension less its ``middle``, under (i, i), and of each sum of two, under (i, j)."""
    centre, size = np.array(middle, np.int64), len(middle)

    def work(arrays: Iterator[pa.Array]) -> dict[tuple[int, int], int]:
        sums = [np.zeros(size - i, object) for i in range(size)]
        for array in arrays:
            lengths, start, entries = usable_rows(array)
            for block in grid_rows(start[lengths == size], entries, size):
                block -= centre
                for i, total in enumerate(sums):
                    pairs = block[:, i:] + block[:, i:i + 1]
                    pairs[:, 0] = block[:, i]
                    total += square_sums(pairs, 0)
        return {(i, i + k): value for i, total in enumerate(sums) for k, value in enumerate(total)}

    return sum_over_tasks(vectors, column, work)


@dataclass(frozen=True)
class Whitening:
    """What is known of ``n`` vectors, and the components found.

    ``sums`` leaves SHIFT out.  ``directions`` holds a unit vector a column, by falling ``variance``;
    ``explained`` is each one's share of the whole variance.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variance: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening:
        """Find the components over all usable vectors."""
        n, sums = sum_dimensions(vectors, column)
        size = len(sums)
        middle = [round(Fraction(s, n)) for s in sums]
        squares = pair_squares(vectors, column, middle) if size else {}
        rest = [s - n * m for s, m in zip(sums, middle)]
        # n * n times the variance of each dimension and of each sum of two.
        spread = {(i, j): n * total - (rest[i] if i == j else rest[i] + rest[j]) ** 2
                  for (i, j), total in squares.items()}
        covariance = np.zeros((size, size))
        for (i, j), both in spread.items():
            twice = 2 * both if i == j else both - spread[i, i] - spread[j, j]
            covariance[i, j] = covariance[j, i] = twice / (2 * n * n)
        variance, directions = np.linalg.eigh(covariance) if size else (np.zeros(0), np.zeros((0, 0)))
        total = np.trace(covariance)
        kept = np.argsort(-variance, kind="stable")[:components]
        kept = kept[variance[kept] > LEAST_SHARE * total]
        return cls(n, sums, directions[:, kept], variance[kept], variance[kept] / (total or 1.0))

    def apply(self, vectors: pa.Array) -> tuple[np.ndarray, list, np.ndarray]:
        """Places of the usable vectors, their ``deviation`` and their whitened components."""
        lengths, start, entries = usable_rows(vectors)
        places = np.flatnonzero(lengths == (len(self.sums) or -2))
        wide = self.n * FARTHEST >= 2**62 or any(abs(s) >= 2**62 for s in self.sums)
        deviation, whitened = [], [np.zeros((0, len(self.variance)))]
        for block in grid_rows(start[places], entries, len(self.sums)):
            # n times the distance from the mean, still exact.
            apart = (block.astype(object) if wide else block) * self.n - np.array(self.sums, object if wide else np.int64)
            deviation += square_sums(apart, 1).tolist()
            whitened.append((apart / self.n).astype(float) @ self.directions / np.sqrt(self.variance))
        return places, deviation, np.concatenate(whitened)

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """How far the covariances of the whitened vectors are from the identity: the largest difference."""
        size = len(self.variance)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, products = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                found = self.apply(batch.column(0))[2]
                total += found.sum(axis=0)
                products += found.T @ found
            yield pa.RecordBatch.from_arrays([pa.array(range(size * size + size), pa.int32()),
                                              pa.array(np.r_[total, products.ravel()])], ["place", "total"])

        rows = vectors.select(column).mapInArrow(work, "place int, total double").groupBy("place").agg(F.sum("total"))
        sums = np.array([total for _, total in sorted(map(tuple, rows.collect()))]) / max(1, self.n)
        if not size:
            return 0.0
        # The mean is zero but for rounding.
        covariance = sums[size:].reshape(size, size) - np.outer(sums[:size], sums[:size])
        return float(np.abs(covariance - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors`` with ``deviation`` and ``whitened``.

    ``whitened`` has an entry for each component.  ``deviation`` is exact: the sum over dimensions of the square
    of n times the vector's distance from the mean, on the grid.  Left out are null vectors, those with a null,
    infinite or NaN entry or one beyond 10^10, and those of another length than most have.  Repeated rows
    count each.  Vectors that are all alike have no component.  New columns get an underscore where ``vectors`` has
    one of their name.
    """
    kind = pa.struct([("deviation", WHOLE), ("whitened", pa.list_(pa.float64()))])

    def run(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            places, deviation, found = model.apply(array)
            rows = np.full(len(array), -1)
            rows[places] = np.arange(len(places))
            ends = np.arange(len(places) + 1, dtype=np.int32) * found.shape[1]
            done = pa.StructArray.from_arrays(
                [pa.array([Decimal(d) for d in deviation], WHOLE),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))], fields=list(kind))
            yield done.take(pa.array(rows, mask=rows < 0))

    result = free_name(vectors, "result")
    made = F.arrow_udf(run, "deviation decimal(38,0), whitened array<double>").asNondeterministic()
    found = vectors.withColumn(result, made(F.col(column))).where(F.col(result).isNotNull())
    for name in ("deviation", "whitened"):
        found = found.withColumn(free_name(vectors, name), F.col(result)[name])
    return found.drop(result)
