"""Whiten embeddings: rotate and scale them so that their leading directions are alike.

Each entry becomes a whole number, 256 times the entry rounded down.  The fit
sees each distinct vector once, so many copies of one text's embedding do not bend
it, and all its sums are taken over stored blocks of vectors: a block is centred,
multiplied and summed where it lies, and only sums of the size of one vector per
component reach the driver.  The covariance matrix itself is never built.  Its
largest eigenvalues and their vectors come from `leading_eigenpairs`, which asks
for its products with a few vectors at a time.

Defined results: vectors that are null or hold null or non-finite entries are left
out.  So are vectors of another length than most (the longer one in a tie) and
empty ones.  Directions without variance are no components, so equal vectors, a
single one or an empty table have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.eigenpairs import leading_eigenpairs
from hourglass.sources.scratch import Scratch

SCALE = 256

# Bytes of the vectors that are stored and multiplied together.
BLOCK_BYTES = 8 << 20


@dataclass(frozen=True)
class Whitening:
    """What `whiten` needs: size and sums of the fitted vectors, and their components.

    `components` has one unit vector per row, by falling variance; `explained` is
    each one's share of the whole variance, and `identity_error` how far the fitted
    vectors' covariance is from the identity once they are whitened.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """The vector in whole numbers, or null if an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    unusable = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.when(~unusable, F.transform(entries, lambda c: F.floor(c * SCALE)))


def fit_whitening(vectors: DataFrame, n_components: int = 4) -> Whitening:
    """Learn a whitening from the distinct vectors of `vectors` (embedding)."""
    whole = vectors.select(whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    lengths = whole.groupBy(F.size("x").alias("length")).count()
    most_common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most_common is None:
        nothing = np.zeros(0)
        return Whitening(0, nothing.astype(np.int64), np.zeros((0, 0)), nothing, nothing, 0.0)
    length = most_common["length"]
    scratch = Scratch(vectors.sparkSession, "whitening")
    blocks = scratch.save(whole.where(F.size("x") == length).distinct().mapInArrow(_pack, "vectors binary"))

    counted = _summed(blocks, length, lambda x: np.append(x.sum(axis=0), len(x)))
    n, sums = int(counted[-1]), counted[:-1]
    mean = sums / n

    def product(block: np.ndarray) -> np.ndarray:
        def centred(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ block)

        return _summed(blocks, length, centred).reshape(block.shape) / n

    whole_variance = _summed(blocks, length, lambda x: np.square(x - mean).sum(keepdims=True))[0, 0] / n
    variances, components = leading_eigenpairs(product, length, min(n_components, length))
    real = variances > length * np.finfo(float).eps * whole_variance
    variances, components = variances[real], components[:, real]

    def products_of_whitened(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ components / np.sqrt(variances)
        return white.T @ white

    error = 0.0
    if len(variances):
        covariance = _summed(blocks, length, products_of_whitened).reshape(len(variances), -1) / n
        error = float(abs(covariance - np.eye(len(variances))).max())
    scratch.drop(blocks)
    return Whitening(n, sums, components.T, variances, variances / whole_variance if whole_variance else variances, error)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """One row (vec_id, deviation, whitened) per usable row of `vectors` (vec_id, embedding).

    `whitened` has one number per component.  `deviation` is the exact sum of
    (n * x - S)**2 over the entries x, for n fitted vectors with the sums S.
    """
    mean = fitted.sums / max(fitted.n, 1)
    to_white = fitted.components.T / np.sqrt(fitted.variances)
    sum_squares = sum(int(s) ** 2 for s in fitted.sums)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(fitted.sums))
            white = (x - mean) @ to_white
            squares, mixed = np.square(x).sum(axis=1), x @ fitted.sums
            deviation = [Decimal(fitted.n**2 * s - 2 * fitted.n * m + sum_squares) for s, m in zip(squares.tolist(), mixed.tolist(), strict=True)]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id"),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)),
                    "whitened": pa.array(list(white), pa.list_(pa.float64())),
                }
            )

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers(F.col("embedding")).alias("x"))
    usable = rows.where((F.size("x") == len(fitted.sums)) & (F.size("x") > 0))
    return usable.mapInArrow(apply, "vec_id long, deviation decimal(38,0), whitened array<double>")


def _matrix(rows: pa.Array, length: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, length)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        length = len(batch.column("x")[0])
        x = _matrix(batch.column("x"), length)
        step = max(1, BLOCK_BYTES // (8 * length))
        packed = [x[at : at + step].astype("<i8").tobytes() for at in range(0, len(x), step)]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["vectors"])


def _summed(blocks: DataFrame, length: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part` over all blocks; each task adds up its own, and Spark the tasks'."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for packed in batch.column("vectors"):
                value = part(np.frombuffer(packed.as_buffer(), "<i8").reshape(-1, length))
                total = value if total is None else total + value
        if total is not None:
            flat = total.reshape(-1)
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(flat)), pa.int32()), "part": flat})

    kind = part(np.zeros((1, length), np.int64))
    number = "long" if kind.dtype == np.int64 else "double"
    parts = blocks.mapInArrow(each, f"place int, part {number}").groupBy("place").agg(F.sum("part").alias("total"))
    totals = parts.orderBy("place").toPandas()["total"].to_numpy()
    return totals.reshape(kind.shape)
