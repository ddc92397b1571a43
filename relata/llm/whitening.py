"""Whiten embeddings: centre them and scale their main directions to variance 1.

Covariances come from exact integers. Vectors are rounded down to a grid; the bits
of each dimension, taken across many rows, are packed into machine words, one run
of words for each bit plane. The product of two dimensions summed over the rows is
then a weighted count of the bits that two planes share. The sums are centred as
whole numbers too, so only the last step, finding the directions, rounds at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.llm.vectors import grid_vectors, matrix, totals

#: Grid steps in 1.0.
SCALE = 256


class Whitening(NamedTuple):
    """What fitting finds out; ``directions`` has a column for each component, by falling variance.

    ``explained`` is each component's share of all variance. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    count: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def bit_products(x: np.ndarray) -> np.ndarray:
    """The matrix x.T @ x of an integer matrix, by counting the bits that bit planes share."""
    rows, width = x.shape
    low = x.min(0)
    shifted = np.zeros((width, -(-rows // 64) * 64), np.int64)
    shifted[:, :rows] = (x - low).T
    bits = int(shifted.max()).bit_length()
    planes = np.concatenate(
        [np.packbits((shifted >> b & 1).astype(bool), axis=1).view(np.uint64) for b in range(bits)]
        or [np.zeros((0, 1), np.uint64)]
    )
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        shared[k, k:] = shared[k:, k] = np.bitwise_count(planes[k:] & plane).sum(1, dtype=np.int64)
    weights = 1 << np.arange(bits)
    products = np.einsum("a,aibj,b->ij", weights, shared.reshape(bits, width, bits, width), weights)
    sums = weights @ shared.diagonal().reshape(bits, width)
    # Undo the shift: every value is its shifted one plus the dimension's lowest.
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = 4) -> Whitening | None:
    """Fit on each distinct vector once, so that copies don't bend the directions; None without any usable vector.

    See ``grid_vectors`` for the rows that are left out. At most as many components
    are found as vectors have dimensions.
    """
    usable = grid_vectors(vectors, vector_col, SCALE, [])
    first = usable.select(F.size("x").alias("width")).first()
    if first is None:
        return None
    width = first.width
    upper = np.triu_indices(width + 1)

    def measure(x: np.ndarray) -> np.ndarray:
        # A dimension of ones adds the sums and the number of vectors to the products.
        return bit_products(np.column_stack([x, np.ones(len(x), np.int64)]))[upper]

    found = totals(usable.select("x").distinct(), width, measure)
    products = np.zeros((width + 1, width + 1), object)
    for place, (i, j) in enumerate(zip(*upper, strict=True)):
        products[i, j] = products[j, i] = found.get(place, 0)
    count, sums = products[width, width], products[width, :width]
    covariance = ((count * products[:width, :width] - np.outer(sums, sums)) / count**2).astype(float)

    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    total = covariance.trace()
    # What rounding leaves of a direction without any variance can't be scaled to 1.
    variances = np.where(variances > total * width * np.finfo(float).eps, variances, 0.0)
    real = variances > 0
    scaled = directions[:, real] / np.sqrt(variances[real])
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(real.sum())).max(initial=0.0)
    return Whitening(count, list(sums), directions, variances, variances / (total or 1.0), float(error))


def whiten_vectors(
    vectors: DataFrame, model: Whitening | None, vector_col: str = "embedding", keep: Sequence[str] | None = None
) -> DataFrame:
    """Every usable row as struct ``row`` with struct ``found``: whitened and deviation.

    ``whitened`` has one double for each component, null where the fitted vectors don't
    vary. ``deviation`` is the exact squared distance to the mean in grid steps, times
    the square of the number of fitted vectors. ``keep`` names the columns to carry, by
    default all. Repeated rows come back each. Without a model there are no rows.
    """
    usable = grid_vectors(vectors, vector_col, SCALE, keep)
    schema = "whitened array<double>, squares long, products long"
    shape = T.StructType([usable.schema["row"], T.StructField("found", T.StructType.fromDDL(schema))])
    if model is None:
        rows = vectors.sparkSession.createDataFrame([], shape)
        return rows.select("row", F.struct("found.whitened", F.lit(None).cast("decimal(38,0)").alias("deviation")).alias("found"))
    # The mean as a whole number and a rest below 1, in parts of the number of vectors.
    whole = np.array([s // model.count for s in model.sums])
    rest = np.array([s % model.count for s in model.sums])
    components = len(model.variances)
    flat = model.variances == 0
    scaled = model.directions / np.sqrt(np.where(flat, 1.0, model.variances))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = matrix(batch.column(1), len(whole)) - whole
            values = (away - rest / model.count) @ scaled
            bounds = np.arange(len(away) + 1, dtype=np.int32) * components
            gaps = np.broadcast_to(flat, values.shape).ravel()
            whitened = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel(), mask=gaps))
            found = [whitened, pa.array((away**2).sum(1)), pa.array(away @ rest)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays(found, ["whitened", "squares", "products"])], ["row", "found"]
            )

    count = F.lit(Decimal(model.count))
    inner = count * F.col("found.squares").cast("decimal(20,0)") - 2 * F.col("found.products").cast("decimal(20,0)")
    deviation = count * inner.cast("decimal(38,0)") + F.lit(Decimal(sum(int(r) ** 2 for r in rest)))
    return usable.mapInArrow(run, shape).select(
        "row", F.struct("found.whitened", deviation.cast("decimal(38,0)").alias("deviation")).alias("found")
    )
