"""Compress vectors to short codes: each part is replaced by the number of its nearest codebook entry.

Codebooks are refined as in k-means, on vectors rounded down to a grid. Distances
are exact: integers are split into limbs so small that the products of a
floating-point matrix multiplication stay below 2**53, where every whole number has
its own double, and the limbs' products are put together in 64-bit integers. So
ties are real ties, and every run gives the same codes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.llm.vectors import grid_vectors, matrix, totals

#: Grid steps in 1.0.
SCALE = 256


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of the values in base 2**bits as doubles, lowest first; the last one carries the sign."""
    digits = []
    while len(values) and max(values.max(), -values.min()) > 1 << bits:
        digits.append((values & ((1 << bits) - 1)).astype(float))
        values = values >> bits
    return [*digits, values.astype(float)]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of two integer matrices, exact if its entries fit into 64 bits."""
    bits = (53 - left.shape[1].bit_length()) // 2
    total = np.zeros((len(left), right.shape[1]), np.int64)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(_limbs(right, bits)):
            total += (a @ b).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the nearest entry of every part, the first of equally near ones, and the squared distance."""
    parts, _, width = codebooks.shape
    codes = np.empty((len(vectors), parts), np.int64)
    errors = (vectors**2).sum(1)
    for p, book in enumerate(codebooks):
        away = (book**2).sum(1) - 2 * dot_products(vectors[:, p * width : (p + 1) * width], book.T)
        codes[:, p] = away.argmin(1)
        errors += away.min(1)
    return codes, errors


def fit_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> np.ndarray | None:
    """Codebooks as an array [part, entry, position], or None without any usable vector.

    They start as the parts of the vectors with the smallest ids, null ids last and
    equal ids by vector; fewer vectors give fewer entries. Each round assigns every
    vector of the table and replaces each entry by the mean of its parts, rounded
    down; unused entries stay. See ``grid_vectors`` for the rows that are left out.
    """
    usable = grid_vectors(vectors, vector_col, SCALE, [id_col])
    first = usable.orderBy(F.asc_nulls_last(F.col("row").getField(id_col)), "x").limit(entries).collect()
    if not first:
        return None
    length = len(first[0].x)
    if any(len(r.x) != length for r in first):
        raise ValueError(f"vectors have different lengths; the first has {length} components")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    books = np.array([r.x for r in first]).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refine(usable, books)
    return books


def _refine(usable: DataFrame, books: np.ndarray) -> np.ndarray:
    parts, entries, width = books.shape

    def measure(x: np.ndarray) -> np.ndarray:
        """For every part and entry the sum of the parts assigned to it, and their number."""
        codes, _ = nearest(x, books)
        sums = np.zeros((parts, entries, width + 1), np.int64)
        counted = np.dstack([x.reshape(-1, parts, width), np.ones((len(x), parts, 1), np.int64)])
        np.add.at(sums, (np.arange(parts), codes), counted)
        return sums.ravel()

    found = totals(usable, parts * width, measure)
    refined = books.copy()
    for p, e in np.ndindex(parts, entries):
        at = (p * entries + e) * (width + 1)
        if count := found.get(at + width, 0):
            refined[p, e] = [found.get(at + k, 0) // count for k in range(width)]
    return refined


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray | None, vector_col: str = "embedding", keep: Sequence[str] | None = None
) -> DataFrame:
    """Every usable row as struct ``row`` with struct ``found``: code, one entry number for each part, and error.

    ``error`` is the squared distance, in grid steps, between the vector and what
    its code stands for. ``keep`` names the columns to carry, by default all.
    Repeated rows are coded each. Without codebooks there are no rows.
    """
    usable = grid_vectors(vectors, vector_col, SCALE, keep)
    shape = T.StructType([usable.schema["row"], T.StructField("found", T.StructType.fromDDL("code array<int>, error long"))])
    if codebooks is None:
        return vectors.sparkSession.createDataFrame([], shape)
    parts, _, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest(matrix(batch.column(1), parts * width), codebooks)
            bounds = np.arange(len(codes) + 1, dtype=np.int32) * parts
            code = pa.ListArray.from_arrays(pa.array(bounds), pa.array(codes.ravel(), pa.int32()))
            found = pa.StructArray.from_arrays([code, pa.array(errors)], ["code", "error"])
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["row", "found"])

    return usable.mapInArrow(run, shape)
