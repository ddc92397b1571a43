"""Embedding vectors on an integer grid, and exact totals over all of them.

Rounded down to a grid, sums and products of vectors are whole numbers: they come
out the same in any order, on any number of machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Grid values have to be smaller than this, so that squared distances fit into 64 bits.
LIMIT = 1 << 27


def grid_vectors(rows: DataFrame, vector_col: str, scale: int, keep: Sequence[str] | None = None) -> DataFrame:
    """Columns ``row`` and ``x``: the vector's components times ``scale``, rounded down.

    ``row`` holds the columns in ``keep``, by default all. Rows whose vector is null,
    empty, or holds a null or non-finite component are left out.
    """
    kept = rows.columns if keep is None else keep
    vector = F.col(f"`{vector_col}`")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return rows.where(finite & (F.size(vector) > 0)).select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.transform(vector, lambda c: F.floor(c.cast("double") * scale)).alias("x"),
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a batch as rows of a matrix; all need ``width`` components below the limit."""
    values = column.flatten().to_numpy()
    if (np.diff(column.offsets) != width).any():
        raise ValueError(f"vectors have different lengths; the first has {width} components")
    if len(values) and max(values.max(), -values.min()) >= LIMIT:
        raise OverflowError(f"a vector's component lies beyond {LIMIT} steps of the grid")
    return values.reshape(-1, width)


def totals(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> dict[int, int]:
    """Add up what ``measure`` gives for every batch of vectors: exact sums by place in its result.

    ``vectors`` has the column ``x``. The result's length depends on the measure alone,
    and so does what each task sends on. Places that add up to nothing may be missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(matrix(batch.column(0), width))
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": places, "total": np.atleast_1d(total)[places]})

    parts = vectors.select("x").mapInArrow(run, "place long, total long")
    sums = parts.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    return {r.place: int(r.total) for r in sums.collect()}
