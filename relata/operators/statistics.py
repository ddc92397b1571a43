"""Column statistics that are kept per data file and merged when asked for.

Every file of a table is summarised once: its rows and, per column, its NULLs and a
HyperLogLog sketch of its values. Sketches merge without loss, so statistics of a
table that has grown need only its new files to be read, and files that are gone drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.sources import storage

#: Base-2 logarithm of a sketch's registers; 2**12 keep the relative error near 1.6%.
REGISTERS = 12


def _summaries(stored: DataFrame) -> DataFrame:
    """One row for each data file that ``stored`` reads."""
    columns = stored.columns
    aggregates = [F.count(F.lit(1)).alias("row_count")]
    for c in columns:
        digest = F.when(F.col(c).isNotNull(), F.xxhash64(c))
        aggregates += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"), F.hll_sketch_agg(digest, REGISTERS).alias(f"{c}__values")]
    return stored.select(F.col("_metadata.file_path").alias("file_path"), *columns).groupBy("file_path").agg(*aggregates)


def refresh_statistics(spark: SparkSession, table: str, schema: str, store: str) -> DataFrame:
    """Summaries of all files of the Parquet table at ``table``; only those that ``store`` lacks are read and added to it."""
    current = spark.read.schema(schema).parquet(table).select(F.col("_metadata.file_path").alias("file_path")).distinct()
    known = spark.read.parquet(store).select("file_path") if storage.exists(spark, store) else current.limit(0)
    # File names only, as in every listing that Spark makes itself.
    new = [storage.path_of(r.file_path) for r in current.join(known, "file_path", "left_anti").collect()]
    if new or not storage.exists(spark, store):
        _summaries(spark.read.schema(schema).parquet(*(new or [table]))).write.mode("append").parquet(store)
    return spark.read.parquet(store).join(current, "file_path", "left_semi")


def merged_statistics(summaries: DataFrame) -> DataFrame:
    """One row per column: column_name, row_count, null_count and approx_distinct, from the files' summaries."""
    columns = [c.removesuffix("__nulls") for c in summaries.columns if c.endswith("__nulls")]
    merged = summaries.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["row_count", *(f"{c}__nulls" for c in columns)]],
        *[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"{c}__values")), F.lit(0)).alias(f"{c}__values") for c in columns],
    )
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("null_count"), F.col(f"{c}__values").cast("double").alias("approx_distinct"))
        for c in columns
    ])
    return merged.select("row_count", F.explode(per_column).alias("_c")).select(
        "_c.column_name", "row_count", "_c.null_count", "_c.approx_distinct"
    )
