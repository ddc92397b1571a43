"""File layout jobs for Parquet tables: sorted, partitioned and bucketed
copies, compaction and a fragmentation report.

Every job writes to a new folder and never over its source. Layouts are what
make Spark skip data: a copy range-partitioned and sorted on a column gives
each file a narrow min/max range for that column, so a pushed range filter
skips whole files; folder partitions are pruned by the planner; bucketed tables
with the same bucket count join without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.functions import round_div
from relata.sources.storage import path_of


def _by_range(df: DataFrame, keys: Sequence[str], files: int | None) -> DataFrame:
    # Without a file count the shuffle is sized by adaptive execution, which
    # merges neighbouring ranges into partitions of the advisory size.
    return df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``keys`` (``files`` files, or sized adaptively).

    Equal key values always land in one file, so file ranges never overlap. Rows
    whose first key is NULL go to files of their own, which a filter on that key skips.
    """
    first = F.col(keys[0])
    _by_range(df.where(first.isNotNull()), keys, files).sortWithinPartitions(*keys).write.parquet(path)
    unkeyed = df.where(first.isNull()).hint("rebalance")
    unkeyed.sortWithinPartitions(*keys).write.mode("append").parquet(path)


def write_partitioned(
    df: DataFrame, path: str, folders: Sequence[str], sort_by: Sequence[str], files: int | None = None
) -> None:
    """One folder per value of ``folders``, rows sorted by ``sort_by``.

    The rows are range-partitioned on the folder columns and the sort key, so a
    large folder is written by several tasks instead of one. The folders are named
    by copies of the columns, called ``<name>_folder``; the files keep the columns
    themselves, as a folder name can't tell an empty string from NULL. Readers
    filter on the copies to skip folders.
    """
    names = {f"{c}_folder": F.col(c) for c in folders}
    (
        _by_range(df, [*folders, *sort_by], files)
        .withColumns(names)
        .sortWithinPartitions(*names, *sort_by)
        .write.partitionBy(*names)
        .parquet(path)
    )


def write_bucketed(df: DataFrame, table: str, path: str, key: str, buckets: int) -> None:
    """Save ``df`` as a new catalog table at ``path``, bucketed and sorted on ``key``.

    An existing table of that name is never replaced.
    """
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)


def rows_per_file(spark: SparkSession, path: str) -> DataFrame:
    """(file_path, rows) for every data file of the table at ``path``.

    Counted from the Parquet scan's file metadata column, so only footers and
    row counts are read, never the data columns.
    """
    df = spark.read.parquet(path)
    return df.select(F.col("_metadata.file_path").alias("file_path")).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows")
    )


def fragmentation(spark: SparkSession, table: str, path: str, target_rows: int) -> DataFrame:
    """File count, rows, files under ``target_rows`` and the advice for one table."""
    per_file = rows_per_file(spark, path)
    stats = per_file.agg(
        F.count(F.lit(1)).alias("file_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count_if(F.col("rows") < target_rows).alias("small_files"),
    )
    pct = F.coalesce(
        round_div(F.col("small_files") * F.lit(100), F.col("file_count"), 1, "decimal(5,1)"),
        F.lit(0).cast("decimal(5,1)"),
    )
    advice = F.when(F.col("frag_pct") > 30, "REBUILD").when(F.col("frag_pct") > 10, "REORGANIZE").otherwise("OK")
    return stats.select(
        F.lit(table).alias("table_name"), "file_count", "row_count", "small_files", pct.alias("frag_pct")
    ).withColumn("recommendation", advice)


def rebuild(spark: SparkSession, source: str, target: str, sort_key: str, target_rows: int) -> None:
    """Rewrite every row sorted by ``sort_key`` into files of ``target_rows``.

    Each writer gets at least ``target_rows`` rows (when the table has that
    many) and cuts them into files of that size, so at most one file per
    writer is smaller than the target.
    """
    df = spark.read.parquet(source)
    total = df.count()
    writers = max(1, total // target_rows)
    (
        df.repartitionByRange(writers, sort_key)
        .sortWithinPartitions(sort_key)
        .write.option("maxRecordsPerFile", target_rows)
        .parquet(target)
    )


def reorganize(spark: SparkSession, source: str, target: str, target_rows: int) -> None:
    """Merge only the files under ``target_rows`` into full files; the others stay where they are.

    ``target`` gets the merged files and a manifest that lists them together with the
    large files of ``source``, which has to be kept. ``read_manifest`` reads the whole table.
    """
    per_file = rows_per_file(spark, source)
    is_small = F.col("rows") < target_rows
    small = per_file.where(is_small).collect()  # names and row counts of the files to merge
    files = per_file.where(~is_small)
    if small:
        merged = spark.read.parquet(*[path_of(r.file_path) for r in small]).coalesce(max(1, math.ceil(sum(r.rows for r in small) / target_rows)))
        merged.write.option("maxRecordsPerFile", target_rows).parquet(f"{target}/merged")
        files = files.unionByName(rows_per_file(spark, f"{target}/merged"))
    files.write.parquet(f"{target}/manifest")


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """The table that ``reorganize`` left at ``target``."""
    return spark.read.parquet(*[path_of(r.file_path) for r in spark.read.parquet(f"{target}/manifest").collect()])
