"""A filter of fixed size that keeps wide rows from being shuffled.

To keep the rows whose key occurs in another, possibly large set of keys, a
join has to shuffle the rows with all they carry. ``may_occur`` first hashes
the keys into a bitmap of fixed size, broadcasts that, and drops most of the
other rows where they are read. It never drops a row whose key occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 64-bit words in the bitmap: at most so many rows are broadcast, whatever the input.
WORDS = 1 << 17


def may_occur(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among the values of the one column of ``keys``; null never is.

    About n / (64 * WORDS) of the other rows pass for n keys, so a consumer that
    needs certainty joins or groups the rest. The columns of ``rows`` stay as they are.
    """
    return _look_up(rows, key, keys, "inner").where("_found").select("_row.*")


def cannot_occur(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows that ``may_occur`` drops, those with a null ``key`` among them; they need no shuffle."""
    return _look_up(rows, key, keys, "left").where("_found is null or not _found").select("_row.*")


def _look_up(rows: DataFrame, key: Column, keys: DataFrame, how: str) -> DataFrame:
    """Rows as struct ``_row`` with ``_found``: whether the bit of their key is set."""
    (name,) = keys.columns
    digest = F.xxhash64(F.col(f"`{name}`"))
    bitmap = (
        keys.where(F.col(f"`{name}`").isNotNull())
        .select(
            F.pmod(digest, F.lit(WORDS)).alias("_word"),
            F.call_function("shiftleft", F.lit(1).cast("long"), _bit_of(digest)).alias("_bit"),
        )
        .groupBy("_word")
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    packed = rows.select(
        F.struct("*").alias("_row"), F.when(key.isNotNull(), F.xxhash64(key)).alias("_digest")
    ).withColumn("_word", F.pmod("_digest", F.lit(WORDS)))
    found = F.getbit("_bits", _bit_of(F.col("_digest"))) == 1
    return packed.join(F.broadcast(bitmap), "_word", how).select("_row", found.alias("_found"))


def _bit_of(digest: Column) -> Column:
    """The top six bits of a digest: which of a word's 64 bits stands for it."""
    return F.shiftrightunsigned(digest, 58).cast("int")
