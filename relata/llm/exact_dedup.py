"""Exact duplicates by progressive refinement, in DataFrame functions only.

Texts that are equal have the same length, the same beginning and the same
digest. Each step looks only at what the one before left over: lengths that
occur once are settled without reading a character, then unequal beginnings
are, and only the rest are digested whole to find groups. Between the steps
only a bitmap of fixed size travels (see ``membership``), so texts never enter
a shuffle, and a group of any size is one row of partial counts per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.membership import may_occur
from relata.llm.text import ascii_lower

#: Characters of a text's beginning that the second step compares.
PREFIX = 128


def normalised(text: Column) -> Column:
    """What is compared: the text with A to Z lower-cased; null counts as empty."""
    return ascii_lower(F.coalesce(text, F.lit("")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text that several rows share: text_sha256, keep_id (the largest id), group_size.

    Null ids count in the size and are never the id to keep unless all are null.
    An empty table gives no groups.
    """
    rows = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")
    )
    # Lower-casing A-Z changes no length, so the first step needs no normalised text.
    length = F.octet_length("text")
    beginning = F.xxhash64(length, ascii_lower(F.substring("text", 1, PREFIX)))
    same_length = may_occur(rows, length, _repeated(rows.select(length.alias("key"))))
    same_start = may_occur(same_length, beginning, _repeated(same_length.select(beginning.alias("key"))))
    return (
        same_start.groupBy(F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1")
    )


def _repeated(keys: DataFrame) -> DataFrame:
    return keys.groupBy("key").count().where("count > 1").select("key")


def mark_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: text_sha256, keep_id, group_size, kept.

    A text of its own keeps its row. Rows that repeat both id and text count
    each and are kept alike, as nothing tells them apart. ``keep`` names the
    columns to carry, by default all; it holds the id.
    """
    groups = duplicate_groups(docs, id_col, text_col)
    carried = docs.columns if keep is None else keep
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.sha2(normalised(F.col(f"`{text_col}`")), 256).alias("text_sha256")
    )
    own = F.col("row").getField(id_col)
    keep = F.when(F.col("group_size").isNull(), own).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "row",
        F.struct(
            "text_sha256",
            keep.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep.eqNullSafe(own).alias("kept"),
        ).alias("found"),
    )


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, also where rows repeat both id and text or have no id."""
    kept = mark_duplicates(docs, id_col, text_col).where("found.kept")
    # Only texts that several rows share can be left twice; the others aren't shuffled.
    shared = kept.where("found.group_size > 1").select("row", "found.text_sha256").dropDuplicates(["text_sha256"])
    return kept.where("found.group_size = 1").select("row.*").union(shared.select("row.*"))
