"""Labelled documents for fitting: a held-out share and bounded samples, both by a hash of the id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.membership import may_occur
from relata.sources.workdir import cut


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: a checksum of its id as text, modulo the number of folds; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(f"`{id_col}`").cast("string")), F.lit(folds)), F.lit(0)).cast("int")


def sample_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str, most: int
) -> DataFrame:
    """About ``most`` documents of each label as id, label, text, chosen by a hash of the id; written once.

    The ids are drawn first, at a rate that follows from the label's count, so only
    the texts of the sample travel. Rows without a label or an id are left out.
    """
    label = F.col(f"`{label_col}`")
    known = labels.where(label.isNotNull()).select(F.col(f"`{id_col}`").alias("id"), label.alias("label"))
    counts = known.groupBy("label").count().withColumnRenamed("label", "_label")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(29), "id"), 11) / F.lit(float(1 << 53))
    chosen = (
        known.join(F.broadcast(counts), F.col("label") == F.col("_label"))  # one row for each label
        .where(draw * F.col("count") < most)
        .select("id", "label")
    )
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return cut(may_occur(texts, F.col("id"), chosen.select("id")).join(chosen, "id").select("id", "label", "text"))
