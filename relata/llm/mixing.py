"""Mix sources to target weights by repeating documents.

Tokens are summed per source, a repetition rate is derived for each source, and
every document is emitted floor(rate) times plus one more copy with probability
equal to the fraction. The draw is a hash of the document and a seed, so a rerun
takes the same documents and no state is kept. Draws alone would miss the target of
a small source by a good part, so the level below which a draw wins is set for each
source where the words of the winners come nearest to what the fraction asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relata.llm.text import SPACED, count_words, measure_texts
from relata.operators.keys import dense_number
from relata.sources.workdir import cut


#: Rows of one source each that may be broadcast.
BROADCAST_SOURCES = 100_000
#: Different draws; a source's level lies between two of them.
DRAWS = 1 << 16


def _measure_sizes():
    return lambda data, bounds: {"size": count_words(data, bounds, SPACED)}


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn. They share
    ``share`` times all words by weight; no source gets over ``most_repeats`` times
    its own, and what it can't take is shared again by weight until none is above.
    Each round asks Spark for two sums, however many sources there are.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = dense_number(sizes, order, "_rank", start=0)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    table = cut(
        ranked.withColumn("_weight", F.get(turns, F.pmod("_rank", F.lit(len(weights))).cast("int")))
        .withColumn("_most", F.col("source_size") * F.lit(float(most_repeats)))
        .drop("_rank")
    )
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * min(share, most_repeats)
    level, full = 0.0, F.lit(False)
    while True:
        taken, weight = table.agg(
            F.sum(F.when(full, F.col("_most")).otherwise(0.0)), F.sum(F.when(~full, F.col("_weight")))
        ).first()
        raised = (total - taken) / weight if weight else level
        if raised <= level * (1 + 1e-12):
            break
        level = raised
        full = F.col("_weight") * level >= F.col("_most")
    return table.withColumn("target", F.least(F.col("_weight") * level, F.col("_most"))).drop("_weight", "_most")


def winning_draws(words: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each source's target ``whole``, the copies that all get, and ``level``: lower draws get one more.

    ``words`` has the words of each source and draw, at most ``DRAWS`` rows a source.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets.withColumn("whole", whole).withColumn("_goal", F.col("target") - F.col("whole") * F.col("source_size"))
    upwards = Window.partitionBy("_of").orderBy("draw")
    levels = (
        words.withColumnRenamed("source", "_of")
        .withColumn("_won", F.sum("words").over(upwards))
        .join(goals.select("source", "_goal"), F.col("_of").eqNullSafe(F.col("source")))
        .groupBy("_of", "_goal")
        .agg(F.min(F.struct(F.abs(F.col("_won") - F.col("_goal")).alias("miss"), (F.col("draw") + 1).alias("level"))).alias("_best"))
        # No draw wins where that is nearer still.
        .select("_of", F.when(F.col("_best.miss") < F.col("_goal"), F.col("_best.level")).otherwise(0).alias("level"))
    )
    return goals.join(levels, F.col("source").eqNullSafe(F.col("_of"))).drop("_of", "_goal")


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most_repeats: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: size, source_size, target, copies.

    A document's size is its number of words between white space; a null text has none.
    Documents without words get no extra copies beyond their source's rate and
    weigh nothing. Rows that repeat id and text draw the same number. A source whose
    documents have no words has target 0 and emits none; an empty table gives no rows.
    A source's copies hold its target's words to within half of one document, that
    on which the level falls. ``keep`` names the columns to carry, by default all.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{id_col}`"), F.col(f"`{text_col}`")), F.lit(DRAWS)).cast("int")
    drawn = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row"),
        F.col(f"`{source_col}`").alias("source"),
        draw.alias("draw"),
        F.col(f"`{text_col}`").alias("text"),
    )
    # Written once, as both the sources' sizes and their levels come from it.
    words = cut(
        measure_texts(drawn, "text", _measure_sizes, "size long", ["source", "draw"])
        .groupBy("row.source", "row.draw")
        .agg(F.sum("found.size").alias("words"))
    )
    sizes = words.groupBy("source").agg(F.sum("words").alias("source_size"))
    levels = cut(winning_draws(words, source_targets(sizes, weights, share, most_repeats))).withColumnRenamed("source", "_source")
    if levels.count() <= BROADCAST_SOURCES:
        levels = F.broadcast(levels)  # else a shuffle, whose hot sources Spark splits
    copies = F.col("whole") + (F.col("draw") < F.col("level")).cast("long")
    return (
        measure_texts(drawn, "text", _measure_sizes, "size long", ["row", "source", "draw"])
        .select("row.*", "found.size")
        .join(levels, F.col("source").eqNullSafe(F.col("_source")))
        .select("row", F.struct("size", "source_size", "target", copies.alias("copies")).alias("found"))
    )


def emit_mix(planned: DataFrame) -> DataFrame:
    """The mixed corpus: each row of ``plan_mix`` as often as its copies say, in its original columns."""
    return planned.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("found.copies").cast("int")))).where(
        "found.copies > 0"
    ).select("row.*")
