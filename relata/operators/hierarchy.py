"""Walking adjacency-list hierarchies: level by level, or in doubling steps for totals over everything below a node.

In ``descend`` each level is one join of the current frontier with the child edges; the
edges are hash-partitioned on the parent key once and checkpointed, so a level
shuffles only its (small) frontier, and every level is checkpointed so the
lineage stays one level deep. The loop stops at the first empty level, which
is after the depth of the deepest reachable node, so no row limit applies.
A node in a cycle or below a missing parent is never reached.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relata.sources.workdir import cut


def descend(
    nodes: DataFrame,
    roots: DataFrame,
    id_col: str,
    parent_col: str,
    extend: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Every node reachable from ``roots``, with carried columns computed per level.

    ``roots`` holds ``id_col`` and the carried columns. ``extend(p)`` returns the
    carried columns of a child as expressions over the child's columns in
    ``nodes`` and the parent's carried columns, named with the prefix ``p``. All
    columns of ``nodes`` are checkpointed, so pass only those that are needed.
    """
    carried = [c for c in roots.columns if c != id_col]
    edges = cut(nodes.where(F.col(parent_col).isNotNull()).repartition(parent_col))
    level = cut(roots)
    parts = [level]
    prefix = "_parent_"
    exprs = extend(prefix)
    while True:
        parents = level.select(
            F.col(id_col).alias(parent_col), *[F.col(c).alias(prefix + c) for c in carried]
        )
        nxt = edges.join(parents, parent_col).select(id_col, *[exprs[c].alias(c) for c in carried])
        nxt = cut(nxt)
        if nxt.isEmpty():
            break
        parts.append(nxt)
        level = nxt
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def totals_below(nodes: DataFrame, id_col: str, parent_col: str, sums: Sequence[str]) -> DataFrame:
    """For every node the number of nodes below it, the levels they span, and totals over them.

    Returns ``id_col``, ``members``, ``levels`` and the columns ``sums``. A node is below every
    other node on the way up from it; the way ends at a parent that is NULL or unknown, or
    where it closes a circle. So the members of a circle are below each other, and whatever
    hangs on a circle is below all of them. ``id_col`` is unique, and ``sums`` are whole
    numbers or decimals without NULLs.

    Each pass doubles the distance that a node's totals reach and the one its pointer jumps,
    so their number follows the logarithm of the depth. A node with many children only
    receives partial sums. Passes are written to the shared checkpoint folder.
    """
    up, reach = "_up", 1
    own = {c: f"_own_{c}" for c in sums}
    state = cut(
        nodes.select(
            id_col, F.col(parent_col).alias(up), F.col(parent_col).alias("_parent"), F.lit(1).cast("long").alias("members"),
            F.lit(0).alias("levels"), *[F.col(c).cast("decimal(38,2)").alias(c) for c in sums],
            *[F.col(c).alias(name) for c, name in own.items()],
        )
    )
    kept = [id_col, "_parent", *own.values()]
    targets = None
    while True:
        reached = _sums_by(state.where(F.col(up).isNotNull()), up, sums, reach)
        jumps = state.select(F.col(id_col).alias(up), F.col(up).alias("_next"))
        state = cut(
            state.join(reached, F.col(id_col) == F.col("_to"), "left")
            .join(jumps, up, "left")
            .select(*kept, F.col("_next").alias(up), *_added(sums))
        )
        before, targets = targets, state.agg(F.count_distinct(up)).first()[0]
        # Pointers that still lead somewhere end on circles once the nodes they reach stay as many.
        if targets in (0, before):
            break
        reach *= 2
    if targets:
        state = _with_circles(state, id_col, up, sums, own)
    return state.select(id_col, (F.col("members") - 1).alias("members"), "levels", *[(F.col(c) - F.col(own[c])).alias(c) for c in sums])


def _sums_by(rows: DataFrame, key: str, sums: Sequence[str], distance: int) -> DataFrame:
    """What the rows add to the node that ``key`` names, ``distance`` steps above them."""
    return rows.groupBy(F.col(key).alias("_to")).agg(
        F.sum("members").alias("_members"), (F.max("levels") + distance).alias("_levels"), *[F.sum(c).alias(f"_sum_{c}") for c in sums]
    )


def _added(sums: Sequence[str]) -> list[Column]:
    return [
        (F.col("members") + F.coalesce("_members", F.lit(0))).alias("members"),
        F.greatest("levels", "_levels").alias("levels"),
        *[(F.col(c) + F.coalesce(f"_sum_{c}", F.lit(0))).cast("decimal(38,2)").alias(c) for c in sums],
    ]


def _with_circles(state: DataFrame, id_col: str, up: str, sums: Sequence[str], own: dict[str, str]) -> DataFrame:
    """Replace the totals of nodes on circles, which went round more than once.

    Each starts again from itself and what hangs on it; then the members of a circle
    share their totals, and the levels follow from their places along it.
    """
    ring_ids = cut(state.where(F.col(up).isNotNull()).select(F.col(up).alias(id_col)).distinct())
    trees = state.join(ring_ids, id_col, "left_anti")
    hanging = _sums_by(trees.join(ring_ids.withColumnRenamed(id_col, "_parent"), "_parent", "left_semi"), "_parent", sums, 1)
    ring = (
        state.join(ring_ids, id_col, "left_semi")
        .withColumns({"members": F.lit(1).cast("long"), "levels": F.lit(0)} | {c: F.col(own[c]).cast("decimal(38,2)") for c in sums})
        .join(hanging, F.col(id_col) == F.col("_to"), "left")
        .select(id_col, "_parent", *own.values(), up, *_added(sums))
        .join(_places(state.join(ring_ids, id_col, "left_semi").select(id_col, "_parent"), id_col), id_col)
    )
    circle = Window.partitionBy("_circle")
    along = circle.orderBy("_place")
    height = F.col("levels") + F.col("_place")
    behind = F.max(height).over(along.rowsBetween(Window.currentRow, Window.unboundedFollowing)) - F.col("_place")
    ahead = F.max(height).over(along.rowsBetween(Window.unboundedPreceding, -1)) + F.count(F.lit(1)).over(circle) - F.col("_place")
    ring = ring.withColumns(
        {"levels": F.greatest(behind, ahead).cast("int")} | {c: F.sum(c).over(circle) for c in ["members", *sums]}
    )
    return trees.unionByName(ring.select(*trees.columns))


def _places(ring: DataFrame, id_col: str) -> DataFrame:
    """For nodes on circles: the smallest id of their circle, and the steps up to it."""
    rows = cut(ring.select(id_col, F.col("_parent").alias("_up"), F.struct(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("steps")).alias("_least")))
    reach = 1
    while True:
        ahead = rows.select(F.col(id_col).alias("_up"), F.col("_up").alias("_next"), F.col("_least").alias("_far"))
        further = F.struct(F.col("_far.id").alias("id"), (F.col("_far.steps") + reach).alias("steps"))
        rows = cut(
            rows.join(ahead, "_up").select(
                id_col, F.col("_next").alias("_up"), F.least("_least", further).alias("_least"), (F.col("_far.id") < F.col("_least.id")).alias("_found")
            )
        )
        if rows.where("_found").isEmpty():
            return rows.select(id_col, F.col("_least.id").alias("_circle"), F.col("_least.steps").alias("_place"))
        reach *= 2


def with_flag_above(nodes: DataFrame, id_col: str, parent_col: str, flag: str) -> DataFrame:
    """``id_col`` of every node that is flagged or has a flagged node on its way up.

    A circle without a flag stays unflagged, and so does what hangs on it. ``id_col`` is
    unique. Pointers double their reach with each pass, and nodes that are settled drop out
    of the search, so the passes follow the logarithm of the longest way to a flag.
    """
    rows = cut(nodes.select(id_col, F.col(parent_col).alias("_up"), F.coalesce(flag, F.lit(False)).alias("_hit")))
    found = rows.where("_hit").count()
    while True:
        above = rows.select(F.col(id_col).alias("_up"), F.col("_up").alias("_next"), F.col("_hit").alias("_far"))
        hit = F.col("_hit") | F.coalesce("_far", F.lit(False))
        rows = cut(rows.join(above, "_up", "left").select(id_col, F.when(~hit, F.col("_next")).alias("_up"), hit.alias("_hit")))
        before, found = found, rows.where("_hit").count()
        if found == before:
            return rows.where("_hit").select(id_col)


def circle_members(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """``id_col`` of every node whose way up leads back to it. ``id_col`` is unique."""
    rows, targets = cut(nodes.select(id_col, F.col(parent_col).alias("_up"))), None
    while True:
        jumps = rows.select(F.col(id_col).alias("_up"), F.col("_up").alias("_next"))
        rows = cut(rows.join(jumps, "_up", "left").select(id_col, F.col("_next").alias("_up")))
        before, targets = targets, rows.agg(F.count_distinct("_up")).first()[0]
        if targets in (0, before):  # what pointers still reach lies on circles
            return rows.where(F.col("_up").isNotNull()).select(F.col("_up").alias(id_col)).distinct()


def nearest_marked(nodes: DataFrame, id_col: str, parent_col: str, mark: str) -> DataFrame:
    """For every node the first marked one on the way up, itself included: ``id_col`` and ``nearest``.

    Nodes without one have no row. ``id_col`` is unique. The passes follow the logarithm
    of the longest way to a marked node.
    """
    marked = F.coalesce(mark, F.lit(False))
    rows = cut(nodes.select(id_col, F.when(~marked, F.col(parent_col)).alias("_up"), F.when(marked, F.col(id_col)).alias("nearest")))
    found = rows.agg(F.count("nearest")).first()[0]
    while True:
        above = rows.select(F.col(id_col).alias("_up"), F.col("_up").alias("_next"), F.col("nearest").alias("_far"))
        rows = cut(rows.join(above, "_up", "left").select(id_col, F.col("_next").alias("_up"), F.coalesce("nearest", "_far").alias("nearest")))
        before, found = found, rows.agg(F.count("nearest")).first()[0]
        if found == before:
            return rows.where(F.col("nearest").isNotNull()).select(id_col, "nearest")
