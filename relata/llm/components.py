"""Connected components of a graph too large for one machine.

Edges are rewritten until every component is a star around its smallest node:
first each node links its larger neighbours to the smallest node it knows, then
its smaller ones. Distances shrink geometrically, so the number of passes grows
with the logarithm of the longest path. A hub is only ever aggregated, never
gathered; every pass is written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.sources.workdir import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """For edges (a, b) of any order-comparable type, one row per linked node: node, component.

    ``component`` is the smallest node reachable, the node itself included. Null
    ends, loops and repeated edges add nothing; no edges give no rows.
    """
    a, b = edges.columns
    links = cut(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        links = _relink(both, larger=True)
        links = cut(_relink(links, larger=False))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if tuple(state) == before:
            break
        before = tuple(state)
    # Every link now leads from a node to the smallest of its component.
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Point a node's larger (or smaller) neighbours, and itself, at the smallest node it knows."""
    least = links.groupBy("node").agg(F.min("to").alias("_least"))
    least = least.select("node", F.least("node", "_least").alias("_least"))
    joined = links.join(least, "node")
    if larger:
        moved = joined.where("to > node").select(F.col("to").alias("node"), F.col("_least").alias("to"))
    else:
        moved = joined.select(F.col("to").alias("node"), F.col("_least").alias("to")).union(
            least.select("node", F.col("_least").alias("to"))
        )
    return moved.where("node != to").distinct()
