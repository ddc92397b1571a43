"""Set-based table changes without mutable tables.

Every change returns a new DataFrame (and, where useful, its change set) and
leaves writing to the caller, who writes each version to a new location.

``fold_changes`` applies a feed of INSERT, UPDATE and DELETE rows to a keyed
snapshot. The state machine per key only has two states, present and absent,
and after any INSERT the key is present (inserted, or already there and the
INSERT rejected) while after any DELETE it is absent. The state before an event
is therefore the kind of the latest earlier INSERT or DELETE, a running
``last(..., ignorenulls)`` over a window partitioned by the key. Whether an
event is applied follows from that, and the row image before each event is
the latest earlier applied image, another running ``last``. No per-key Python
loop is needed, and the whole feed is applied in one shuffle by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT, INSERT, UPDATE, DELETE = "SNAPSHOT", "INSERT", "UPDATE", "DELETE"

REJECT_REASONS = {
    INSERT: "insert of an id that exists",
    UPDATE: "update of an id that does not exist",
    DELETE: "delete of an id that does not exist",
}


def delete_where(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (kept, removed); a row whose condition is NULL is kept."""
    hit = F.coalesce(cond, F.lit(False))
    return df.where(~hit), df.where(hit)


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign to matching rows; every right-hand side reads the old row.

    Columns keep their type, and a row whose condition is NULL is unchanged.
    Adds the boolean column ``_targeted``.
    """
    hit = F.coalesce(cond, F.lit(False))
    cols = []
    types = dict(df.dtypes)
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols, hit.alias("_targeted"))


def update_from_join(
    target: DataFrame, source: DataFrame, key: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Assign ``columns`` from ``source`` rows with the same key, NULLs included.

    A match flag (not ``coalesce``) decides, so a NULL can be assigned. The
    source must hold each key once. Adds the boolean column ``_matched``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    src = source.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, keys, "left")
    types = dict(target.dtypes)
    out = []
    for name in target.columns:
        if name in columns:
            out.append(
                F.when(F.col("_matched"), F.col(f"_new_{name}").cast(types[name]))
                .otherwise(F.col(name))
                .alias(name)
            )
        else:
            out.append(F.col(name))
    return joined.select(*out, F.coalesce("_matched", F.lit(False)).alias("_matched"))


def change_set(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The (inserted, deleted) images between two snapshots of a keyed table.

    A row whose values changed appears in both, as an update does in a
    trigger's transition tables; rows equal in both snapshots appear in
    neither. NULLs compare equal to NULLs.
    """
    cols = [c for c in old.columns if c != key]
    same = F.lit(True)
    for c in cols:
        same = same & old[c].eqNullSafe(new[c])
    pairs = old.alias("o").join(new.alias("n"), old[key] == new[key], "full")
    changed = pairs.where(old[key].isNull() | new[key].isNull() | ~same)
    inserted = changed.where(new[key].isNotNull()).select("n.*")
    deleted = changed.where(old[key].isNotNull()).select("o.*")
    return inserted, deleted


def fold_changes(
    snapshot: DataFrame,
    feed: DataFrame,
    key: str,
    feed_cols: Sequence[str],
    insert_defaults: dict[str, Column],
    order: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Annotate every snapshot row and feed row with the effect of applying the feed.

    ``snapshot`` holds one row per key with ``feed_cols`` and the columns of
    ``insert_defaults`` (those an INSERT does not carry; the expressions give
    their values for an inserted row and may read the feed row). ``feed`` has
    ``op`` and the ``order`` columns. Feed rows apply per key in ``order``.

    The result has one row per input row with: ``op`` (SNAPSHOT for snapshot
    rows), the order columns, ``_applied``, ``_present_before``, and the images
    ``_feed_before`` / ``_rest_before`` (structs of the row just before the
    event, NULL when absent) and ``_feed_new`` / ``_rest_new`` (what an applied
    event writes).

    With ``chunk`` (a feed expression that never decreases along ``order``,
    such as the day of the change) the feed of one key is split into chunks
    so that a key holding a large share of all changes is spread over many
    tasks; see ``_fold_in_chunks``. The result is the same.
    """
    rest_cols = list(insert_defaults)
    feed_struct = F.struct(*[F.col(c) for c in feed_cols])
    snap = snapshot.select(
        F.col(key),
        F.lit(SNAPSHOT).alias("op"),
        F.lit(0).alias("_phase"),
        *[F.lit(None).cast(t).alias(c) for c, t in feed.select(*order).dtypes],
        feed_struct.alias("_feed_new"),
        F.struct(*[F.col(c) for c in rest_cols]).alias("_rest_new"),
    )
    other_feed_cols = [c for c in feed.columns if c not in (key, "op", *order, *feed_cols)]
    events = feed.select(
        F.col(key),
        F.col("op"),
        F.lit(1).alias("_phase"),
        *[F.col(c) for c in order],
        feed_struct.alias("_feed_new"),
        F.struct(*[insert_defaults[c].alias(c) for c in rest_cols]).alias("_rest_new"),
        *[F.col(c) for c in other_feed_cols],
    )
    for c, t in feed.select(*other_feed_cols).dtypes:
        snap = snap.withColumn(c, F.lit(None).cast(t))
    if chunk is not None:
        snap = snap.withColumn("_chunk", F.lit(None).cast("long"))
        events = events.withColumn("_chunk", chunk.cast("long"))
        return _fold_in_chunks(snap.unionByName(events), key, order)
    union = snap.unionByName(events)

    w = Window.partitionBy(key).orderBy("_phase", *order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    op = F.col("op")
    presence = F.when(op != UPDATE, op != DELETE)
    present_before = F.coalesce(F.last(presence, ignorenulls=True).over(before), F.lit(False))
    step1 = union.withColumn("_present_before", present_before).withColumn(
        "_applied",
        F.when(op == SNAPSHOT, True)
        .when(op == INSERT, ~F.col("_present_before"))
        .otherwise(F.col("_present_before")),
    )
    applied = F.col("_applied")
    sets_feed = applied & (op != DELETE)
    sets_rest = applied & op.isin(SNAPSHOT, INSERT)
    feed_before = F.last(F.when(sets_feed, F.col("_feed_new")), ignorenulls=True).over(before)
    rest_before = F.last(F.when(sets_rest, F.col("_rest_new")), ignorenulls=True).over(before)
    return step1.withColumns(
        {
            "_feed_before": F.when(F.col("_present_before"), feed_before),
            "_rest_before": F.when(F.col("_present_before"), rest_before),
        }
    )


def _fold_in_chunks(union: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``fold_changes`` with windows per (key, chunk) instead of per key.

    Each quantity is a running "last non-NULL value" and such prefixes compose
    across chunks: the value before an event is the last one earlier in its
    chunk, or else the last one any earlier chunk ends with. So each chunk is
    scanned on its own, every chunk is summarised by the value it ends with
    (one row per key and chunk), the summaries of a key are scanned in chunk
    order (few rows even for a hot key), and the carried-in value is joined
    back. Presence is resolved first, because an event's effect depends on it,
    then the row images. The snapshot row is the first chunk (chunk NULL).
    """
    op = F.col("op")
    at = F.struct("_phase", *order)
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("_phase", *order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunks_before = Window.partitionBy(key).orderBy(F.col("_chunk").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    presence = F.when(op != UPDATE, op != DELETE)

    def carried(rows: DataFrame, value: Column, name: str) -> DataFrame:
        ends = rows.groupBy(key, "_chunk").agg(F.max_by(value, F.when(value.isNotNull(), at)).alias("_end"))
        return ends.select(key, "_chunk", F.last("_end", ignorenulls=True).over(chunks_before).alias(name))

    def join_on_chunk(rows: DataFrame, carry: DataFrame) -> DataFrame:
        # NULL chunks (the snapshot row) must meet their own summary row.
        cond = (rows[key] == carry[key]) & rows["_chunk"].eqNullSafe(carry["_chunk"])
        return rows.join(carry, cond, "left").drop(carry[key]).drop(carry["_chunk"])

    step = union.withColumn("_pres_local", F.last(presence, ignorenulls=True).over(in_chunk))
    step = join_on_chunk(step, carried(union, presence, "_pres_carried"))
    step = step.withColumn(
        "_present_before", F.coalesce("_pres_local", "_pres_carried", F.lit(False))
    ).withColumn(
        "_applied",
        F.when(op == SNAPSHOT, True)
        .when(op == INSERT, ~F.col("_present_before"))
        .otherwise(F.col("_present_before")),
    ).drop("_pres_local", "_pres_carried")
    applied = F.col("_applied")
    feed_set = F.when(applied & (op != DELETE), F.col("_feed_new"))
    rest_set = F.when(applied & op.isin(SNAPSHOT, INSERT), F.col("_rest_new"))
    step = step.withColumns({
        "_feed_local": F.last(feed_set, ignorenulls=True).over(in_chunk),
        "_rest_local": F.last(rest_set, ignorenulls=True).over(in_chunk),
    })
    step = join_on_chunk(step, carried(step, feed_set, "_feed_carried"))
    step = join_on_chunk(step, carried(step, rest_set, "_rest_carried"))
    present = F.col("_present_before")
    return step.withColumns({
        "_feed_before": F.when(present, F.coalesce("_feed_local", "_feed_carried")),
        "_rest_before": F.when(present, F.coalesce("_rest_local", "_rest_carried")),
    }).drop("_feed_local", "_rest_local", "_feed_carried", "_rest_carried")


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes; no job runs)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def hottest_key_rows(feed: DataFrame, key: str) -> int:
    """Rows of the key with the most rows (0 for an empty feed): one number to the Spark driver."""
    top = feed.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("_top")).first()
    return int(top["_top"] or 0)


def final_state(folded: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The keyed table after the last event: one row per key present at the end.

    Aggregated per key; the folded rows are already partitioned by key, so this
    adds no shuffle.
    """
    op = F.col("op")
    at = F.struct("_phase", *order)
    applied = F.col("_applied")
    last_presence = F.max_by(op != DELETE, F.when(op != UPDATE, at))
    last_feed = F.max_by(F.col("_feed_new"), F.when(applied & (op != DELETE), at))
    last_rest = F.max_by(F.col("_rest_new"), F.when(applied & op.isin(SNAPSHOT, INSERT), at))
    state = folded.groupBy(key).agg(
        last_presence.alias("_present"), last_feed.alias("_feed"), last_rest.alias("_rest")
    )
    present = state.where(F.coalesce("_present", F.lit(False)))
    flat = present.select(key, "_feed.*", "_rest.*")
    return flat.select(*columns)


def rejected_events(folded: DataFrame) -> DataFrame:
    """Feed rows that changed nothing, with the reason."""
    reason = F.create_map(*[x for k, v in REJECT_REASONS.items() for x in (F.lit(k), F.lit(v))])
    return folded.where((F.col("op") != SNAPSHOT) & ~F.col("_applied")).withColumn(
        "reason", reason[F.col("op")]
    )
