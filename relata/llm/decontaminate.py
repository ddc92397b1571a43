"""Find passages of benchmark items in training texts, and remove the spans or the documents.

The items' runs of 13 words become a hash set that is broadcast to the tasks,
which scan the windows of every text against it and verify each hit word by
word. The set is split into blocks of bounded size; each block is one pass over
the texts that adds to the spans found so far, so a collection of items of any
size needs more passes, not more memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.text import (
    ALPHANUMERIC,
    hash_runs,
    measure_texts,
    slices,
    split_words,
    utf8,
    windows,
)

#: Words in a window; an item of fewer is one window.
WINDOW = 13
#: Windows of items in one broadcast block (about 150 bytes each while it is built).
BLOCK_WINDOWS = 500_000

FOUND = "n_words long, spans array<struct<start:long,end:long,item:long>>"


def _item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """One row per window of each item: item, hash, length, words (joined by a space)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for a, b in slices(bounds):
                part = data[bounds[a] : bounds[b]]
                words = split_words(part, bounds[a : b + 1] - bounds[a], ALPHANUMERIC)
                starts, ends, counts = windows(words.first, window, short=True)
                row = np.repeat(np.arange(a, b), counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(row)),
                        pa.array(hash_runs(words.hashes, starts, ends).view(np.int64)),
                        pa.array(ends - starts),
                        pa.array([_spelled(part, words, s, e) for s, e in zip(starts, ends, strict=True)], pa.string()),
                    ],
                    ["item", "hash", "length", "words"],
                )

    picked = items.select(F.col(f"`{id_col}`").cast("long").alias("item"), F.col(f"`{text_col}`").alias("text"))
    return picked.mapInArrow(run, "item long, hash long, length long, words string")


def _spelled(data: np.ndarray, words, start: int, end: int) -> str:
    """The words of a run in lower case, joined by a space."""
    spans = zip(words.starts[start:end], words.ends[start:end], strict=True)
    return b" ".join(data[a:b].tobytes().lower() for a, b in spans).decode()


class _Block:
    """The windows of one block of items, ready to scan texts for."""

    def __init__(self, rows: list) -> None:
        self.items: dict[str, set[int]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        for item, digest, length, words in rows:
            self.items[words].add(item)
            hashes[length].add(digest)
        self.hashes = {n: np.sort(np.array(list(h), np.int64).view(np.uint64)) for n, h in hashes.items()}

    def measure(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words = split_words(data, bounds, ALPHANUMERIC)
        spans: list[list[dict[str, int]]] = [[] for _ in bounds[1:]]
        for length, hashes in self.hashes.items():
            starts, ends, counts = windows(words.first, length, short=False)
            digests = hash_runs(words.hashes, starts, ends)
            # A small table on 16 bits of the hash settles nearly all windows.
            seen = np.zeros(1 << 16, bool)
            seen[hashes >> np.uint64(48)] = True
            maybe = np.flatnonzero(seen[digests >> np.uint64(48)])
            at = np.searchsorted(hashes, digests[maybe])
            hits = maybe[hashes[np.minimum(at, len(hashes) - 1)] == digests[maybe]]
            texts = np.searchsorted(np.cumsum(counts), hits, "right")
            for text, start, end in zip(texts, starts[hits], ends[hits], strict=True):
                for item in sorted(self.items.get(_spelled(data, words, start, end), ())):
                    first = int(words.first[text])
                    spans[text].append({"start": int(start) - first, "end": int(end) - first, "item": item})
        return {"n_words": np.diff(words.first), "spans": spans}


def find_benchmark_spans(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_windows: int = BLOCK_WINDOWS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: n_words and spans (start, end, item), in words from 0.

    Words are runs of ASCII letters, digits and characters beyond ASCII, without
    regard to A-Z case. A null text and a null item have no words and match
    nothing; repeated items give each span once; items with a null id are ignored.
    ``keep`` names the columns to carry, by default all.
    """
    found = _item_windows(items, item_id, item_text, window).where("item is not null").distinct()
    total = found.count()
    blocks = max(1, -(-total // block_windows))
    spark = docs.sparkSession
    carried = docs.columns if keep is None else keep
    result = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"),
        F.col(f"`{text_col}`").alias("text"),
        F.array().cast("array<struct<start:bigint,end:bigint,item:bigint>>").alias("spans"),
    )
    for k in range(blocks):
        # A block holds about block_windows windows, and all of one hash.
        rows = found.where(F.pmod(F.xxhash64("hash"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast([tuple(r) for r in rows])
        again = ["text"] if k < blocks - 1 else []
        scanned = measure_texts(
            result, "text", lambda shared=shared: _Block(shared.value).measure, FOUND, ["row", "spans", *again]
        )
        result = scanned.select(
            *[f"row.{c}" for c in ("row", *again)],
            "found.n_words",
            F.concat("row.spans", "found.spans").alias("spans"),
        )
    return result.select("row", F.struct("n_words", "spans").alias("found"))


def summarise_spans(found: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Replace ``found`` by n_words, n_hit, items and contaminated, keeping the spans.

    n_hit counts the words inside any span once. A document is contaminated when
    at least ``least_share`` of its words, and at least one, are hit.
    """
    ordered = F.array_sort("found.spans")
    # Spans in order of their start: each adds the words beyond the furthest end so far.
    swept = F.aggregate(
        ordered,
        F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("reach")),
        lambda so_far, x: F.struct(
            (so_far.hit + F.greatest(x.end - F.greatest(x.start, so_far.reach), F.lit(0))).alias("hit"),
            F.greatest(so_far.reach, x.end).alias("reach"),
        ),
    )
    n_hit = swept.getField("hit")
    per_hit = round(1 / least_share)
    return found.select("row", "found.n_words", n_hit.alias("n_hit"), "found.spans").select(
        "row",
        F.struct(
            "n_words",
            "n_hit",
            F.array_distinct(F.transform("spans", lambda x: x.item)).alias("items"),
            ((F.col("n_hit") > 0) & (F.col("n_hit") * per_hit >= F.col("n_words"))).alias("contaminated"),
            "spans",
        ).alias("found"),
    )
