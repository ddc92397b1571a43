"""Near-duplicate documents through SetSketch registers.

A document is its set of distinct runs of five words. Each set is reduced to
registers that hold truncated logarithms of exponentially distributed minima:
two sketches merge by taking the larger registers, and registers of similar sets
are often equal. Documents that agree in all registers of some band are
candidates; their similarity is estimated by maximum likelihood from how many
registers are larger, smaller and equal; and what looks similar enough is
confirmed on the full sets.

Pairs never leave the task that finds them. Equal sets are one class from the start.
The members of a candidate group travel with their full sets to one task, which
compares them there and sends on only links that join two components. Groups too
large for that are dealt out in blocks that share one member; only those that this
leaves in several components have their blocks compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.components import connected_components
from relata.llm.membership import may_occur
from relata.llm.text import (
    SPACED,
    hash_runs,
    measure_texts,
    scramble,
    split_words,
    windows,
)
from relata.sources.workdir import cut

SHINGLE = 5
#: Registers, and how often at most a pair at the threshold may share no band of them.
REGISTERS, MISSED = 256, 1 / 25_000
#: Base of the logarithms and rate of the exponentials; 8 bits then cover sets up to a hundred million.
BASE, RATE = 1.11, 20.0
#: How far below the threshold an estimate may lie for the full sets to be compared: over four deviations,
#: so that estimates lose no more pairs than the bands do.
MARGIN = 0.12
#: Classes, and shingles in all, that one block of a candidate group holds on average.
BLOCK, BLOCK_SHINGLES = 1000, 1 << 21


def band_rows(threshold: float) -> int:
    """The most registers in a band with which pairs at the threshold are still found: 8 for 0.85, 6 for 0.8."""
    fit = [r for r in range(1, 17) if (1 - threshold**r) ** (REGISTERS // r) <= MISSED]
    return max(fit, default=1)


def distinct_shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within it, and their number per text.

    The upper 12 bits hold the text's place in the slice, the others the hash.
    """
    words = split_words(data, bounds, SPACED)
    starts, ends, counts = windows(words.first, size, short=True)
    hashes = hash_runs(words.hashes, starts, ends) >> np.uint64(12)
    keys = np.sort(hashes | (np.repeat(np.arange(len(counts), dtype=np.uint64), counts) << np.uint64(52)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys, np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(counts))


def make_sketcher(size: int) -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
    """A measure of texts: number of shingles, a digest of the whole set as its key, and its registers."""
    factors = np.random.default_rng(9).integers(0, 2**31, REGISTERS, np.uint32) * np.uint32(2) + np.uint32(1)

    def sketch(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        keys, counts = distinct_shingles(data, bounds, size)
        filled = np.flatnonzero(counts)
        least = np.zeros((REGISTERS, len(counts)), np.uint32)
        if len(filled):
            firsts = (np.cumsum(counts) - counts)[filled]
            mixed = scramble(keys & np.uint64((1 << 52) - 1))
            short = (mixed >> np.uint64(32)).astype(np.uint32)
            for k, factor in enumerate(factors):
                least[k, filled] = np.minimum.reduceat(short * factor, firsts)
        minima = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
        registers = np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 255).astype(np.uint8)
        return {
            "n_shingles": counts,
            "key": _digests(keys, counts),
            "registers": [r.tobytes() for r in registers],
        }

    return sketch


def make_packer(size: int) -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
    """A measure of texts: the key of the set, and the set itself as packed 64-bit hashes."""

    def pack(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        keys, counts = distinct_shingles(data, bounds, size)
        return {"key": _digests(keys, counts), "shingles": _packed(keys, counts)}

    return pack


def _packed(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    hashes, ends = (keys & np.uint64((1 << 52) - 1)).tobytes(), 8 * np.cumsum(counts)
    return [hashes[end - 8 * count : end] for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]


def _digests(keys: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [hashlib.blake2b(packed, digest_size=16).digest() for packed in _packed(keys, counts)]


def likely_similarity(larger, smaller, equal, n_first, n_second) -> np.ndarray:
    """The Jaccard similarity that makes the compared registers most likely, given both set sizes.

    ``larger`` counts registers where the first set's is larger. Halving works as
    the likelihood has one peak.
    """
    share = n_first / (n_first + n_second)
    low, high = np.zeros(len(share)), np.minimum(share, 1 - share) / np.maximum(share, 1 - share) - 1e-9

    def log_likelihood(j):
        above = -np.log(1 - (share - (1 - share) * j) * (BASE - 1) / BASE) / np.log(BASE)
        below = -np.log(1 - ((1 - share) - share * j) * (BASE - 1) / BASE) / np.log(BASE)
        above, below = np.maximum(above, 1e-12), np.maximum(below, 1e-12)
        return larger * np.log(above) + smaller * np.log(below) + equal * np.log(np.maximum(1 - above - below, 1e-12))

    for _ in range(14):
        middle = (low + high) / 2
        rising = log_likelihood(middle + 1e-6) > log_likelihood(middle - 1e-6)
        low, high = np.where(rising, middle, low), np.where(rising, high, middle)
    return (low + high) / 2


def make_linker(threshold: float, rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Link the similar classes of each piece of a candidate group; pieces arrive as consecutive rows.

    Pairs that look similar enough by their registers are compared on their full sets, unless
    links found before already join them or a lower band of ``rows`` registers finds them
    too. Only links that join two components come out: fewer than the piece has members.
    """
    percent, least = round(threshold * 100), threshold - MARGIN

    def links(sets, sketches, comps, halves, band):
        counts = np.diff(sets.offsets)
        codes = np.unique(sets.values, return_inverse=True)[1]
        marked = np.zeros(len(codes), bool)
        found = []
        for i in range(1, len(counts)):
            # Blocks of two halves are only compared across; the others are compared whole.
            others = np.flatnonzero((comps[:i] != comps[i]) & ((halves[:i] != halves[i]) | (halves[i] == 2)))
            close = counts[others] / counts[i]
            others = others[(close >= threshold) & (close <= 1 / threshold)]
            if not len(others):
                continue
            agree = sketches[others] == sketches[i]
            equal = agree.sum(1)
            first = agree[:, : REGISTERS // rows * rows].reshape(len(others), -1, rows).all(2).argmax(1)
            near = (equal >= (least - 0.05) * REGISTERS) & (first == band)
            others, equal = others[near], equal[near]
            if not len(others):
                continue
            larger = (sketches[i] > sketches[others]).sum(1)
            guess = likely_similarity(larger, REGISTERS - larger - equal, equal, float(counts[i]), counts[others] * 1.0)
            others = others[np.argsort(-guess, kind="stable")][: (guess >= least).sum()]
            own = codes[sets.offsets[i] : sets.offsets[i + 1]]
            marked[own] = True
            # The likeliest one first, as a link to it often joins the rest as well.
            for part in (others[:1], others[1:]):
                part = part[comps[part] != comps[i]]
                if not len(part):
                    continue
                members = np.concatenate([codes[sets.offsets[k] : sets.offsets[k + 1]] for k in part])
                starts = np.cumsum([0, *counts[part][:-1]])
                shared = np.add.reduceat(marked[members], starts, dtype=np.int64)
                for k in part[100 * shared >= percent * (counts[i] + counts[part] - shared)]:
                    if comps[k] != comps[i]:
                        found.append((i, k))
                        comps[comps == comps[k]] = comps[i]
            marked[own] = False
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _and_end(batches):
            parts = [*(held.to_batches() if held else []), *([batch] if batch else [])]
            if not sum(map(len, parts)):
                continue
            table = pa.Table.from_batches(parts)
            piece = table["piece"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(piece[1:] != piece[:-1]) + 1, [len(piece)]])
            held = table.slice(cuts[-2]) if batch else None  # the last piece may go on in the next batch
            for start, end in zip(cuts[:-1], cuts[1:] if not batch else cuts[1:-1], strict=False):
                own = table.slice(start, end - start).combine_chunks()
                keys = own["key"].combine_chunks()
                comps = own["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
                sketches = np.frombuffer(b"".join(own["registers"].to_pylist()), np.uint8).reshape(len(own), -1)
                found = links(_sets(own["shingles"].to_pylist()), sketches, comps, own["half"].to_numpy(), own["band"][0].as_py())
                ends = np.array(found, np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(e)) for e in ends.T], ["a", "b"])

    return run


class _Sets(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray


def _sets(packed: list[bytes]) -> _Sets:
    return _Sets(np.frombuffer(b"".join(packed), np.uint64), np.cumsum([0, *[len(p) // 8 for p in packed]]))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _links(members: DataFrame, threshold: float) -> DataFrame:
    """Confirmed links (a, b) within the pieces that the members of candidate groups are dealt to."""
    columns = ["piece", "band", "half", "key", "component", "registers", "shingles"]
    return (
        members.select(*columns)
        .repartition("piece")
        .sortWithinPartitions("piece")
        .mapInArrow(make_linker(threshold, band_rows(threshold)), "a binary, b binary")
    )


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.85,
    shingle: int = SHINGLE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every row: id, text_hash, n_shingles, component_id and kept (true for the one that stands for its component).

    Rows are linked when the Jaccard similarity of their sets of distinct shingles
    is at least ``threshold`` (a whole number of hundredths); ``component_id`` is the
    smallest id reachable. A text of fewer words than a shingle is one shingle; one
    without words is linked with nothing, as is a row with a null id, which is kept.
    Different texts may share an id: ``text_hash`` tells them apart, and of those in one
    component the one with the smallest hash is kept. Rows that repeat both are kept alike.
    """
    text = F.col(f"`{text_col}`")
    rows = docs.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"), text.alias("text")
    )
    measured = "n_shingles long, key binary, registers binary"
    sketched = cut(
        measure_texts(rows, "text", lambda: make_sketcher(shingle), measured, ["id", "text_hash"]).select("row.*", "found.*")
    )
    # Equal sets are one class; what stands for it is the smallest of its rows.
    classes = cut(
        sketched.where("n_shingles > 0 and id is not null")
        .groupBy("key")
        .agg(
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in ("n_shingles", "registers")],
        )
    )
    groups = _candidate_groups(classes, band_rows(threshold))
    wanted = groups.select("key").distinct().join(classes, "key").select("first.id")
    sets = cut(
        measure_texts(may_occur(rows, F.col("id"), wanted), "text", lambda: make_packer(shingle), "key binary, shingles binary", ["id"])
        .select("found.*")
        .join(groups.select("key").distinct(), "key", "left_semi")
        .dropDuplicates(["key"])
    )
    members = groups.join(classes.select("key", "registers"), "key").join(sets, "key")

    # At first each member is in one block of its group, and one of them in all blocks, so that
    # a large group of copies is linked without comparing its blocks with each other.
    at = F.when(F.xxhash64("key") == F.col("anchor"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    dealt = members.withColumn("_block", F.explode(at)).withColumns(
        {"piece": F.xxhash64("group", "_block"), "half": F.lit(2), "component": F.col("key")}
    )
    links = cut(_links(dealt, threshold))
    parts = cut(connected_components(links).withColumnRenamed("node", "key"))

    # What is left are large groups that still hold several components: there, every two blocks meet.
    large = members.where("blocks > 1").join(parts, "key", "left").withColumn("component", F.coalesce("component", "key"))
    apart = large.groupBy("group").agg((F.min("component") != F.max("component")).alias("_apart")).where("_apart").select("group")
    dealt = (
        large.join(apart, "group", "left_semi")
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("_other != block")
        .withColumns(
            {
                "piece": F.xxhash64("group", F.least("block", "_other"), F.greatest("block", "_other")),
                "half": (F.col("block") > F.col("_other")).cast("int"),
            }
        )
    )
    across = cut(_links(dealt, threshold))
    if not across.isEmpty():
        parts = connected_components(links.union(across)).withColumnRenamed("node", "key")

    # Only classes of several rows and linked ones need to know who stands for them.
    shared = classes.join(parts, "key", "left").where("copies > 1 or component is not null")
    shared = shared.select("key", F.coalesce("component", "key").alias("component"), "first")
    stands = shared.join(shared.groupBy("component").agg(F.min("first").alias("stands")), "component").select("key", "stands")
    own = F.struct("id", "text_hash")
    kept = F.coalesce("stands", own) == own
    return sketched.join(stands, (sketched["key"] == stands["key"]) & sketched["id"].isNotNull(), "left").select(
        "id", "text_hash", "n_shingles", F.coalesce("stands.id", "id").alias("component_id"), kept.alias("kept")
    )


def _candidate_groups(classes: DataFrame, size: int) -> DataFrame:
    """Members of the groups of classes that agree in a whole band of ``size`` registers.

    Columns: group, band, key, anchor (the smallest hash of a member's key), blocks and block, as large
    groups are dealt out in blocks that fit into memory.
    """
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // size - 1)),
        lambda k: F.xxhash64(k, F.substring("registers", k * size + 1, F.lit(size))),
    )
    rows = classes.select("key", "n_shingles", F.posexplode(bands).alias("band", "group"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    groups = (
        rows.groupBy("band", "group")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.bit_xor(F.xxhash64("key")).alias("_who"),
            F.min(F.xxhash64("key")).alias("anchor"),
            blocks.alias("blocks"),
        )
        .where("members > 1")
    )
    # Bands often find the same members: one group of each kind is compared, that of the lowest band.
    groups = groups.groupBy("_who", "members").agg(F.min(F.struct("band", "group", "anchor", "blocks")).alias("_of")).select("_of.*")
    found = may_occur(rows, F.col("group"), groups.select("group")).join(groups, ["band", "group"])
    return cut(
        found.select("group", "band", "key", "anchor", "blocks", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int").alias("block"))
    )


def keep_representatives(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that ``near_duplicate_components`` doesn't keep."""
    dropped = found.where("not kept").select(F.col("id").alias("_dropped"), F.col("text_hash").alias("_text"))
    same_text = F.xxhash64(F.coalesce(F.col(f"`{text_col}`"), F.lit(""))) == F.col("_text")
    return docs.join(dropped, (F.col(f"`{id_col}`") == F.col("_dropped")) & same_text, "left_anti")
