"""Remove passages that repeat across a corpus: three whole lines, or any run of over fifty words.

A line ends at a line break or at the end of a sentence, so short passages are found
however their text was wrapped. Longer ones are found wherever they begin and end, as
every run of ``WORDS`` words is compared. Of each run that occurs again the first place
stays and all later ones are removed; what is removed from a text is the union of its
covered words, so a long passage goes whole.

Few runs need comparing: each has a key, the least hash of the short runs in it. Equal
runs have equal keys and neighbours mostly share theirs, so neighbours are handled as one
piece, and only where pieces of one key differ are their runs looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relata.llm.membership import cannot_occur, may_occur
from relata.llm.text import BYTE_VALUES, SPACED, Words, hash_runs, measure_texts, slices, split_words, utf8, windows
from relata.sources.workdir import cut

#: Consecutive lines compared at a time.
LINES = 3
#: Consecutive words compared at a time, wherever lines end, and words in the short runs that give their key.
WORDS, PART = 51, 12
#: Last characters of a sentence: Latin, Devanagari, Arabic, Urdu and Chinese.
STOPS = tuple(c.encode() for c in ".!?।؟۔。！？")
STOP_ENDS = np.isin(np.arange(256), [stop[-1] for stop in STOPS])


def split_text(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words by white space; each Chinese or Japanese character is one, as no spaces part them."""
    words = split_words(data, bounds, SPACED)
    wide = (data >= 0xE3) & (data <= 0xE9)  # first of three bytes, U+3000 to U+9FFF
    if not wide.any():
        return words
    begins, at = np.zeros(len(data) + 1, bool), np.flatnonzero(wide)
    begins[words.starts] = begins[at] = True
    after = at + 3
    begins[after[after < len(data)]] |= SPACED[data[after[after < len(data)]]]
    starts = np.flatnonzero(begins)
    ends = words.ends[np.searchsorted(words.ends, starts, "right")]
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    return Words(hash_runs(BYTE_VALUES[data], starts, ends), starts, ends, np.searchsorted(starts, bounds))


def first_words(data: np.ndarray, words: Words) -> np.ndarray:
    """The first word of every line; a text begins a new one."""
    begins = np.zeros(len(words.starts) + 1, bool)
    begins[0] = True
    begins[words.first] = True
    begins[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    # Few words end in the last byte of a stop; only those are looked at whole.
    likely = np.flatnonzero(STOP_ENDS.take(data.take(words.ends - 1)))
    starts, ends = words.starts[likely], words.ends[likely]
    for stop in STOPS:
        ended = ends - starts >= len(stop)
        for k, byte in enumerate(reversed(stop), 1):
            ended &= data[np.maximum(ends - k, 0)] == byte
        begins[likely[ended] + 1] = True
    return np.flatnonzero(begins[:-1])


def least_of(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` consecutive values."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class Pieces(NamedTuple):
    """Neighbouring runs of words with one key, and the hash of all words they cover.

    ``start`` is the first word's place in its text and ``size`` the words in each
    run; the piece's own runs are hashes[cuts[i]:cuts[i + 1]].
    """

    text: np.ndarray
    key: np.ndarray
    whole: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hashes: np.ndarray
    cuts: np.ndarray


def find_pieces(data: np.ndarray, bounds: np.ndarray, lines: int) -> Pieces:
    """The runs of ``lines`` lines, each a piece of its own, and all runs of ``WORDS`` words."""
    words = split_text(data, bounds)
    if not len(words.starts):
        none = np.zeros(0, np.int64)
        return Pieces(none, none.view(np.uint64), none.view(np.uint64), none, none, none.view(np.uint64), np.zeros(1, np.int64))
    firsts = first_words(data, words)
    edges = np.append(firsts, len(words.starts))
    begin, end, counts = windows(np.searchsorted(firsts, words.first), lines, short=False)
    # Lines are hashed one by one, so the same words broken otherwise are another run.
    of_lines = hash_runs(hash_runs(words.hashes, firsts, edges[1:]), begin, end)
    text, start, size = np.repeat(np.arange(len(counts)), counts), edges[begin], edges[end] - edges[begin]

    begin, end, counts = windows(words.first, WORDS, short=False)
    if len(begin):
        parts = np.arange(len(words.starts) - PART + 1)
        keys = least_of(hash_runs(words.hashes, parts, parts + PART), WORDS - PART + 1)[begin]
        owner, place = np.repeat(np.arange(len(counts)), counts), np.arange(len(begin))
        fresh = np.ones(len(begin), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        # A text that repeats itself at short intervals keeps one key; its pieces end before they hold a run twice.
        fresh |= (place - np.maximum.accumulate(np.where(fresh, place, 0))) % WORDS == 0
        head = np.flatnonzero(fresh)
        last = np.append(head[1:], len(begin)) - 1
        whole, hashes = hash_runs(words.hashes, begin[head], end[last]), hash_runs(words.hashes, begin, end)
        text, start = np.concatenate([text, owner[head]]), np.concatenate([start, begin[head]])
        size = np.concatenate([size, np.full(len(head), WORDS)])
        keys, whole = np.concatenate([of_lines, keys[head]]), np.concatenate([of_lines, whole])
        cuts = np.concatenate([np.arange(len(of_lines)), len(of_lines) + head, [len(of_lines) + len(hashes)]])
        hashes = np.concatenate([of_lines, hashes])
    else:
        keys, whole, hashes, cuts = of_lines, of_lines, of_lines, np.arange(len(of_lines) + 1)
    return Pieces(text, keys, whole, start - words.first[text], size, hashes, cuts)


def first_places(found: Pieces) -> np.ndarray:
    """For each piece, where the first one with its key starts in the same text."""
    order = np.lexsort((found.start, found.key, found.text))
    text, key = found.text[order], found.key[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    head = np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    places = np.empty(len(order), np.int64)
    places[order] = found.start[order[head]]
    return places


#: What can be asked of each piece: its type, and how it is made.
FIELDS = {
    "key": ("long", lambda found: pa.array(found.key.view(np.int64))),
    "whole": ("long", lambda found: pa.array(found.whole.view(np.int64))),
    "begin": ("int", lambda found: pa.array(first_places(found), pa.int32())),
    "start": ("int", lambda found: pa.array(found.start, pa.int32())),
    "size": ("int", lambda found: pa.array(found.size, pa.int32())),
    "runs": ("int", lambda found: pa.array(np.diff(found.cuts), pa.int32())),
    "hashes": (
        "array<long>",
        lambda found: pa.ListArray.from_arrays(pa.array(found.cuts, pa.int32()), pa.array(found.hashes.view(np.int64))),
    ),
}


def _list_pieces(lines: int, names: tuple[str, ...]):
    """A measure of texts: their pieces, with the named fields only."""

    def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        found = find_pieces(data, bounds, lines)
        columns = [FIELDS[name][1](found) for name in names]
        order = np.argsort(found.text, kind="stable")
        cuts = np.searchsorted(found.text[order], np.arange(len(bounds)))
        pieces = pa.StructArray.from_arrays(columns, list(names)).take(pa.array(order))
        return {"pieces": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pieces)}

    return measure


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the covered words out of each text; columns: row, text, first words and sizes of repeated runs."""
    for batch in batches:
        data, bounds = utf8(batch.column(1))
        for a, b in slices(bounds):
            rows = batch.slice(a, b - a)
            removed, kept = _cut_out(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a], rows.column(2))
            kept = pc.if_else(rows.column(1).is_valid(), kept, None)
            found = pa.StructArray.from_arrays([pa.array(removed, pa.int64()), kept], ["removed_lines", "text"])
            yield pa.RecordBatch.from_arrays([rows.column(0), found], ["row", "found"])


def _cut_out(data: np.ndarray, bounds: np.ndarray, repeated: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """For each text the lines that lose words, and what is left when the runs in ``repeated`` are gone."""
    words = split_text(data, bounds)
    runs = repeated.flatten().to_numpy()
    begin = np.repeat(words.first[:-1], pc.list_value_length(repeated).fill_null(0).to_numpy()) + (runs >> 32)
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + (runs & 0xFFFFFFFF), -1)
    covered = np.cumsum(change)[:-1] > 0

    # A word goes with what follows it, up to the next word or the end of its text.
    ends = np.append(words.starts, len(data))[1:]
    filled = np.diff(words.first) > 0
    ends[words.first[1:][filled] - 1] = bounds[1:][filled]
    edges = np.zeros(len(data) + 1, np.int8)
    edges[words.starts[covered]] += 1
    edges[ends[covered]] -= 1
    stays = np.cumsum(edges[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(stays)])[bounds]
    kept = pa.Array.from_buffers(
        pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[stays])]
    )

    lines = first_words(data, words)
    hit = np.concatenate([[0], np.cumsum(np.logical_or.reduceat(covered, lines))]) if len(lines) else np.zeros(1, np.int64)
    return np.diff(hit[np.searchsorted(lines, words.first)]), kept.cast(pa.string())


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lines: int = LINES
) -> DataFrame:
    """Every row as struct ``row`` (without its text) with struct ``found``: removed_lines and the text that is left.

    ``removed_lines`` counts the lines that lost words. The first place of a passage is
    the one with the smallest id, then the earliest word. Runs that overlap their first
    place in the same text stay. Texts of fewer than ``lines`` lines and ``WORDS`` words,
    null texts and rows with a null id stay as they are. Ids identify the rows.
    """
    known = docs.where(F.col(f"`{id_col}`").isNotNull())

    def pieces(*names: str) -> DataFrame:
        shape = ", ".join(f"{name}: {FIELDS[name][0]}" for name in names)
        found = measure_texts(known, text_col, lambda: _list_pieces(lines, names), f"pieces array<struct<{shape}>>", [id_col])
        found = found.select(F.col("row").getField(id_col).alias("id"), F.explode("found.pieces").alias("piece"))
        return found.select("id", "piece.*")

    # Written once, as both the filters and the join read it.
    keys = cut(
        pieces("key", "whole")
        .groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("_times"),
            F.min("id").alias("first"),
            (F.min("whole") != F.max("whole")).alias("mixed"),
        )
        .where("_times > 1")
        .select("key", "first", "mixed")
    )
    # Where all pieces of a key are equal, their runs are too.
    equal = keys.where("not mixed").select("key", "first")
    alike = (
        may_occur(pieces("key", "begin", "start", "size", "runs"), F.col("key"), equal.select("key"))
        .join(equal, "key")
        .where((F.col("id") != F.col("first")) | (F.col("start") >= F.col("begin") + F.col("size")))
        .select("id", "start", (F.col("size") + F.col("runs") - 1).alias("size"))
    )
    # The others are compared run by run.
    mixed = may_occur(pieces("key", "start", "size", "hashes"), F.col("key"), keys.where("mixed").select("key"))
    runs = cut(mixed.select("id", "start", "size", "hashes")).select(
        "id", "start", "size", F.posexplode("hashes").alias("_at", "hash")
    )
    runs = runs.select("id", "hash", "size", (F.col("start") + F.col("_at")).alias("start"))
    repeated = (
        runs.groupBy("hash")
        .agg(F.count(F.lit(1)).alias("_times"), F.min(F.struct("id", "start")).alias("first"))
        .where("_times > 1")
        .select("hash", "first")
    )
    single = (
        runs.join(repeated, "hash")
        .where((F.col("id") != F.col("first.id")) | (F.col("start") >= F.col("first.start") + F.col("size")))
        .select("id", "start", "size")
    )
    # Written once, as it also tells which texts need not meet it.
    later = cut(
        alike.union(single)
        .groupBy(F.col("id").alias("_id"))
        # At most two for each word of the text: where a run begins, and its words in the lower half.
        .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32) + F.col("size")).alias("runs"))
    )
    others = [c for c in docs.columns if c != text_col]
    texts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), F.col(f"`{text_col}`").alias("text")
    )
    id_, touched = F.col("row").getField(id_col), later.select("_id")
    joined = may_occur(texts, id_, touched).join(later, id_ == F.col("_id"), "left").select("row", "text", "runs")
    found = T.StructType.fromDDL("found struct<removed_lines: bigint, text: string>")
    changed = joined.mapInArrow(_remove, T.StructType([joined.schema["row"], *found]))
    # Most texts hold nothing repeated and stay where they were read.
    same = F.struct(F.lit(0).cast("long").alias("removed_lines"), "text").alias("found")
    return changed.union(cannot_occur(texts, id_, touched).select("row", same))
