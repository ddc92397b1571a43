"""Words, runs of words and their hashes, as Spark expressions and over Arrow batches.

The Arrow half works on whole batches of texts with numpy: a text is its UTF-8
bytes, a word is a run of word bytes, and words and runs of words are compared
by 64-bit hashes. Batches are handled in slices of about a megabyte, so memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What separates words that are only delimited by white space.
SPACE = r"[\x20\x09-\x0D]+"
#: What separates words made of ASCII letters, digits and anything beyond ASCII.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; pure ASCII texts take the faster built-in."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _bytes_outside(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: Bytes that belong to words under the two separators above.
SPACED = _bytes_outside((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = _bytes_outside((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


#: A random value for each byte, the same for a letter's two cases; hashes are built from these.
BYTE_VALUES = _byte_values()
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


#: Bytes in a slice of texts, unless one text is longer.
SLICE = 1 << 20


def _powers(base: int, size: int) -> np.ndarray:
    """The first powers of a base, modulo 2**64; those for a usual slice are kept."""
    return _kept_powers(base)[:size] if size <= SLICE + 1 else _new_powers(base, size)


def _new_powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    np.cumprod(powers, out=powers)
    powers.flags.writeable = False
    return powers


@functools.cache
def _kept_powers(base: int) -> np.ndarray:
    return _new_powers(base, SLICE + 1)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each run values[start:end]; equal runs have equal hashes."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, _powers(_BASE, len(values)), out=sums[1:])
    np.cumsum(sums, out=sums)
    # The inverse powers move every run to position 0.
    return scramble((sums[ends] - sums[starts]) * _powers(_INVERSE, len(values) + 1)[starts])


class Words(NamedTuple):
    """Words of a slice of texts: hashes, byte positions, and each text's first word (one more at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The words of the texts data[bounds[i]:bounds[i + 1]], compared without regard to A-Z case."""
    inside = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    begins, stops = inside.copy(), inside.copy()
    np.greater(inside[1:], inside[:-1], out=begins[1:])
    np.greater(inside[:-1], inside[1:], out=stops[:-1])
    head, tail = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1
    begins[head], stops[tail] = inside[head], inside[tail]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(hash_runs(BYTE_VALUES.take(data), starts, ends), starts, ends, np.searchsorted(starts, bounds))


def count_words(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """The number of words of each text, without hashing them."""
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    head = bounds[:-1][bounds[:-1] < len(data)]
    begins[head] = inside[head]
    return np.diff(np.searchsorted(np.flatnonzero(begins), bounds))


def windows(first: np.ndarray, size: int, short: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all runs of ``size`` words inside each text, and each text's number of runs.

    With ``short``, a text of fewer words (but not none) is one run.
    """
    words = np.diff(first)
    counts = np.maximum(words - size + 1, 0)
    if short:
        counts = np.where((words > 0) & (words < size), 1, counts)
    before = np.cumsum(counts) - counts
    starts = np.arange(counts.sum()) + np.repeat(first[:-1] - before, counts)
    return starts, np.minimum(starts + size, np.repeat(first[1:], counts)), counts


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins (one more at the end); null counts as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(bounds: np.ndarray, size: int = SLICE, texts: int = 4000) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``texts`` texts and about ``size`` bytes, at least one text each."""
    at, last = 0, len(bounds) - 1
    while at < last:
        end = int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1
        end = min(max(end, at + 1), at + texts, last)
        yield at, end
        at = end


Measure = Callable[[np.ndarray, np.ndarray], dict[str, object]]


def measure_texts(
    rows: DataFrame,
    text_col: str,
    make: Callable[[], Measure],
    schema: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Run a measure over every whole text; returns the columns ``row`` and ``found``.

    ``row`` holds the columns in ``keep``, by default the whole input row; a caller
    that needs only a key saves sending the text back.

    ``make`` builds the measure once per task. The measure takes the bytes and
    bounds of a slice of texts and returns one array or list per field of
    ``schema``. Both results are structs, so no column name can clash.
    """
    kept = rows.columns if keep is None else keep
    packed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(f"`{text_col}`").alias("text")
    )
    found = T.StructType.fromDDL(schema)
    kinds = {f.name: _arrow_type(f.dataType) for f in found}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = make()
        for batch in batches:
            data, bounds = utf8(batch.column(1))
            for a, b in slices(bounds):
                part = measure(data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
                fields = [
                    value if isinstance(value := part[name], pa.Array) else pa.array(value, kind)
                    for name, kind in kinds.items()
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.StructArray.from_arrays(fields, list(kinds))],
                    ["row", "found"],
                )

    shape = T.StructType([packed.schema["row"], T.StructField("found", found)])
    return packed.mapInArrow(run, shape)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
