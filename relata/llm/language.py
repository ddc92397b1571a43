"""Language identification by cross-parsing with suffix automata.

A text is cut, from left to right, into the longest pieces that occur in a sample
of a language. Text of the same language needs few long pieces, other text many
short ones: the pieces times the bits to name a place in the sample bound the
text's entropy under that language, and the lowest bound wins. A suffix automaton
of each sample finds the longest match one character at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.labelled import sample_texts
from relata.llm.text import measure_texts

#: Labelled documents of each language that are sampled from, and bytes of sample for each, at most.
SAMPLE, SAMPLE_BYTES = 60, 24_000
#: Bytes parsed in one go; longer texts are cut, which costs each part one piece at most.
PART = 256

#: Each byte as it is parsed: letters in lower case, bytes beyond ASCII as they are, all else a space.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[:0x80] = ord(" ")
for _letter in b"abcdefghijklmnopqrstuvwxyz":
    _LOWER[[_letter, _letter - 32]] = _letter


class LanguageModel(NamedTuple):
    """The automata of all languages in one table of next states; -1 where no match goes on."""

    names: list[str]
    symbols: np.ndarray
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray


def suffix_automaton(text: Sequence[int], symbols: int) -> np.ndarray:
    """The next state for each state and symbol, -1 for none; state 0 is the start.

    Every path from the start spells a substring of ``text``, and every substring has one.
    """
    follow: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in text:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at < 0:
            continue
        to = follow[at][symbol]
        if length[to] == length[at] + 1:
            link[new] = to
            continue
        # The target also ends longer strings: split off the state of the shorter ones.
        copy = len(follow)
        follow.append(dict(follow[to]))
        length.append(length[at] + 1)
        link.append(link[to])
        link[to] = link[new] = copy
        while at >= 0 and follow[at].get(symbol) == to:
            follow[at][symbol] = copy
            at = link[at]
    table = np.full((len(follow), symbols), -1, np.int32)
    for state, steps in enumerate(follow):
        table[state, list(steps)] = list(steps.values())
    return table


def count_pieces(model: LanguageModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of longest-match pieces of each text (rows) under each language (columns)."""
    sizes = np.diff(bounds)
    counts = -(-sizes // PART)
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = bounds[:-1][text] + (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * PART
    lengths = np.minimum(bounds[1:][text] - starts, PART)
    order = np.argsort(-lengths, kind="stable")
    text, starts, lengths = text[order], starts[order], lengths[order]
    codes = model.symbols[data]
    width = model.table.shape[1]
    flat, roots = model.table.ravel(), model.roots[:, None].astype(np.int32)
    state = np.repeat(roots, len(text), 1)
    pieces = np.ones(state.shape, np.int32)
    # All parts move on by one character at a time; the longest come first, so the rest just drop out.
    active = np.searchsorted(-lengths, -np.arange(PART), "left")
    for k, n in enumerate(active):
        if not n:
            break
        symbol = codes[starts[:n] + k]
        step = flat[state[:, :n] * width + symbol]
        ends = step < 0
        pieces[:, :n] += ends
        again = flat[roots * width + symbol]
        state[:, :n] = np.where(ends, np.where(again < 0, roots, again), step)
    total = np.zeros((len(sizes), len(model.names)))
    np.add.at(total, text, pieces.T)
    return total


def fit_languages(
    labelled: DataFrame, label_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", size: int = SAMPLE_BYTES
) -> LanguageModel:
    """Build an automaton from at most ``size`` bytes of each language, taken evenly from its sampled documents."""
    chosen = sample_texts(labelled, labelled, label_col, id_col, text_col, SAMPLE)
    share = size // SAMPLE
    # The middle of a long document stands for it in the sample.
    start = F.greatest((F.length("text") - share) / 2, F.lit(1)).cast("int")
    piece = F.substring("text", start, F.lit(share))
    rows = chosen.where("text is not null").select("id", "label", piece.alias("piece")).collect()
    by_name: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r.id, r.piece)):
        by_name.setdefault(row.label, []).append(row.piece)
    names = sorted(by_name)
    samples = [_LOWER[np.frombuffer(" ".join(by_name[n]).encode(), np.uint8)] for n in names]
    used = np.unique(np.concatenate([*samples, np.array([32], np.uint8)]))
    symbols = np.full(256, len(used), np.int32)  # one symbol for bytes that no sample has
    symbols[used] = np.arange(len(used))
    tables, roots, at = [], [], 0
    for sample in samples:
        table = suffix_automaton(symbols[sample].tolist(), len(used) + 1)
        tables.append(np.where(table < 0, -1, table + at))
        roots.append(at)
        at += len(table)
    empty = np.zeros((0, len(used) + 1), np.int32)
    bits = np.log2([len(s) + 1.0 for s in samples])
    return LanguageModel(names, symbols[_LOWER], np.concatenate([empty, *tables]), np.array(roots, np.int32), bits)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: lang and score, from 0 to 1.

    The score is the winner's share when each language weighs 2 to the power of its
    bits less. A text that is null or has no letter is ``und`` with score 0, as is
    every text if no language was learned. Equal bounds go to the first name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def make() -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
        model = LanguageModel(*shared.value)

        def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
            lower = data | 32
            ascii_letters = np.concatenate([[0], np.cumsum((lower >= ord("a")) & (lower <= ord("z")))])
            spelled = np.diff(ascii_letters[bounds]) > 0
            for k in np.flatnonzero(~spelled):
                spelled[k] = any(map(str.isalpha, data[bounds[k] : bounds[k + 1]].tobytes().decode()))
            if not model.names:
                return {"lang": ["und"] * len(spelled), "score": np.zeros(len(spelled))}
            bits = count_pieces(model, data, bounds) * model.bits
            best = bits.argmin(1)
            weights = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
            return {
                "lang": [model.names[b] if s else "und" for b, s in zip(best, spelled, strict=True)],
                "score": np.where(spelled, 1 / weights.sum(1), 0.0),
            }

        return measure

    return measure_texts(docs, text_col, make, "lang string, score double", keep)
