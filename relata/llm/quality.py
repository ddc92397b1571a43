"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document is labelled. Every passage
is encoded, a gated attention network learns from the labels which passages
matter, and the weighted mean of the encodings is scored. Passages are described
by how kinds of characters follow each other, which tells prose from tables,
shouting and symbol noise in any language.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.labelled import sample_texts
from relata.llm.text import measure_texts

#: Bytes in a passage, about.
PASSAGE = 512
#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 3000
KINDS = 16


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, 15, np.int64)
    groups = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r", "."]
    groups += [",;:", "!?", "|\\/", "*#$%&", "@+=~^_`<>", "-", "'\"()[]{}"]
    for kind, characters in enumerate(groups):
        kinds[[ord(c) for c in characters]] = kind
    kinds[0x80:0xC0], kinds[0xC0:] = 13, 14
    return kinds


_KINDS = _byte_kinds()


def describe_passages(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and each text's number of passages (at least one)."""
    sizes = np.diff(bounds)
    counts = np.maximum(np.round(sizes / PASSAGE).astype(np.int64), 1)
    first = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(sizes)), sizes)
    # A text's passages are of equal size, so none is too short to tell anything.
    passage = first[text] + (np.arange(len(data)) - bounds[:-1][text]) * counts[text] // sizes[text]
    kinds = _KINDS[data]
    pairs = passage[1:] * KINDS**2 + kinds[:-1] * KINDS + kinds[1:]
    pairs = pairs[passage[1:] == passage[:-1]]
    total = int(counts.sum())
    table = np.bincount(pairs, minlength=total * KINDS**2).reshape(total, -1)
    share = table / np.maximum(table.sum(1, keepdims=True), 1)
    # Square roots keep rare kinds visible beside plain letters.
    return np.sqrt(share).astype(np.float32), counts


class AttentionModel:
    """Encoder, gated attention and output weights, fitted by gradient descent on bags."""

    def __init__(self, inputs: int, width: int = 24, attention: int = 12, seed: int = 3) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (inputs, width), "value": (width, attention), "gate": (width, attention)}
        shapes |= {"focus": (attention,), "output": (width,), "shift": (width,), "bias": (1,)}
        self.weights = {k: (draw.normal(0, 1 / np.sqrt(s[0]), s) * (k not in ("shift", "bias"))).astype(np.float32) for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, counts: np.ndarray):
        w = self.weights
        first = np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (value * gate) @ w["focus"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, first), counts))
        attention = energy / np.repeat(np.add.reduceat(energy, first), counts)
        bag = np.add.reduceat(attention[:, None] * h, first)
        score = 1 / (1 + np.exp(-(bag @ w["output"] + w["bias"])))
        return score, (h, value, gate, attention, bag)

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag of passages."""
        return self._forward(x, counts)[0]

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray, rounds: int = 25, size: int = 64) -> None:
        """Fit on bags given as consecutive rows of ``x``, by Adam over shuffled batches of bags."""
        draw, first = np.random.default_rng(11), np.cumsum(counts) - counts
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for _ in range(rounds):
            order = draw.permutation(len(counts))
            for at in range(0, len(order), size):
                bags = order[at : at + size]
                rows = np.concatenate([np.arange(first[b], first[b] + counts[b]) for b in bags])
                step += 1
                for k, slope in self._slopes(x[rows], counts[bags], labels[bags]).items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.001 * (slope**2 - square[k])
                    rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)

    def _slopes(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        score, (h, value, gate, attention, bag) = self._forward(x, counts)
        off = (score - labels) / len(labels)
        from_bag = np.repeat(off[:, None] * w["output"], counts, 0)
        pull = (from_bag * h).sum(1)
        first = np.cumsum(counts) - counts
        energy = attention * (pull - np.repeat(np.add.reduceat(attention * pull, first), counts))
        d_value = energy[:, None] * w["focus"] * gate * (1 - value**2)
        d_gate = energy[:, None] * w["focus"] * value * gate * (1 - gate)
        d_h = attention[:, None] * from_bag + d_value @ w["value"].T + d_gate @ w["gate"].T
        d_h *= 1 - h**2
        return {
            "encode": x.T @ d_h + 1e-5 * w["encode"],
            "shift": d_h.sum(0),
            "value": h.T @ d_value,
            "gate": h.T @ d_gate,
            "focus": (value * gate).T @ energy,
            "output": bag.T @ off + 1e-5 * w["output"],
            "bias": off.sum(keepdims=True),
        }


def _make_describer() -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
    def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        rows, counts = describe_passages(data, bounds)
        cuts = np.cumsum(counts)[:-1]
        return {"passages": [part.tobytes() for part in np.split(rows, cuts)]}

    return measure


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = SAMPLE,
) -> AttentionModel:
    """Fit a model on about ``sample`` documents of each label; rows without a label are ignored.

    Without rows of both labels the model scores every document by the label there is, or 0.5.
    """
    chosen = sample_texts(docs, labels, label_col, id_col, text_col, sample)
    rows = (
        measure_texts(chosen, "text", _make_describer, "passages binary", ["id", "label"])
        .select("row.*", "found.passages")
        .collect()
    )
    rows.sort(key=lambda r: (r.id, r.label))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, KINDS**2) for r in rows]
    labels = np.array([r.label for r in rows], np.float32)
    model = AttentionModel(KINDS**2)
    if len(set(labels.tolist())) == 2:
        model.fit(np.concatenate(bags), np.array([len(b) for b in bags]), labels)
    else:
        model.weights["output"][:] = 0
        model.weights["bias"][:] = 0 if not len(labels) else 4 * (2 * labels[0] - 1)
    return model


def score_quality(
    docs: DataFrame, model: AttentionModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: score, from 0 to 1.

    Null and empty texts are one empty passage. ``keep`` names the columns to carry.
    """

    def make() -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
        return lambda data, bounds: {"score": model.score(*describe_passages(data, bounds)).astype(float)}

    return measure_texts(docs, text_col, make, "score double", keep)
