"""Toxic spans and document scores by a linear-chain conditional random field.

Only whole documents are labelled, so tokens are labelled first: words and word
beginnings that toxic documents hold far more often than clean ones mark the toxic
tokens of toxic documents. The field learns from those sequences how such evidence
and the neighbouring tags bear on a token. Forward-backward marginals then give the
offending places of any text, and the document's score.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.labelled import sample_texts
from relata.llm.text import ALPHANUMERIC, BYTE_VALUES, hash_runs, measure_texts, split_words

#: Labelled documents of each class that the model is fitted on, at most.
SAMPLE = 2000
#: Words and beginnings the model keeps as evidence, at most; those with the most toxic documents first.
EVIDENCE = 20_000
#: How unlikely evidence must be by chance, in nats: well under one word in all the sample's vocabulary.
SURPRISE = 10.0
#: Log odds from which a word counts as evidence at all: over a hundred times likelier in toxic documents.
LEAST_ODDS = 5.0
#: Bytes of a word's beginning; inflected forms share it.
BEGINNING = 5
#: Tokens in one chain; longer texts are several.
CHAIN = 64


class ToxicityModel(NamedTuple):
    """Evidence hashes (sorted) with their log odds, and the field's weights."""

    hashes: np.ndarray
    odds: np.ndarray
    emission: np.ndarray  # of a toxic tag: constant, evidence of the word, evidence of its beginning
    transition: np.ndarray  # from clean or toxic to clean or toxic
    document: np.ndarray  # of a toxic document: constant, highest marginal log odds of its tokens


def token_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and of its beginning, and each text's first word (one more at the end)."""
    words = split_words(data, bounds, ALPHANUMERIC)
    ends = np.minimum(words.starts + BEGINNING, words.ends)
    # A word no longer than a beginning has both kinds of evidence.
    beginnings = hash_runs(BYTE_VALUES[data], words.starts, ends) ^ np.uint64(1)
    return words.hashes, beginnings, words.first


def _evidence(hashes: np.ndarray, known: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The log odds of each hash, 0 where it is not known."""
    found = np.zeros(len(hashes), np.float32)
    if len(known):
        seen = np.zeros(1 << 16, bool)
        seen[known >> np.uint64(48)] = True
        maybe = np.flatnonzero(seen[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        hit = known[at] == hashes[maybe]
        found[maybe[hit]] = odds[at[hit]]
    return found


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A table of token places, one row per chain of a text, and which cells are filled."""
    words = np.diff(first)
    counts = -(-words // CHAIN)
    starts = np.repeat(first[:-1], counts) + (
        np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    ) * CHAIN
    places = starts[:, None] + np.arange(CHAIN)
    filled = places < np.repeat(first[1:], counts)[:, None]
    return np.where(filled, places, 0), filled


def marginals(emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For log odds of the toxic tag per chain and place: marginal log odds, and the forward and backward odds.

    With two tags only the ratio of their messages matters, which keeps long chains in range.
    """
    (cc, ct), (tc, tt) = np.exp(transition)
    odds = np.exp(np.clip(emission.T, -30, 30))
    ahead, behind = np.empty_like(odds), np.empty_like(odds)
    ahead[0], behind[-1] = odds[0], 1
    for k in range(1, len(odds)):
        ahead[k] = odds[k] * (ct + tt * ahead[k - 1]) / (cc + tc * ahead[k - 1])
    for k in range(len(odds) - 2, -1, -1):
        after = odds[k + 1] * behind[k + 1]
        behind[k] = (tc + tt * after) / (cc + ct * after)
    return np.log(ahead * behind).T, ahead.T, behind.T


def _tag(model: ToxicityModel, words: np.ndarray, beginnings: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The marginal log odds of each token to be toxic."""
    constant, by_word, by_beginning = model.emission
    emission = constant + by_word * _evidence(words, model.hashes, model.odds)
    emission += by_beginning * _evidence(beginnings, model.hashes, model.odds)
    places, filled = _chains(first)
    odds = np.zeros(len(words))
    if len(places):
        # Cells behind a text's end are certainly clean.
        odds[places[filled]] = marginals(np.where(filled, emission[places], -30), model.transition)[0][filled]
    return odds


def _document_scores(weights: np.ndarray, odds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of each text to be toxic, 0 for one without words."""
    scores, filled = np.zeros(len(first) - 1), np.flatnonzero(np.diff(first))
    if len(filled):
        highest = np.maximum.reduceat(odds, first[:-1][filled])
        scores[filled] = 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * highest, -500, 500)))
    return scores


def _fit_field(
    x: np.ndarray, filled: np.ndarray, tags: np.ndarray, times: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Weights of emission and transition that make the tags most likely, by gradient ascent with momentum.

    ``times`` says how many chains each row stands for.
    """
    emission, transition = np.array([-3.0, 1.0, 1.0]), np.zeros((2, 2))
    linked = filled[:, 1:] * times[:, None]
    seen = np.array(
        [[(((tags[:, :-1] == a) & (tags[:, 1:] == b)) * linked).sum() for b in (0, 1)] for a in (0, 1)]
    )
    speed_e, speed_t = np.zeros(3), np.zeros((2, 2))
    for _ in range(150):
        odds = np.where(filled, x @ emission, -30)
        found, ahead, behind = marginals(odds, transition)
        chance = 1 / (1 + np.exp(-found))
        slope_e = np.einsum("ck,ckf->f", (tags - chance) * filled * times[:, None], x)
        after = np.exp(np.clip(odds[:, 1:], -30, 30)) * behind[:, 1:]
        step = np.exp(transition)
        before = ahead[:, :-1]
        pairs = np.stack(
            [np.full_like(after, step[0, 0]), step[0, 1] * after, step[1, 0] * before, step[1, 1] * before * after]
        )
        expected = (pairs / pairs.sum(0) * linked).sum((1, 2)).reshape(2, 2)
        # Rare toxic tags have small slopes for their weight, so they are scaled by their number.
        scale = max(tags[filled].sum(), 1)
        speed_e = 0.9 * speed_e + slope_e / scale - 0.001 * emission
        speed_t = 0.9 * speed_t + (seen - expected) / scale - 0.001 * transition
        emission, transition = emission + 0.05 * np.clip(speed_e, -5, 5), transition + 0.05 * np.clip(speed_t, -5, 5)
    return emission, transition


def _make_vocabulary(known: np.ndarray | None = None) -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
    """A measure of texts: the distinct hashes of their words and beginnings, or those among ``known``."""

    def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
        words, beginnings, first = token_hashes(data, bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
        both, text = np.concatenate([words, beginnings]), np.concatenate([text, text])
        if known is not None:
            held = _evidence(both, known, np.ones(len(known), np.float32)) > 0
            both, text = both[held], text[held]
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(bounds)))
        both = both[order]
        return {"hashes": [np.unique(both[a:b]).view(np.int64) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]}

    return measure


def _weigh_evidence(held: DataFrame, labels: DataFrame) -> DataFrame:
    """The hashes that tell toxic documents, with the number of those and the log odds.

    ``held`` has label and hashes of documents, ``labels`` the labels of all that were looked at.
    """
    toxic, clean = labels.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = toxic or 0, clean or 0
    number, usual = F.col("toxic") + F.col("clean"), (toxic + 1) / (toxic + clean + 2)
    share = F.col("toxic") / number
    rest = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    return (
        held.select("label", F.explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where("toxic > 0")
        .withColumn(
            "odds", F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1))
        )
        # Chernoff's bound on so many toxic documents among those that hold the word.
        .where(number * (share * F.log(share / usual) + rest) > SURPRISE)
        .where(F.col("odds") > LEAST_ODDS)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = SAMPLE,
) -> ToxicityModel:
    """Fit on labelled documents; without toxic ones, or with too few to tell, every text scores low.

    Evidence is proposed by about ``sample`` documents of each label, counted over
    all of them, and weighed on the sample.
    """
    chosen = sample_texts(docs, labels, label_col, id_col, text_col, sample)
    held = measure_texts(chosen, "text", _make_vocabulary, "hashes array<long>", ["label"])
    proposed = _weigh_evidence(held.select("row.label", "found.hashes"), chosen)
    rows = proposed.orderBy(F.desc("toxic"), "hash").limit(EVIDENCE).select("hash").collect()
    known = np.sort(np.array([r.hash for r in rows], np.int64).view(np.uint64))

    # Counted where the texts are, so that only the known hashes meet the labels.
    named = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label"))
    named = named.where("label is not null")
    held = measure_texts(docs, text_col, lambda: _make_vocabulary(known), "hashes array<long>", [id_col])
    held = held.where(F.size("found.hashes") > 0).select(
        F.col("row").getField(id_col).alias("id"), "found.hashes"
    )
    rows = _weigh_evidence(held.join(named, "id"), named).select("hash", "odds").collect()
    hashes = np.array([r.hash for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, odds = hashes[order], np.array([r.odds for r in rows], np.float32)[order]

    def make_sequences() -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
        def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
            words, beginnings, first = token_hashes(data, bounds)
            x = np.stack([_evidence(words, hashes, odds), _evidence(beginnings, hashes, odds)], 1)
            return {"evidence": [x[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]}

        return measure

    sequences = (
        measure_texts(chosen, "text", make_sequences, "evidence binary", ["id", "label"])
        .select("row.*", "found.evidence")
        .collect()
    )
    sequences.sort(key=lambda r: (r.id, r.label))
    parts = [np.frombuffer(r.evidence, np.float32).reshape(-1, 2) for r in sequences]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    model = ToxicityModel(hashes, odds, np.array([-10.0, 1.0, 1.0]), np.zeros((2, 2)), np.array([0.0, 1.0]))
    if not len(hashes) or not first[-1]:
        return model
    x, labels = np.concatenate(parts), np.array([r.label for r in sequences], float)
    tags = np.repeat(labels, np.diff(first)) * (x.max(1) > 0)
    places, filled = _chains(first)
    # Chains without evidence are all alike: one stands for them, as often as there are.
    told = (x.max(1)[places] * filled).max(1) > 0
    table = np.concatenate([np.ones((len(x), 1), np.float32), x], 1)[places[told]]
    blank = np.zeros((1, CHAIN, 3), np.float32)
    blank[:, :, 0] = 1
    emission, transition = _fit_field(
        np.concatenate([table, blank]),
        np.concatenate([filled[told], np.ones((1, CHAIN), bool)]),
        np.concatenate([np.where(filled[told], tags[places[told]], 0), np.zeros((1, CHAIN))]),
        np.append(np.ones(told.sum()), (~told).sum()),
    )
    found = marginals(
        np.where(filled[told], table @ emission, -30), transition
    )[0]
    marginal = np.full(len(x), marginals(blank @ emission, transition)[0].max())
    marginal[places[told][filled[told]]] = found[filled[told]]
    texts = np.flatnonzero(np.diff(first))
    highest = np.maximum.reduceat(marginal, first[:-1][texts])
    return model._replace(
        emission=emission, transition=transition, document=_fit_line(highest, labels[texts])
    )


def _fit_line(x: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Constant and slope of a logistic regression on one value, by Newton steps with a light penalty."""
    center, scale = x.mean(), x.std() + 1e-9
    rows, weights = np.stack([np.ones(len(x)), (x - center) / scale], 1), np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-(rows @ weights)))
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + np.eye(2)
        weights += np.linalg.solve(bend, rows.T @ (labels - chance) - weights)
    return np.array([weights[0] - weights[1] * center / scale, weights[1] / scale])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Every row as struct ``row`` with struct ``found``: score and places, the toxic words counted from 0.

    The score follows the highest marginal of any token, as fitted on documents. Texts without words, null ones
    too, score 0. ``keep`` names the columns to carry.
    """

    def make() -> Callable[[np.ndarray, np.ndarray], dict[str, object]]:
        def measure(data: np.ndarray, bounds: np.ndarray) -> dict[str, object]:
            words, beginnings, first = token_hashes(data, bounds)
            odds = _tag(model, words, beginnings, first)
            hits = np.flatnonzero(odds >= 0)
            cuts = np.searchsorted(hits, first)
            score = _document_scores(model.document, odds, first)
            return {"score": score, "places": [hits[a:b] - f for a, b, f in zip(cuts[:-1], cuts[1:], first, strict=False)]}

        return measure

    return measure_texts(docs, text_col, make, "score double, places array<long>", keep)
