"""Find licence statements by an exact set-similarity join with statement templates.

A block of consecutive words matches a template when it holds at least the
template's share of its distinct words. Blocks may begin at any word, so texts are
cut into stretches that overlap by a block: each block lies whole in one of them.
Words are ordered by how many documents of the whole corpus hold them, rarest first;
a stretch can only hold a match if it has one of the template's first few words in
that order (the prefix), has enough template words at all (the length), and has
enough of them left from the shared word on (the position). Only stretches that pass
all three are searched block by block. All of it is DataFrame functions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.llm.text import NOT_ALPHANUMERIC, ascii_lower


class Template(NamedTuple):
    """A statement to look for. ``exact`` asks for its words one after another in a block.

    ``proof`` is a regular expression for the words that tell a licence from its siblings;
    it has to occur in the block's words, joined by single spaces.
    """

    label: str
    text: str
    share: float = 0.8
    exact: bool = False
    proof: str = ""


def _gpl(version: int) -> tuple[Template, ...]:
    """The version is the first one named after the licence, or stands right before it."""
    name = "gnu general public license"
    proof = rf"\b{name}( (?!version )\S+)* version {version}\b|\bversion {version}( 0)? of the {name}\b"
    openings = ("licensed under the", "free software you can redistribute it under the terms of the")
    return tuple(Template(f"gpl-{version}", f"{o} {name} version {version}", proof=proof) for o in openings)


def _creative_commons() -> tuple[Template, ...]:
    """One statement for each set of conditions, told apart by what follows the word attribution."""
    nc, sa, nd = "non ?commercial", "share ?alike", "no ?deriv[a-z]*"
    kinds = (
        ("cc-by", "", rf"(?!{nc}|{sa}|{nd})\S"),
        ("cc-by-nc", "noncommercial", rf"{nc} (?!{sa}|{nd})\S"),
        ("cc-by-sa", "sharealike", sa),
        ("cc-by-nd", "noderivatives", nd),
        ("cc-by-nc-sa", "noncommercial sharealike", f"{nc} {sa}"),
        ("cc-by-nc-nd", "noncommercial noderivatives", f"{nc} {nd}"),
    )
    text = "this work is licensed under a creative commons attribution {} 4 0 international license"
    return tuple(Template(label, text.format(more), proof=rf"\battribution {proof}") for label, more, proof in kinds)


#: The short phrases that name a licence beyond doubt.
PHRASES = (
    Template("mit", "under the mit license", 1.0, True),
    Template("apache-2", "apache license version 2", 1.0, True),
    Template("cc-by-nc", "cc by nc", 1.0, True),
)
#: Opening statements of common licences, matched by containment.
STATEMENTS = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance"),
    *_gpl(3),
    *_gpl(2),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    *_creative_commons(),
    Template("all-rights-reserved", "all rights reserved no part may be reproduced without prior written permission"),
)

#: Words in a block, and in a stretch that holds all blocks which begin in its first ``BLOCK`` words.
BLOCK = 64
STRETCH = 2 * BLOCK - 1


def text_words(text: Column) -> Column:
    """The words of a text in order, A to Z lower-cased; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC), "")


def word_ranks(docs: DataFrame, words: Sequence[str], text_col: str) -> dict[str, int]:
    """Places of the given words in order of the number of documents that hold them, rarest first."""
    held = F.array_intersect(text_words(F.col(f"`{text_col}`")), F.array(*map(F.lit, words)))
    # At most one row for each word of the templates comes back.
    counts = dict(docs.select(F.explode(held).alias("word")).groupBy("word").count().collect())
    return {w: k for k, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + STATEMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For every document: id, n_words and matches, a list of (template, share, start, end), null if none.

    ``template`` is the place in ``templates``; words count from 0. An exact template
    gives each place where its words follow each other; another gives its best block
    and the span from the first to the last of its words there, wherever in the text
    that block begins. Null and empty texts have no words. Rows that repeat id and text
    have the same matches. An empty table gives no rows.
    """
    parts = [re.sub(r"[^0-9a-z\u0080-\U0010ffff]+", " ", t.text.lower()).split() for t in templates]
    ranks = word_ranks(docs, sorted({w for p in parts for w in p}), text_col)
    rows, rare = [], set()
    for k, (t, words) in enumerate(zip(templates, parts, strict=True)):
        ordered = sorted(set(words), key=ranks.__getitem__)
        least = math.ceil(t.share * len(ordered) - 1e-9)
        for place, word in enumerate(ordered[: len(ordered) - least + 1]):
            rare.add(word)
            rows.append((k, word, len(ordered) - place, least, ordered, words, t.exact, t.proof))
    prefixes = docs.sparkSession.createDataFrame(
        rows,
        "template int, word string, _left int, _least int, _set array<string>, _phrase array<string>, _exact boolean, _proof string",
    )
    known = F.array(*[F.lit(w) for w in sorted(ranks, key=ranks.__getitem__)])

    key = F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text_col}`"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), key.alias("_key"), text_words(F.col(f"`{text_col}`")).alias("_words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - BLOCK, F.lit(0)), F.lit(BLOCK))
    stretches = (
        texts.where(F.arrays_overlap("_words", F.array(*[F.lit(w) for w in sorted(rare)])))
        .select("_key", "_words", F.explode(starts).alias("_start"))
        .select(
            "_key",
            "_start",
            F.slice("_words", F.col("_start") + 1, F.lit(STRETCH)).alias("_part"),
            (F.size("_words") - F.col("_start")).alias("_rest"),
        )
        # The stretch's template words, rarest first.
        .withColumn("_held", F.array_intersect(known, "_part"))
    )

    def proven(first: Column | int, size: int) -> Column:
        # A full stop marks the end of the text, which a block's end isn't.
        words = F.array_join(F.slice("_part", first, F.lit(size)), " ")
        end = F.when(F.lit(first) + size > F.col("_rest"), " .").otherwise("")
        return (F.col("_proof") == "") | F.regexp_like(F.concat(words, end), F.col("_proof"))

    candidates = (
        stretches.select("*", F.posexplode("_held").alias("_at", "word"))
        .join(F.broadcast(prefixes), "word")  # a few rows for each template
        .where(F.size("_held") >= F.col("_least"))
        .where(F.least(F.size("_held") - F.col("_at"), F.col("_left")) + F.least("_at", F.size("_set") - F.col("_left")) >= F.col("_least"))
        .where(F.size(F.array_intersect("_held", "_set")) >= F.col("_least"))
        .where(proven(1, STRETCH))
        # Several of a template's first words may have led here.
        .dropDuplicates(["_key", "_start", "template"])
    )
    length = F.size("_phrase")
    exact = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size("_part") - length + 1, F.lit(1))),
        lambda i: F.slice("_part", i, length) == F.col("_phrase"),
    )
    phrases = F.transform(exact, lambda i: F.struct(F.lit(1.0).alias("share"), i.alias("start"), (i + length - 1).alias("end")))
    # A block that matches still does when it begins at its first template word.
    inside = F.filter(F.sequence(F.lit(1), F.size("_part")), lambda i: F.array_contains("_set", F.get("_part", i - 1)))
    counted = F.transform(
        "_inside",
        lambda i: F.struct(F.size(F.array_intersect(F.slice("_part", i, F.lit(BLOCK)), "_set")).alias("common"), i.alias("start")),
    )
    best = F.array_max(F.filter(counted, lambda b: (b.common >= F.col("_least")) & proven(b.start, BLOCK)))
    last = F.array_max(F.filter("_inside", lambda i: i < F.col("_best.start") + BLOCK))
    statement = F.struct(
        (F.col("_best.common") / F.size("_set")).alias("share"), F.col("_best.start").alias("start"), last.alias("end")
    )
    found = (
        candidates.withColumn("_inside", F.when(~F.col("_exact"), inside))
        .withColumn("_best", best)
        .where("_exact or _best is not null")
        .select("_key", "template", "_exact", "_start", F.explode(F.when(F.col("_exact"), phrases).otherwise(F.array(statement))).alias("_span"))
        .select(
            "_key",
            "template",
            "_span.share",
            (F.col("_start") + F.col("_span.start") - 1).cast("long").alias("start"),
            (F.col("_start") + F.col("_span.end")).cast("long").alias("end"),
            F.when(F.col("_exact"), F.col("_start") + F.col("_span.start")).alias("_place"),
        )
        # Overlapping stretches find a place twice; of a statement the best block counts.
        .groupBy("_key", "template", "_place")
        .agg(F.max_by(F.struct("share", "start", "end"), F.struct("share", -F.col("start"))).alias("m"))
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list(F.struct("template", "m.share", "m.start", "m.end"))).alias("matches"))
    )
    return (
        texts.select("id", "_key", F.size("_words").cast("long").alias("n_words"))
        .join(found, "_key", "left")
        .select("id", "n_words", "matches")
    )
