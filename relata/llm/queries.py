"""The corpus operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relata.llm import (
    decontaminate,
    exact_dedup,
    language,
    license_scan,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    secret_scan,
    toxicity,
    url_filter,
    vector_codes,
    whitening,
)
from relata.llm.labelled import fold
from relata.sources.tables import table_path
from relata.sources.workdir import cut

#: Weights that sources take in turn, the share of all words the mix holds, and the most a document repeats.
MIX = {"weights": (3.0, 1.0, 2.0), "share": 1.5, "most_repeats": 2.0}


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the copy that stays of its text, and how many share it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_duplicates(docs, keep=["doc_id"])
    return marked.select(
        "row.doc_id", "found.keep_id", "found.group_size", "found.kept", "found.text_sha256"
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the words it shares with benchmark items and whether it counts as contaminated."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    spans = decontaminate.find_benchmark_spans(docs, _table(spark, base_dir, "benchmark"), keep=["doc_id"])
    found = decontaminate.summarise_spans(spans)
    names = F.array_sort(F.transform("found.items", lambda x: x.cast("string")))
    return found.select(
        "row.doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "found.contaminated",
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its share in a mix of the sources by target weight."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, **MIX, keep=["doc_id", "source"]).select(
        "row.doc_id",
        "found.size",
        "found.source_size",
        "found.target",
        (F.col("found.size") * F.col("found.copies")).alias("taken"),
        "found.copies",
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the component of near copies it belongs to, and whether it stands for it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = near_dedup.near_duplicate_components(docs, threshold=0.85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def license_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the licences its text states, by phrase and by likeness to known statements."""
    templates = license_scan.PHRASES + license_scan.STATEMENTS
    found = license_scan.scan_licenses(_table(spark, base_dir, "documents"), templates)
    names = F.array(*[F.lit(t.label) for t in templates])
    matches = F.coalesce("matches", F.array().cast(found.schema["matches"].dataType))
    phrases = F.filter(matches, lambda m: m.template < len(license_scan.PHRASES))

    def labels(of):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda m: F.get(names, m.template)))), ",")

    starts = F.transform(phrases, lambda m: m.start)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m.share)), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document, or its own beginning, holds."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs).select("row.doc_id", "found.removed_lines", "found.text")


#: Host, path and decision of each address rule.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def url_verdicts(spark: SparkSession, base_dir: str, redirects: DataFrame) -> DataFrame:
    """For every page the decision on its address by rule, or else by the addresses it leads to or from.

    ``redirects`` has two columns of addresses; the links that pages declare are added.
    """
    pages = _table(spark, base_dir, "pages")
    links = redirects.union(url_filter.declared_links(pages))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), links, rules)
    return judged.select("row.page_id", "found.host", "found.path", "found.rule", "found.verdict")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document how likely it is of good quality; a third is held out from fitting."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    known = labels.where(fold("doc_id", 3) != 1).select("doc_id", "quality")
    model = quality.fit_quality(docs, known)
    scored = quality.score_quality(docs, model, keep=["doc_id"]).select("row.doc_id", "found.score")
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document how likely it is toxic and its toxic words; a third is held out from fitting."""
    docs, labels = _table(spark, base_dir, "documents"), _table(spark, base_dir, "labels")
    known = labels.where(fold("doc_id", 3) != 1).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs, known)
    scored = toxicity.score_toxicity(docs, model, keep=["doc_id"]).select("row.doc_id", "found.*")
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "places",
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document its most likely language; a fifth is held out from learning."""
    docs = _table(spark, base_dir, "documents")
    known = docs.where(fold("doc_id", 5) != 0).select("doc_id", "text", "lang")
    model = language.fit_languages(known)
    found = language.identify_language(docs, model, keep=["doc_id"]).select("row.doc_id", "found.*")
    return found.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), "score"
    )


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every usable embedding its code of 16 codebook entries and what the code gets wrong."""
    vectors = _table(spark, base_dir, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors)
    # Written once, as both the rows and the totals of the labels need them.
    coded = cut(vector_codes.encode_vectors(vectors, codebooks, keep=["vec_id", "label"]).select("row.*", "found.*"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    numbers = [] if codebooks is None else codebooks.ravel().tolist()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id",
        F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()).alias("codebooks_sha256"),
    )


def secret_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document the secrets its text gives away, by notation and by decoded structure."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, keep=["doc_id"]).select("row.doc_id", "found.secrets")
    kinds = [p.kind for p in secret_scan.PATTERNS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of(*kinds):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(listed(of(*kinds)), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every usable embedding its whitened value in each of the four main directions.

    ``deviation`` is null where it exceeds 64 bits, which takes millions of vectors;
    ``deviation_exact`` holds it in any case.
    """
    vectors = _table(spark, base_dir, "embeddings")
    model = whitening.fit_whitening(vectors, components=4)
    found = whitening.whiten_vectors(vectors, model, keep=["vec_id"])
    rows = found.select("row.vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(float(x)) for x in (model.explained if model else [0.0])])
    return rows.select(
        "vec_id",
        (F.col("place") + 1).cast("int").alias("component"),
        F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        F.col("deviation").alias("deviation_exact"),
    )
