"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before kept, decides over all of
them, and returns what stays in the columns of ``documents``; the last one repeats
documents to reach the sources' target weights. Every stage is written before the
next begins, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relata.llm import decontaminate, exact_dedup, mixing, near_dedup, quality
from relata.llm.queries import MIX
from relata.sources.tables import table_path
from relata.sources.workdir import new_work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, scores at least even."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    model = quality.fit_quality(docs, labels)
    return quality.score_quality(docs, model).where("found.score >= 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their runs of words or more."""
    return near_dedup.keep_representatives(docs, near_dedup.near_duplicate_components(docs, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark items to a twentieth or more of their words."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = decontaminate.summarise_spans(decontaminate.find_benchmark_spans(docs, items))
    return found.where("not found.contaminated").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target asks."""
    return mixing.emit_mix(mixing.plan_mix(docs, **MIX))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's output is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
