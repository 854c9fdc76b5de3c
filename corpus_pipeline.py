"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontamination, line_dedup, near_duplicates, packing, queries, ship, toxicity
from dimforge.plans.storage import stage
from dimforge.sources.tables import read_source


#: Documents that a Python worker gets at a time. Texts can be long, and batches take memory on both sides.
BATCH_ROWS = 1000


def ready(spark: SparkSession) -> None:
    """Prepare the session's Python workers for whole texts."""
    ship(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def unused(docs: DataFrame, name: str) -> str:
    """A column name like `name` that the documents don't have."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the limit.

    Without labelled documents, or with too few to learn any feature, the model gives all
    documents the same score and can't tell them apart; then all of them stay.
    """
    ready(spark)
    model = toxicity.fit(docs, read_source(spark, sf_dir, "labels"))
    if not len(model.features):
        return docs
    score = unused(docs, "score")
    return toxicity.score(docs, model, out=score).where(F.col(score) < queries.TOXIC_SCORE).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out; documents of which nothing remains go, those empty before stay."""
    removed = unused(docs, "removed")
    cleaned = line_dedup.remove_repeated_passages(docs, removed=removed)
    kept = cleaned.where((F.col(removed) == 0) | (F.trim("text") != "")).drop(removed)
    return kept.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that repeat an id one stays. Documents without an id all stay, as nothing tells them apart.
    """
    ready(spark)
    groups, _ = stage(near_duplicates.near_duplicates(docs).select("doc_id", "component_id"), "groups")
    gone = groups.where("component_id <> doc_id").select("doc_id").distinct()
    kept = docs.join(near_duplicates.few(gone), "doc_id", "left_anti").select(docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark text."""
    ready(spark)
    leaks = unused(docs, "leaks")
    found = decontamination.find_leaks(docs, read_source(spark, sf_dir, "benchmark"), out=leaks)
    return found.where(F.size(leaks) == 0).drop(leaks)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    ready(spark)
    return packing.pack(docs, queries.tokenizer_file(), end_id=2, size=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored and read again."""
    docs = read_source(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs, _ = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
