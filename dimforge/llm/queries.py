"""Corpus results: each function takes the session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import (decontamination, fingerprints, languages, line_dedup, near_duplicates, packing, page_text, phrases,
                          ranked_search, ship, token_counts, toxicity, vector_search)
from dimforge.sources.tables import read_source

#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.3


def tokenizer_file() -> str:
    """The word-level byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A corpus table; the workers of the session can import this package afterwards."""
    ship(spark)
    return read_source(spark, sf_dir, name)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of 2048 tokens."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file())
    return counted.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens, with a checksum per piece."""
    pieces = packing.pack(table(spark, sf_dir, "documents"), tokenizer_file(), end_id=2, size=4096)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def held_out(doc_id: str) -> F.Column:
    """A quarter of the documents, by a checksum of their id, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of documents that are not held out."""
    docs, labels = (table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels.where(~held_out("doc_id")))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document: a Jaccard similarity of 75 % on five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group that fingerprints at most three bits apart connect it to."""
    return fingerprints.close_fingerprints(table(spark, sf_dir, "documents"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fifty documents that best match the words of each benchmark text."""
    return ranked_search.search_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def frequent_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per language, the two thousand phrases that hold together best, of those seen a hundred times."""
    return phrases.collocations(table(spark, sf_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document has, too."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents contain which benchmark texts, literally or as a paraphrase."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = page_text.extract_text(table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest_neighbours(table(spark, sf_dir, "embeddings"), "vec_id % 100 = 0", k=10)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every web page, from its text, markup, address and host."""
    names, model = languages.learn_languages(table(spark, sf_dir, "documents"))
    pages = page_text.extract_text(table(spark, sf_dir, "pages"))
    return languages.identify_languages(pages, names, model)
