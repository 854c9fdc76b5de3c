"""Language of web pages, from several kinds of evidence joined by Bayes' rule.

The text gives a likelihood per language, by hashed three-byte sequences learned from
labelled documents. The language that the markup declares, the address's language mark and
the host each tell how often pages of their kind are in which language; these rates come
from grouped sums over all pages. A host with few pages leans on its domain, and a domain
on all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import slices
from dimforge.plans.storage import stage

#: Counters of three-byte sequences; labelled documents learned from, at most.
CELLS, MAX_ROWS = 1 << 16, 20_000
#: Text counts as if it had at most so many independent sequences.
TEXT_WEIGHT = 25
#: Pages' worth of trust in the level above when a level's own pages are few.
SMOOTHING = 5.0


def _cells(data: np.ndarray) -> np.ndarray:
    """A counter for every three neighbouring bytes, letters A-Z in lower case."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    return (data[:-2] * 961 + data[1:-1] * 31 * 61 + data[2:] * 7919) % CELLS


def learn_languages(docs: DataFrame, max_rows: int = MAX_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and log probabilities of sequences (counters x languages), from `text` and `lang`."""
    rows = docs.where("text is not null and lang is not null").select("text", "lang")
    rows = rows.orderBy(F.xxhash64("text"), "lang").limit(max_rows).repartition(8)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, offsets, data in slices(batch.column("text")):
                for k, lang in enumerate(langs[first : first + len(offsets) - 1]):
                    cells = _cells(data[offsets[k] : offsets[k + 1]])
                    total[lang] = total.get(lang, 0) + np.bincount(cells, minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()),
                                          pa.array([c.astype(np.int64).tobytes() for c in total.values()], pa.binary())],
                                         ["lang", "counts"])

    sums: dict[str, np.ndarray] = {}
    for lang, counts in rows.mapInArrow(counted, "lang string, counts binary").collect():
        sums[lang] = sums.get(lang, 0) + np.frombuffer(counts, np.int64)
    names = sorted(sums)
    if not names:
        return [], np.zeros((CELLS, 0))
    table = np.stack([sums[name] for name in names], axis=1) + 0.5
    return names, np.log(table / table.sum(0))


def _text_evidence(pages: DataFrame, table: np.ndarray) -> Column:
    shared = pages.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("array<double>")
    def likelihoods(batch: pa.Array) -> pa.Array:
        result = np.zeros((len(batch), table.shape[1]))
        for first, offsets, data in slices(batch):
            for k in range(len(offsets) - 1):
                cells = _cells(data[offsets[k] : offsets[k + 1]])
                if len(cells):
                    result[first + k] = shared.value[cells].mean(0) * min(len(cells), TEXT_WEIGHT)
        return pa.array(list(result), pa.list_(pa.float64()))

    return likelihoods("_text")


def _shares(logs: Column) -> Column:
    """Probabilities that add up to 1, from logarithms known up to a constant."""
    scaled = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda s, y: s + y))


def identify_languages(pages: DataFrame, languages: list[str], table: np.ndarray, text: str = "text",
                       html: str = "html", url: str = "url", key: str = "page_id") -> DataFrame:
    """The likeliest language of every page, its probability, and the evidence.

    `text` holds the page's main text. Missing evidence (null or empty text, no declaration,
    an unreadable address) leaves the decision to the rest. Every row gives a row, also when it
    repeats another. Without any language to choose from, `lang` is null.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    folder = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[^?#]*?//[^/?#]+/([a-zA-Z]{2})(?:[-_/?#.]|$)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce(F.col(html), F.lit("")),
                                        r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    known = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(text).alias("_text"),
                         declared.alias("declared"), host.alias("host"), folder.alias("folder"))
    known = (known.withColumn("domain", F.substring_index("host", ".", -2))
             .withColumn("suffix", F.when(F.col("folder") != "", F.col("folder")).otherwise(F.substring_index("host", ".", -1))))
    if not languages:
        return known.select(F.col("_key").alias(key), F.col("_url").alias(url), F.lit(None).cast("string").alias("lang"),
                            F.lit(None).cast("double").alias("probability"), "declared", "suffix")
    known, _ = stage(known.withColumn("logs", _text_evidence(known, table)).drop("_text", "folder"), "languages")
    known = known.withColumn("shares", _shares(F.col("logs")))
    n = len(languages)
    add = [F.sum(F.get("shares", k)).alias(f"n{k}") for k in range(n)]
    total = F.array(*(F.col(f"n{k}") for k in range(n)))
    everywhere = known.agg(*add).first()
    base = [(everywhere[k] or 0.0) + 1.0 for k in range(n)]
    base = F.array(*(F.lit(x / sum(base)) for x in base))

    def smoothed(counts: Column, above: Column) -> Column:
        pages_seen = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
        return F.transform(F.arrays_zip(counts.alias("c"), above.alias("a")), lambda x: (x["c"] + SMOOTHING * x["a"]) / (pages_seen + SMOOTHING))

    for level in ("domain", "host", "declared", "suffix"):
        sums = known.groupBy(level).agg(*add).select(level, total.alias(f"_{level}"))
        known = known.join(sums, level)
    domain = smoothed(F.col("_domain"), base)
    known = known.withColumn("_prior", smoothed(F.col("_host"), domain))
    for level in ("declared", "suffix"):
        known = known.withColumn(f"_{level}", F.when(F.col(level) == "", base).otherwise(smoothed(F.col(f"_{level}"), base)))
    # Rates by evidence are posteriors; dividing by the overall rate leaves the evidence's likelihood.
    logs = F.array(*(F.get("logs", k) + F.log(F.get("_prior", k)) + F.log(F.get("_declared", k)) + F.log(F.get("_suffix", k))
                     - 2 * F.log(F.get(base, k)) for k in range(n)))
    fused = known.withColumn("_logs", logs).withColumn("_shares", _shares(F.col("_logs")))
    best = F.array_max("_shares")
    names = F.array(*(F.lit(name) for name in languages))
    return fused.select(F.col("_key").alias(key), F.col("_url").alias(url),
                        F.get(names, (F.array_position("_shares", best) - 1).cast("int")).alias("lang"),
                        best.alias("probability"), "declared", "suffix")
