"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every coordinate has its own learning rate, and an
L1 penalty keeps the weights of uninformative features at exactly zero. What remains is a
short list of features, small enough to send to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import PUNCTUATION, HashSet, Words, hash_words, mix
from dimforge.plans.storage import discard, stage

#: FTRL-proximal: learning rate, its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 0.2, 1.0, 3.0, 0.1
#: The training rows are split over so many tasks, whose updates are averaged after each round.
SHARDS, ROUNDS = 4, 6
#: A feature is learned if so many training documents have it.
LEAST_DOCUMENTS = 5
#: Most features are rarer. To leave them out of the exact count, 2^COUNTER_BITS counters first add up all
#: features that fall on them; a counter is never below the count of any of its features.
COUNTER_BITS, BLOCK = 23, 1 << 17


class Model(NamedTuple):
    features: np.ndarray  # uint64, sorted
    weights: np.ndarray
    bias: float


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text and their rows: words, word stems, pairs, and pairs with one word between.

    Stems let a word's compounds and inflected forms, each of which is rare, count together.
    """
    h, rows = words.hashes, words.rows
    found, owners = [h, mix(words.stems + np.uint64(1))], [rows, rows]
    for gap, factor in ((1, 0xA24BAED4963EE407), (2, 0x9FB21C651E98DF25)):
        same = rows[gap:] == rows[:-gap]
        found.append(mix(h[:-gap] * np.uint64(factor) + h[gap:])[same])
        owners.append(rows[gap:][same])
    return np.concatenate(found), np.concatenate(owners)


def _counter(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Sorted features of some texts at a time; each is there once for every text that has it."""
    for batch in batches:
        for words in hash_words(batch.column("text"), PUNCTUATION):
            values, rows = features(words)
            order = np.lexsort((rows, values))
            values, rows = values[order], rows[order]
            new = np.ones(len(values), bool)
            new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
            yield values[new]


def _full_counters(rows: DataFrame) -> np.ndarray:
    """Which counters reach LEAST_DOCUMENTS over all rows, one bit each."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.uint8)
        for values in _document_features(batches):
            at, counts = np.unique(_counter(values), return_counts=True)
            total[at] = np.minimum(total[at] + counts, LEAST_DOCUMENTS)
        if total.any():
            blocks = total.reshape(-1, BLOCK)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)),
                                              pa.array([block.tobytes() for block in blocks], pa.binary())], ["block", "counts"])

    def added(table: pa.Table) -> pa.Table:
        total = np.zeros(BLOCK, np.int64)
        for counts in table.column("counts"):
            total += np.frombuffer(counts.as_buffer(), np.uint8)
        return pa.table({"block": table.column("block")[:1], "full": pa.array([np.packbits(total >= LEAST_DOCUMENTS).tobytes()])})

    full = np.zeros(((1 << COUNTER_BITS) // BLOCK, BLOCK // 8), np.uint8)
    partial = rows.select("text").mapInArrow(counted, "block int, counts binary")
    for block, bits in partial.groupBy("block").applyInArrow(added, "block int, full binary").collect():
        full[block] = np.frombuffer(bits, np.uint8)
    return full.ravel()


def frequent_features(rows: DataFrame) -> np.ndarray:
    """The features that at least LEAST_DOCUMENTS of all rows have, sorted."""
    full = rows.sparkSession.sparkContext.broadcast(_full_counters(rows))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.unpackbits(full.value).view(bool)
        for values in _document_features(batches):
            kept, counts = np.unique(values[likely[_counter(values)]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(kept.view(np.int64)), pa.array(counts)], ["feature", "n"])

    counts = rows.select("text").mapInArrow(counted, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= LEAST_DOCUMENTS).select("feature").toArrow()
    return np.sort(found.column("feature").to_numpy().view(np.uint64))


def _examples(table: pa.Table, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Label and coordinates of each example, bias first; only one at a time leaves its Arrow column."""
    at = table.column("at").combine_chunks()
    places, ends, labels = at.values.to_numpy(), at.offsets.to_numpy(), table.column("toxic").to_numpy()
    for k in order:
        yield int(labels[k]), np.append(0, places[ends[k] : ends[k + 1]])


def _train(examples: Iterable[tuple[int, np.ndarray]], z: np.ndarray, n: np.ndarray) -> None:
    """One pass of FTRL-proximal over the examples, updating its sums in place; coordinate 0 is the bias."""
    for label, at in examples:
        zs, ns = z[at], n[at]
        free = np.where(at == 0, 0.0, L1)
        w = -np.sign(zs) * np.maximum(np.abs(zs) - free, 0) / ((BETA + np.sqrt(ns)) / ALPHA + L2)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / ALPHA * w
        n[at] = ns + g * g


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Model:
    """Learn toxicity from at most `max_rows` labelled documents, chosen by a hash of their id.

    `labels` has `doc_id` and `toxic`; rows with a null in either are left out, and a document
    labelled more than once is toxic if any of its labels says so. Without labelled rows the
    model has no features and a score of one half.
    """
    spark = docs.sparkSession
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows, path = stage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                       .select("text", F.col("toxic").cast("int").alias("toxic"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int").alias("shard")), "toxicity")
    known = frequent_features(rows)
    lookup = spark.sparkContext.broadcast(known)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = HashSet(lookup.value)
        for batch in batches:
            for words in hash_words(batch.column("text"), PUNCTUATION):
                values, owners = features(words)
                at, place = members.find(values) if len(known) else (np.zeros(0, np.int64),) * 2
                size = len(words.starts) - 1
                pairs = np.unique(owners[at] * (len(lookup.value) + 1) + place + 1)
                ends = np.searchsorted(pairs, np.arange(size + 1) * (len(lookup.value) + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(pairs % (len(lookup.value) + 1), pa.int32()))
                part = batch.slice(words.first_row, size)
                yield pa.RecordBatch.from_arrays([part.column("shard"), part.column("toxic"), lists],
                                                 ["shard", "toxic", "at"])

    # Dealt out once and kept, so that the rounds don't shuffle the examples again.
    examples = rows.mapInArrow(encoded, "shard int, toxic int, at array<int>").repartition(SHARDS, "shard").persist()
    z, n = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    for _ in range(ROUNDS):
        state = spark.sparkContext.broadcast((z, n))

        def trained(table: pa.Table) -> pa.Table:
            zs, ns = (a.copy() for a in state.value)
            np.random.default_rng(0).shuffle(order := np.arange(len(table)))
            _train(_examples(table, order), zs, ns)
            at = np.flatnonzero((zs != state.value[0]) | (ns != state.value[1]))
            return pa.table({"at": at, "z": (zs - state.value[0])[at], "n": (ns - state.value[1])[at]})

        moved = (examples.groupBy("shard").applyInArrow(trained, "at long, z double, n double")
                 .groupBy("at").agg(F.sum("z").alias("z"), F.sum("n").alias("n")).toArrow())
        at, dz, dn = (moved.column(c).to_numpy() for c in ("at", "z", "n"))
        z[at] += dz / SHARDS
        n[at] += dn / SHARDS
    examples.unpersist()
    discard(spark, path)
    scale = (BETA + np.sqrt(n)) / ALPHA + L2
    w = -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / scale
    kept = np.flatnonzero(w[1:])
    return Model(known[kept], w[1:][kept], float(-z[0] / scale[0]))


def score(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add each whole text's probability of being toxic; a null or empty text gets the model's base rate.

    Rows and all other columns stay as they are; a column that has the name `out` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, weights, bias = shared.value
        members = HashSet(known)
        for batch in batches:
            total = np.full(len(batch), bias)
            for words in hash_words(batch, PUNCTUATION) if len(known) else ():
                values, rows = features(words)
                at, place = members.find(values)
                pairs = np.unique(rows[at] * len(known) + place)
                np.add.at(total, words.first_row + pairs // len(known), weights[pairs % len(known)])
            yield pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn(out, scored(F.col(text)))
