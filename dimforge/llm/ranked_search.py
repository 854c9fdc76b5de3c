"""Ranked lexical search: the documents that best match each query text, term by term.

A term has an impact on every document that holds it: high for rare terms that make up much of a
short document. Every task keeps its documents' postings as one list per term, highest impact
first, and searches them by the Best Position Algorithm. It reads the lists from the top, and looks
up each document it meets in all the other lists at once. These look-ups also mark positions as
seen. The best position of a list is the end of its unbroken run of seen positions: a document not
met yet lies beyond it in every list, which bounds its score. The search stops once that bound is
strictly below the lowest score in the result, so ties are never lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.words import PUNCTUATION, HashSet, Words, hash_words

#: Queries searched in one pass over the documents; more take more passes.
QUERIES_AT_ONCE = 1000
#: Postings that a task searches at a time.
POSTINGS = 2_000_000


def term_hashes(text: str | None) -> np.ndarray:
    """Distinct terms of a text: runs of letters, digits and characters beyond ASCII."""
    return np.unique(np.concatenate([w.hashes for w in hash_words(pa.array([text], pa.string()), PUNCTUATION)]))


def _postings(words: Words, terms: HashSet) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the terms each text holds, and how often: row, term, occurrences."""
    at, member = terms.find(words.hashes)
    cell, n = np.unique(words.rows[at] * len(terms.members) + member, return_counts=True)
    return cell // len(terms.members), cell % len(terms.members), n


def corpus_figures(texts: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and documents per query term."""
    n_terms = len(terms)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, total = HashSet(terms), np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            for words in hash_words(batch.column(0), PUNCTUATION):
                total[:n_terms] += np.bincount(_postings(words, members)[1], minlength=n_terms)
                total[n_terms:] += [np.count_nonzero(np.diff(words.starts)), len(words.hashes)]
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["cell", "n"])

    total = np.zeros(n_terms + 2, np.int64)
    for cell, n in texts.mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] = n
    return int(total[-2]), int(total[-1]), total[:n_terms]


class ImpactLists:
    """Postings of some documents, read by impact (sorted access) or by document (direct access)."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((doc, term))
        self.n_docs, self.cell, self.impact = n_docs, (term * n_docs + doc)[order], impact[order]
        self.starts = np.searchsorted(self.cell, np.arange(n_terms + 1) * n_docs)
        self.best_first = np.lexsort((-self.impact, self.cell // n_docs))  # lists keep their places, in order of impact
        self.position = np.empty(len(order), np.int64)
        self.position[self.best_first] = np.arange(len(order))
        self.falling = -self.impact[self.best_first]
        self.seen = np.zeros(len(order) + 1, bool)

    def look_up(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Scores of documents over all terms; marks the positions that this reads."""
        cells = terms[:, None] * self.n_docs + docs
        at = np.minimum(np.searchsorted(self.cell, cells), len(self.cell) - 1)
        there = self.cell[at] == cells
        self.seen[self.position[at[there]]] = True
        return np.where(there, self.impact[at], 0).sum(0)

    def best(self, terms: np.ndarray, ids: np.ndarray, top: int, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The `top` highest scores and their ids, those in `known` from other documents included."""
        scores, found = known
        terms = terms[self.starts[terms] < self.starts[terms + 1]]
        starts, ends = self.starts[terms], self.starts[terms + 1]
        read, best = starts.copy(), starts.copy()
        met = np.zeros(self.n_docs, bool)
        level = int(-self.falling[starts].min()) if len(terms) else 0
        while (best < ends).any():
            # An unmet document's impacts are at most those at the first unseen positions.
            bound = -self.falling[best[best < ends]].sum()
            if len(scores) == top and bound < scores[-1] or bound == 0:
                break
            level //= 2
            fresh = []
            for k in range(len(terms)):  # read every list down to the same impact
                end = read[k] + int(np.searchsorted(self.falling[read[k] : ends[k]], -level, "left" if level else "right"))
                fresh.append(self.best_first[read[k] : end])
                read[k] = end
            docs = np.unique(self.cell[np.concatenate(fresh)] % self.n_docs)
            docs = docs[~met[docs]]
            if len(docs):
                met[docs] = True
                scores = np.concatenate([scores, self.look_up(terms, docs)])
                found = np.concatenate([found, ids[docs]])
                order = np.lexsort((found, -scores))[:top]
                order = order[scores[order] > 0]
                scores, found = scores[order], found[order]
            for k in range(len(terms)):
                run = self.seen[best[k] : ends[k]]
                best[k] += len(run) if run.all() else int(np.argmin(run))
        for start, end in zip(starts, ends):
            self.seen[start:end] = False
        return scores, found


def _search(docs: DataFrame, queries: list[np.ndarray], top: int) -> DataFrame:
    """Best documents of every query by its place in the list, per task: query, id, score."""
    terms = np.unique(np.concatenate(queries))
    n_docs, n_words, holding = corpus_figures(docs.select("text"), terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((terms, weights, [np.searchsorted(terms, q) for q in queries]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, queries = shared.value
        members = HashSet(terms)
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        ids: list[np.ndarray] = []
        postings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def search() -> None:
            doc, term, impact = (np.concatenate(column) for column in zip(*postings))
            every = np.concatenate(ids)
            if len(doc):
                lists = ImpactLists(doc, term, impact, len(every), len(terms))
                results[:] = [lists.best(query, every, top, known) for query, known in zip(queries, results)]
            ids.clear()
            postings.clear()

        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            for words in hash_words(batch.column(1), PUNCTUATION):
                row, term, tf = _postings(words, members)
                length = np.diff(words.starts)
                spread = 100 - 50 + (50 * length * n_docs) // max(1, n_words)
                impact = weights[term] * ((1_000_000_000 * tf) // (1000 * tf + 20 * spread[row]))
                postings.append((row + sum(map(len, ids)), term, impact))
                ids.append(own[words.first_row : words.first_row + len(length)])
                if sum(len(p[0]) for p in postings) > POSTINGS:
                    search()
        if ids:
            search()
        query = np.repeat(np.arange(len(queries)), [len(found) for _, found in results])
        scores, found = (np.concatenate(column) for column in zip(*results))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(scores)], ["query", "id", "score"])

    return docs.where("id is not null").mapInArrow(searched, "query long, id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                     query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The `top` documents with the highest score above 0 for every query text.

    Returns `query_key`, rank (from 1), `key` and score; equal scores are ranked by `key`. Terms
    are runs of letters, digits and characters beyond ASCII, with A-Z in lower case. Texts that
    share a query key make one query. Null texts have no terms. Rows with a null query key or a
    null `key` are not in the result, though the latter count in the corpus's figures; rows that
    repeat a `key` are ranked each. Terms are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    kind = queries.schema[query_key].dataType.simpleString()
    grouped = (queries.where(F.col(query_key).isNotNull()).groupBy(F.col(query_key).alias("name"))
               .agg(F.array_join(F.collect_list(query_text), " ").alias("text")))
    spark, found, waiting = docs.sparkSession, [], []

    def search() -> None:
        names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(waiting)], f"query long, name {kind}")
        found.append(_search(docs, [terms for _, terms in waiting], top).join(F.broadcast(names), "query").drop("query"))
        waiting.clear()

    for row in grouped.toLocalIterator():
        waiting.append((row["name"], term_hashes(row["text"])))
        if len(waiting) == QUERIES_AT_ONCE:
            search()
    if waiting or not found:
        search() if waiting else found.append(spark.createDataFrame([], f"id long, score long, name {kind}"))
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    order = Window.partitionBy("name").orderBy(F.desc("score"), F.asc("id"))
    return (every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("name").alias(query_key), "rank", F.col("id").alias(key), "score"))
