"""Ranked search on small rows made up for the tests, against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import ranked_search, ship


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship(spark)


def plain_terms(text: str | None) -> list[str]:
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", folded)


def plain_search(docs, queries, top):
    counts = [(k, Counter(plain_terms(t))) for k, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    out = []
    for name in sorted({q for q, _ in queries if q is not None}):
        scores = []
        terms = {t for q, text in queries if q == name for t in plain_terms(text)}
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for _, c in counts) + 1))) for t in terms}
        for k, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // max(1, n_words)
            score = sum(w * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0 and k is not None:
                scores.append((-score, k))
        out += [(name, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:top], 1)]
    return out


def documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(2)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mi", "é", "日") for b in range(30)]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [None, "", "...", "ka0", "ka0"]
    texts += [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 300]))) for _ in range(400)]
    return [(None, "ka0 ka1 Lo3"), (7, "ka0 repeated id"), *enumerate(texts + texts[5:60])]


@pytest.mark.parametrize("postings", [300, 2_000_000])
def test_search_equals_scoring_everything(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "POSTINGS", postings)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 4)
    docs = documents()
    queries = [(1, "ka0 ka1 KA2 lo3"), (2, None), (3, "unknown"), (4, docs[30][1]), (5, docs[50][1]), (6, "é4, 日5; mi9"), (6, "lo0"), (None, "ka0")]
    found = ranked_search.search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, query int"),
                                           spark.createDataFrame(queries, "item_id long, text string"), top=10)
    assert sorted(tuple(r) for r in found.collect()) == plain_search(docs, queries, 10)


def test_search_stops_before_the_end_of_the_lists():
    rng = np.random.default_rng(1)
    n = 5000
    impact = np.concatenate([rng.integers(1, 1000, n) ** 3, rng.integers(1, 1000, n) ** 3])
    lists = ranked_search.ImpactLists(np.tile(np.arange(n), 2), np.repeat([0, 1], n), impact, n, 2)
    looked_up = []
    look_up = lists.look_up
    lists.look_up = lambda terms, docs: looked_up.append(len(docs)) or look_up(terms, docs)
    none = np.zeros(0, np.int64)
    scores, _ = lists.best(np.array([0, 1]), np.arange(n), 10, (none, none))
    assert scores.tolist() == sorted((impact[:n] + impact[n:]).tolist(), reverse=True)[:10]
    assert sum(looked_up) < n / 2


def test_empty_tables(spark):
    docs, queries = (spark.createDataFrame([], f"{key} long, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search_documents(docs, queries).collect() == []
    assert ranked_search.search_documents(docs, one).collect() == []
