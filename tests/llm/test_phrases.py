"""Collocations on small rows made up for the tests, against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from dimforge.llm import phrases, ship


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship(spark)


def plain_collocations(rows, least, top):
    found: dict[str, Counter] = {}
    for lang, text in rows:
        counts = found.setdefault("und" if lang is None else lang, Counter())
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", folded):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[k : k + n]) for n in range(1, 6) for k in range(len(words) - n + 1))
    out = []
    for lang, counts in found.items():
        n = sum(v for p, v in counts.items() if len(p) == 1)
        often = {p: v for p, v in counts.items() if len(p) > 1 and v >= least}
        scored = []
        for phrase, a in often.items():
            inside = any(len(q) > len(phrase) and v >= a and any(q[k : k + len(phrase)] == phrase for k in range(len(q)))
                         for q, v in often.items())
            if not inside:
                score, k = min((1000 * a * n // (counts[phrase[:k]] * counts[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:k]], counts[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n, -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["the", "The", "of", "New", "york", "é", "ÉTÉ", "a\xa0b", "x-y", "times", "日本", "red", "tape"]
    fixed = ["in the long run", "New York times", "red tape", "of the, of the"]
    rows = [(None, None), ("en", ""), ("en", " \t"), ("de", "..!"), ("", "red tape red tape red tape red tape red tape")]
    for k in range(300):
        words = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "de", None]), rng.choice([" ", "\t", "  ", ". "]).join(words)))
    rows.append(("en", "of the " * 20_000))
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n long, words long")
    monkeypatch.setattr(phrases, "WORDS_PER_RANGE", 4000)
    for least, top in ((5, 2000), (12, 7)):
        got = phrases.collocations(docs, least=least, top=top).collect()
        assert sorted(tuple(r) for r in got) == plain_collocations(rows, least, top)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).collect() == []


@pytest.mark.parametrize("bits, length, range_bits", [(2, 2, 1), (17, 2, 9), (25, 5, 12), (13, 5, 0), (14, 3, 21)])
def test_filters_hold_exact_counts(bits, length, range_bits):
    rng = np.random.default_rng(bits)
    words = rng.integers(1, min(1 << bits, 40), (5000, length)).astype(np.uint64)
    words[::7, 0] = 0
    words[0] = (1 << bits) - 1
    packing = phrases.Packing(bits, length)
    keys = packing.pack(list(words.T))
    halves = [phrases.merged([phrases.Counts(*(k[part] for k in keys), np.ones(len(words[part]), np.int64))])
              for part in (slice(0, 2000), slice(2000, None))]
    parts = [list(phrases.filter_rows(h, packing.half, range_bits)) for h in halves]
    got = phrases.merged([phrases.filter_counts(row, packing.half, range_bits) for part in parts for row in part])
    plain = Counter(map(tuple, words.tolist()))
    assert dict(zip(map(tuple, packing.unpack(got.left, got.right).tolist()), got.n.tolist())) == plain
