"""SimHash groups on small rows made up for the tests, against all pairs of fingerprints."""

from __future__ import annotations

import random

import pytest
from xxhash import xxh64_intdigest

from dimforge.llm import fingerprints, ship


@pytest.fixture(scope="module", autouse=True)
def shipped(spark):
    ship(spark)


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints: list[int]) -> list[int]:
    component = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    return component


def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "Ru", "é") for b in ("n", "st", "r", "VE", "x")]
    out: list[str | None] = [None, "", " \t\n", "One", "one", "two Words", "a\x1cb c d", "a\xa0b"]
    for _ in range(6):
        words = [rng.choice(vocabulary) for _ in range(400)]
        out.append(" ".join(words))
        for _ in range(25):  # near copies with single words changed
            copy = list(words)
            copy[rng.randrange(400)] = "changed"
            out.append("\n".join(copy))
    return out + out[8:12]


@pytest.mark.parametrize("crowded", [1000, 3])
def test_groups_equal_all_pairs(spark, crowded):
    rows = [(k, t, "x") for k, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    got = {r.doc_id: r for r in fingerprints.close_fingerprints(docs, crowded=crowded).collect()}
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    assert [int(got[k].fingerprint, 16) for k in range(len(rows))] == prints
    assert [got[k].component_id for k in range(len(rows))] == smallest_reachable(prints)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_links_connect_clustered_fingerprints_like_all_pairs(spark, crowded):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(70)}
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    links = {(min(r), max(r)) for r in fingerprints.close_links(prints, crowded).collect()}
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in links)
    at = {v: k for k, v in enumerate(values)}
    component = list(range(len(values)))
    for a, b in links:
        low, high = sorted((component[at[a]], component[at[b]]))
        component = [low if c == high else c for c in component]
    assert component == smallest_reachable([v & (1 << 64) - 1 for v in values])


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert fingerprints.close_fingerprints(spark.createDataFrame([], schema)).collect() == []
    rows = [(5, "same text here"), (5, "same text here"), (None, "same text here"), (None, "on its own"), (3, "same text here")]
    got = fingerprints.close_fingerprints(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (0, 3), (3, 3), (5, 3), (5, 3)]
