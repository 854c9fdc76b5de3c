"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are compared by the generalised pigeonhole principle. Their bits are dealt into
groups, and each group gets a threshold; if the thresholds add up to BITS_APART - groups + 1,
two fingerprints within BITS_APART bits of each other must lie within the threshold of at least
one group. Correlated bits share a group, so common and rare patterns separate, and every
fingerprint chooses its own thresholds: those with the fewest candidates, by estimate.

Copies have one fingerprint and count once. A pattern that very many fingerprints share is not
compared pair by pair: its members meet at the points between them instead, which takes a fixed
number of rows for each, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimforge.operators.graph import connected_components
from dimforge.plans.storage import discard, stage

BITS = 64
BITS_APART = 3
#: Groups of bits. Fewer groups make longer patterns, for more fingerprints than a few billion.
GROUPS = 3
#: Bits of a group's pattern whose frequencies are known.
COUNTED_BITS = 16
#: Members from which on a pattern's members meet at points between them.
CROWDED = 1000
#: Shingles hashed at a time, so that a long text needs little memory.
SHINGLES_AT_ONCE = 200_000
#: Parts into which the rows of one fingerprint are dealt to look up its component.
SALTS = 32


def fingerprint(text: str | None, size: int = 3, seed: int = 42) -> int:
    """SimHash of a text's `size`-word shingles: bits set in more than half of their hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - size + 1)
    ends = ends[-n:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        spans = map(slice, starts[at : min(n, at + SHINGLES_AT_ONCE)].tolist(), ends[at : at + SHINGLES_AT_ONCE].tolist())
        hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(seed)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """One row per document: id and fingerprint (its 64 bits as a signed number)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(hashed, "id long, print long")


def _bits(prints: np.ndarray) -> np.ndarray:
    return np.unpackbits(prints.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_groups(prints: DataFrame, groups: int = GROUPS) -> list[list[int]]:
    """Deal the bits into groups of nearly equal size, each bit to those it correlates with most."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1), np.float32)
            bits[:, :BITS] = _bits(batch.column(0).to_numpy(zero_copy_only=False))
            total += bits.T @ bits
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel().astype(np.int64))],
                                             ["cell", "n"])

    sums = prints.select("print").mapInArrow(together, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    counts = np.zeros((BITS + 1) ** 2)
    for cell, n in sums:
        counts[cell] = n
    counts = counts.reshape(BITS + 1, BITS + 1)
    share = counts[:BITS, :BITS] / max(1.0, counts[BITS, BITS])
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    strength = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    left, dealt = list(range(BITS)), []
    for k in range(groups):
        group = [max(left, key=lambda b: strength[b, left].sum())]
        left.remove(group[0])
        while len(group) < (BITS + groups - 1 - k) // groups:
            group.append(max(left, key=lambda b: strength[b, group].sum()))
            left.remove(group[-1])
        dealt.append(group)
    return dealt


def patterns(prints: np.ndarray, groups: list[list[int]]) -> list[np.ndarray]:
    """Each group's bits of every fingerprint, packed into a number."""
    bits = _bits(prints).astype(np.int64)
    return [bits[:, group] @ (1 << np.arange(len(group), dtype=np.int64)) for group in groups]


class Thresholds:
    """Chooses each fingerprint's thresholds: -1 (group not looked at), 0 (equal) or 1 (one bit off)."""

    def __init__(self, groups: list[list[int]], counts: np.ndarray):
        """`counts[i]`: how many fingerprints have each value of the first COUNTED_BITS bits of group i."""
        self.costs = []
        cells = np.arange(1 << COUNTED_BITS)
        for group, near in zip(groups, counts.astype(float)):
            beside = sum(near[cells ^ (1 << b)] for b in range(min(COUNTED_BITS, len(group))))
            rest = max(0, len(group) - COUNTED_BITS)  # taken to be evenly spread
            equal = near / 2**rest
            self.costs.append(np.stack([np.zeros_like(near), 1 + equal, 1 + len(group) + equal * (1 + rest) + beside / 2**rest]))

    def choose(self, values: list[np.ndarray]) -> np.ndarray:
        """The cheapest thresholds that add up to BITS_APART - groups + 1, group by group."""
        m, n = len(values), len(values[0])
        total = BITS_APART - m + 1
        best = {0: np.zeros(n)}  # least cost of the groups so far, by the sum of their thresholds
        steps = []
        for value, costs in zip(values, self.costs):
            cost = costs[:, value & ((1 << COUNTED_BITS) - 1)]
            reached: dict[int, np.ndarray] = {}
            taken: dict[int, np.ndarray] = {}
            for (s, before), t in product(best.items(), (-1, 0, 1)):
                new = before + cost[t + 1]
                if s + t not in reached:
                    reached[s + t], taken[s + t] = new, np.full(n, t)
                else:
                    taken[s + t] = np.where(new < reached[s + t], t, taken[s + t])
                    reached[s + t] = np.minimum(new, reached[s + t])
            best = reached
            steps.append(taken)
        chosen, at = np.zeros((m, n), np.int64), np.full(n, total)
        for k in range(m - 1, -1, -1):
            for s, t in steps[k].items():
                chosen[k] = np.where(at == s, t, chosen[k])
            at = at - chosen[k]
        return chosen


def _keys(group: int, values: np.ndarray) -> np.ndarray:
    return values * GROUPS + group


def pattern_counts(prints: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """Frequencies of the groups' first bits over all fingerprints: a table of fixed size."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = patterns(batch.column(0).to_numpy(zero_copy_only=False), groups)
            at = [(v & ((1 << COUNTED_BITS) - 1)) + (i << COUNTED_BITS) for i, v in enumerate(values)]
            cell, n = np.unique(np.concatenate(at), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(n)], ["cell", "n"])

    sums = prints.select("print").mapInArrow(cells, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(groups) << COUNTED_BITS, np.int64)
    counts[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(len(groups), -1)


def pattern_rows(prints: DataFrame, groups: list[list[int]], thresholds: Thresholds | None = None) -> DataFrame:
    """Each fingerprint's patterns, or with thresholds those it must look up: key, print, bits off."""
    shared = None if thresholds is None else prints.sparkSession.sparkContext.broadcast(thresholds)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            values = patterns(own, groups)
            chosen = np.zeros((len(groups), len(own))) if shared is None else shared.value.choose(values)
            for i, (value, limit) in enumerate(zip(values, chosen)):
                for off in (0, 1):
                    asks = np.flatnonzero(limit >= off)
                    for mask in ([0] if off == 0 else [1 << b for b in range(len(groups[i]))]) if len(asks) else []:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(_keys(i, value[asks] ^ mask)), pa.array(own[asks]),
                             pa.array(np.full(len(asks), off, np.int32))], ["key", "print", "off"])

    return prints.select("print").mapInArrow(rows, "key long, print long, off int")


def _meeting_points(members: DataFrame, groups: list[list[int]], flips: int) -> DataFrame:
    """Everything within `flips` bits of a member outside its pattern's group; key, point, print."""

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, own, off = (batch.column(k).to_numpy(zero_copy_only=False) for k in range(3))
            for (i, group), some in product(enumerate(groups), (0, 1)):
                asks = np.flatnonzero((key % GROUPS == i) & (off == some))
                others = [np.uint64(1 << b) for b in range(BITS) if b not in group]
                masks = np.array([sum(m, np.uint64(0)) for n in range(flips - some + 1) for m in combinations(others, n)])
                outside = own & sum(others, np.uint64(0)).view(np.int64)
                for part in np.array_split(asks, len(asks) // 1000 + 1) if len(asks) else []:
                    at = np.repeat(part, len(masks))
                    point = outside[at] ^ np.tile(masks.view(np.int64), len(part))
                    yield pa.RecordBatch.from_arrays([pa.array(key[at]), pa.array(point), pa.array(own[at])],
                                                     ["key", "point", "print"])

    return members.select("key", "print", "off").mapInArrow(points, "key long, point long, print long")


def crowded_links(asking: DataFrame, members: DataFrame, groups: list[list[int]]) -> DataFrame:
    """Links that connect the fingerprints of crowded patterns just as all their close pairs would.

    Two fingerprints are at most 3 bits apart if and only if some point lies within 1 bit of
    the one and 2 bits of the other. All within 1 bit of a point are close to each other and to
    all within 2 bits of it, so one star per point connects them.
    """
    close = _meeting_points(asking, groups, 1)
    hubs = close.groupBy("key", "point").agg(F.min("print").alias("hub"))
    around = close.unionByName(_meeting_points(members, groups, BITS_APART - 1)).join(hubs, ["key", "point"])
    return around.where(F.col("print") != F.col("hub")).select(F.col("hub").alias("a"), F.col("print").alias("b"))


def close_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most BITS_APART bits apart, enough to connect all such pairs."""
    groups = correlated_groups(prints)
    thresholds = Thresholds(groups, pattern_counts(prints, groups))
    members, members_path = stage(pattern_rows(prints, groups), "prints")
    asking, asking_path = stage(pattern_rows(prints, groups, thresholds), "prints")
    busy, busy_path = stage(members.groupBy("key").count().where(F.col("count") > crowded).select("key"), "prints")
    # Of each close pair both ask for the other, so it is enough that the smaller one finds it.
    pairs = asking.join(busy, "key", "left_anti").alias("x").join(
        members.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.print") < F.col("y.print"))
        & (F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= BITS_APART))
    heavy = crowded_links(asking.join(busy, "key", "left_semi"), members.join(busy, "key", "left_semi"), groups)
    links = pairs.select(F.col("x.print").alias("a"), F.col("y.print").alias("b")).unionByName(heavy)
    links, _ = stage(links.distinct(), "prints")
    for path in (members_path, asking_path, busy_path):
        discard(prints.sparkSession, path)
    return links


def close_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3,
                       crowded: int = CROWDED) -> DataFrame:
    """Group documents by SimHash: links join fingerprints that differ in at most BITS_APART bits.

    Returns `key`, `fingerprint` (16 hexadecimal digits) and `component_id`, the smallest key
    that links reach from the document, itself included. Words are what white space separates,
    the letters A-Z count as lower case. A text with fewer than `size` words is one shingle; one
    without words, or a null text, has fingerprint zero and links like any other. Every row gives
    a row. A row with a null key joins the component of an equal fingerprint, if there is one,
    but connects no others.
    """
    rows, _ = stage(add_fingerprints(docs, key, text, size), "prints")
    first, _ = stage(rows.where("id is not null").groupBy("print").agg(F.min("id").alias("rep"), F.max("id").alias("last")), "prints")
    links = close_links(first.select("print"), crowded)
    ends = lambda end: first.select(F.col("print").alias(end), F.col("rep").alias(f"rep_{end}"))
    linked, _ = stage(links.join(ends("a"), "a").join(ends("b"), "b").select("rep_a", "rep_b"), "prints")
    vertices = linked.select(F.explode(F.array("rep_a", "rep_b")).alias("rep"))
    groups = connected_components(vertices, linked, "rep", "rep_a", "rep_b")
    # Only fingerprints of several documents, or with links, can have another component than the document itself.
    found = (first.join(groups, "rep", "left").where("component is not null or rep <> last")
             .select("print", F.coalesce("component", "rep").alias("component")))
    salt = lambda column: F.pmod(F.xxhash64(column), F.lit(SALTS))
    spread = found.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = rows.withColumn("salt", salt("id").cast("int")).join(spread, ["print", "salt"], "left")
    return placed.select(F.col("id").alias(key), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                         F.coalesce("component", "id").alias("component_id"))
