"""Collocations: phrases whose words occur together more often than their parts suggest.

Phrases are counted in counting quotient filters. A phrase's word ids are packed into one number,
which an invertible permutation scatters evenly. Its leading bits, the quotient, name a slot; the
rest, the remainder, is stored in that slot with a count. As the permutation can be undone and the
remainder is kept in full, a filter is an exact table of counts in a few bytes each, not a sketch.
Every task builds filters of its texts, sorted by slot; their ranges are sent to one place each and
merged there.

A phrase can only be frequent if its words are, and then its pairs of words. So words are counted
first, then pairs, and longer phrases only where all their pairs may be frequent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimforge.llm.words import HashSet, mix
from dimforge.plans.storage import discard, stage

LONGEST = 5
#: Widest word id that LONGEST ids of fit a packed phrase; the dictionary then takes at most 268 MB.
MOST_WORD_BITS = 25
#: Phrases collected before a task sorts and counts them, and distinct ones before it sends its filter on.
COLLECTED = 2_000_000
KEPT = 3_000_000
#: Words of all texts per range of a filter; a range is merged in one place.
WORDS_PER_RANGE = 1 << 18
#: Bits of the table that tells which pairs may be frequent; its size is fixed.
PAIR_TABLE_BITS = 26

_PIECE_ENDS = b".,;:!?\n\v\f\r"
_FOLDED = bytes.maketrans(bytes(range(65, 91)) + _PIECE_ENDS, bytes(range(97, 123)) + b"." * len(_PIECE_ENDS))


def tokens(text: bytes | None) -> list[bytes]:
    """A text's words in lower case, with a full stop between pieces and at the end."""
    return [*(text or b"").translate(_FOLDED).replace(b".", b" . ").split(), b"."]


class Packing(NamedTuple):
    """How word ids make up a scattered key of two halves, and back."""

    word_bits: int
    length: int

    @property
    def half(self) -> int:
        return (self.word_bits * self.length + 1) // 2

    def _rounds(self) -> list[np.uint64]:
        return [np.uint64(0x9E3779B97F4A7C15 * (r + 1) & (1 << 64) - 1) for r in range(4)]

    def pack(self, words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        half, bits = self.half, self.word_bits
        mask = np.uint64((1 << half) - 1)
        left = right = np.zeros(len(words[0]), np.uint64)
        for word in words:
            left = left << np.uint64(bits) | right >> np.uint64(half - bits)
            right = right << np.uint64(bits) & mask | word
        for step in self._rounds():
            left, right = right, left ^ mix(right + step) & mask
        return left, right

    def unpack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Word ids, one row per key; phrases with fewer words than `length` begin with zeros."""
        half, bits = self.half, self.word_bits
        mask, low = np.uint64((1 << half) - 1), np.uint64((1 << bits) - 1)
        for step in reversed(self._rounds()):
            left, right = right ^ mix(left + step) & mask, left
        words = np.zeros((len(left), self.length), np.int64)
        for k in range(self.length - 1, -1, -1):
            words[:, k] = right & low
            right = right >> np.uint64(bits) | (left & low) << np.uint64(half - bits)
            left = left >> np.uint64(bits)
        return words


class Counts(NamedTuple):
    """Distinct scattered keys in order, and how often each was seen."""

    left: np.ndarray
    right: np.ndarray
    n: np.ndarray


def merged(parts: list[Counts]) -> Counts:
    """Add up the counts of equal keys; sorted parts are merged, not sorted anew."""
    left, right, n = (np.concatenate(columns) for columns in zip(*parts))
    order = np.argsort(left, kind="stable")
    for _ in range(2):
        x, y = left[order], right[order]
        same = x[1:] == x[:-1]
        if not (same & (y[1:] < y[:-1])).any():
            break
        order = np.lexsort((right, left))
    new = np.flatnonzero(np.concatenate([[True], ~same | (y[1:] != y[:-1])])) if len(x) else np.zeros(0, np.int64)
    return Counts(x[new], y[new], np.add.reduceat(n[order], new) if len(new) else n)


FILTER = "part long, slots binary, remainders binary, counts binary, large binary"


def filter_rows(counts: Counts, half: int, range_bits: int) -> Iterator[dict]:
    """Counting quotient filters of sorted counts, one per range of quotients.

    `slots` holds how many keys each slot has, `remainders` the keys without their quotient and
    `counts` a byte per key; counts that don't fit are listed in `large` in the same order.
    """
    parts = (counts.left >> np.uint64(half - range_bits)).astype(np.int64)
    at = np.flatnonzero(np.diff(parts, prepend=-1))
    for first, end in zip(at.tolist(), [*at[1:].tolist(), len(parts)]):
        slot_bits = min(half - range_bits, (end - first).bit_length() - 1)
        rest_bits = half - range_bits - slot_bits
        left, right, n = (column[first:end] for column in counts)
        slot = (left >> np.uint64(rest_bits)).astype(np.int64) & ((1 << slot_bits) - 1)
        rest = left & np.uint64((1 << rest_bits) - 1)
        both = np.stack([rest >> np.uint64(64 - half), rest << np.uint64(half) | right], axis=1)
        n_bytes = (rest_bits + half + 7) // 8
        yield {"part": int(parts[first]), "slots": np.bincount(slot, minlength=1 << slot_bits).astype("<u4").tobytes(),
               "remainders": both.astype(">u8").view(np.uint8).reshape(-1, 16)[:, 16 - n_bytes :].tobytes(),
               "counts": np.minimum(n, 255).astype(np.uint8).tobytes(), "large": n[n >= 255].astype("<i8").tobytes()}


def filter_counts(row: dict, half: int, range_bits: int) -> Counts:
    """The sorted counts that a filter holds."""
    slots = np.frombuffer(row["slots"], "<u4")
    n = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(row["large"], "<i8")
    rest_bits = half - range_bits - (len(slots).bit_length() - 1)
    both = np.zeros((len(n), 16), np.uint8)
    n_bytes = (rest_bits + half + 7) // 8
    both[:, 16 - n_bytes :] = np.frombuffer(row["remainders"], np.uint8).reshape(len(n), n_bytes)
    high, low = both.view(">u8").astype(np.uint64).T
    quotient = np.repeat(np.arange(len(slots)), slots) + row["part"] * len(slots)
    left = quotient.astype(np.uint64) << np.uint64(rest_bits) | high << np.uint64(64 - half) | low >> np.uint64(half)
    return Counts(left, low & np.uint64((1 << half) - 1), n)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of every word per language: lang, word, hash, n. The hash depends on the language, too."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, words in found.items():
                del words[b"."]
                hashes = np.fromiter(map(xxh64_intdigest, words, repeat(language_seed(lang))), np.uint64, len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()),
                     pa.array(hashes.view(np.int64)), pa.array(list(words.values()), pa.int64())], ["lang", "word", "hash", "n"])
            found.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found.setdefault(lang, Counter()).update(tokens(text.as_py()))
            if sum(map(len, found.values())) > KEPT // 4:
                yield from rows()
        yield from rows()

    counts = docs.mapInArrow(counted, "lang string, word string, hash long, n long")
    return counts.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n"))


def language_seed(lang: str) -> int:
    return xxh64_intdigest(lang.encode())


def word_ids(lang: list[str], texts: pa.Array, dictionary: HashSet) -> np.ndarray:
    """Ids of all words of all texts; 0 between pieces and for words that aren't in the dictionary."""
    hashes = [np.zeros(1, np.uint64)]
    for name, text in zip(lang, texts.cast(pa.binary())):
        words = tokens(text.as_py())
        hashes.append(np.fromiter(map(xxh64_intdigest, words, repeat(language_seed(name))), np.uint64, len(words)))
    every = np.concatenate(hashes)
    at, member = dictionary.find(every)
    ids = np.zeros(len(every), np.uint64)
    ids[at] = member + 1
    return ids


def _pair_cell(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (mix(left * np.uint64(0xD6E8FEB86659FD93) + right) >> np.uint64(64 - PAIR_TABLE_BITS)).astype(np.int64)


def frequent_phrases(docs: DataFrame, hashes: np.ndarray, lengths: range, least: int, total: int,
                     pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of these lengths seen at least `least` times: their words' hashes, and n.

    `hashes` are the frequent words' in order. With `pairs`, a table of bits, phrases are left
    out if a pair of their neighbouring words isn't in it.
    """
    packing = Packing(max(2, len(hashes).bit_length()), lengths[-1])
    half = packing.half
    range_bits = min(half, max(3, (total // WORDS_PER_RANGE).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast((hashes, pairs))

    def phrases(ids: np.ndarray) -> Iterator[Counts]:
        table = shared.value[1]
        together = (ids[:-1] > 0) & (ids[1:] > 0)
        if table is not None:
            at = np.flatnonzero(together)
            cell = _pair_cell(ids[at], ids[at + 1])
            together[at] = table[cell >> 3] >> (cell & 7).astype(np.uint8) & 1
        start = np.flatnonzero(together)
        for length in range(2, lengths[-1] + 1):
            if length > 2:
                start = start[start + length - 2 < len(together)]
                start = start[together[start + length - 2]]
            if length in lengths:
                yield Counts(*packing.pack([ids[start + k] for k in range(length)]), np.ones(len(start), np.int64))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = HashSet(shared.value[0])
        fresh: list[Counts] = []
        kept: list[Counts] = []

        def rows() -> Iterator[pa.RecordBatch]:
            found = list(filter_rows(merged(kept), half, range_bits)) if kept else []
            for at in range(0, len(found), 500):
                yield pa.RecordBatch.from_pylist(found[at : at + 500], schema=FILTER_ARROW)
            kept.clear()

        for batch in batches:
            for part in range(0, len(batch), 500):
                some = batch.slice(part, 500)
                fresh.extend(phrases(word_ids(some.column(0).to_pylist(), some.column(1), dictionary)))
                if sum(len(c.n) for c in fresh) > COLLECTED:
                    kept[:] = [merged(kept + fresh)]
                    fresh.clear()
                    if len(kept[0].n) > KEPT:
                        yield from rows()
        kept.extend(fresh)
        yield from rows()

    def joined(filters: pa.Table) -> pa.Table:
        counts = merged([filter_counts(row, half, range_bits) for row in filters.to_pylist()])
        often = counts.n >= least
        words = packing.unpack(counts.left[often], counts.right[often])
        there = words > 0
        offsets = np.concatenate([[0], np.cumsum(there.sum(1))])
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(shared.value[0][words[there] - 1].view(np.int64)))
        return pa.table({"words": lists, "n": counts.n[often]})

    return docs.mapInArrow(counted, FILTER).groupBy("part").applyInArrow(joined, "words array<long>, n long")


FILTER_ARROW = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in ("slots", "remainders", "counts", "large"))])


def pair_table(pairs: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """A table of fixed size with a bit for every frequent pair of words."""
    shared = pairs.sparkSession.sparkContext.broadcast(hashes)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0).flatten().to_numpy().view(np.uint64)
            ids = np.searchsorted(shared.value, members).astype(np.uint64) + np.uint64(1)
            cell = _pair_cell(ids[::2], ids[1::2])
            yield pa.RecordBatch.from_arrays([pa.array(cell >> 3), pa.array((1 << (cell & 7)).astype(np.int32))], ["byte", "bits"])

    found = (pairs.select("words").mapInArrow(cells, "byte long, bits int")
             .groupBy("byte").agg(F.bit_or("bits").alias("bits")).toArrow())
    table = np.zeros(1 << PAIR_TABLE_BITS - 3, np.uint8)
    table[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return table


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, top: int = 2000) -> DataFrame:
    """The `top` phrases of 2 to LONGEST words per language that hold together best.

    Returns lang, rank (from 1), phrase, a (its occurrences), l and r (those of the two parts it
    falls into most easily), n (all words of the language) and score = floor(1000 * a * n / (l * r)),
    taken at the cut where it is lowest, the first of equal ones. Phrases seen fewer than `least`
    times are left out, and so are those that only occur inside one longer phrase. Higher scores
    come first, then more occurrences, then the phrase in byte order.

    The letters A-Z count as lower case; words are separated by spaces and tabs, and no phrase
    runs across punctuation marks or line breaks. A null language is `und`; null and empty texts
    have no words. Repeated rows count each time. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts, counts_path = stage(count_words(docs), "phrases")
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).toLocalIterator()}
    words, _ = stage(counts.where(F.col("n") >= least), "phrases")
    discard(spark, counts_path)
    if words.count() >= 1 << MOST_WORD_BITS:
        raise ValueError(f"more than 2^{MOST_WORD_BITS} words occur {least} times; ask for more occurrences")
    hashes = np.unique(words.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    total = sum(totals.values())
    pairs, _ = stage(frequent_phrases(docs, hashes, range(2, 3), least, total), "phrases")
    longer, _ = stage(frequent_phrases(docs, hashes, range(3, LONGEST + 1), least, total, pair_table(pairs, hashes)), "phrases")
    candidates = pairs.unionByName(longer)
    return ranked_phrases(candidates, words, spark.createDataFrame(list(totals.items()), "lang string, total long"), top)


def ranked_phrases(candidates: DataFrame, words: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score, thin out and rank counted phrases (words, n), given frequent words and each language's size."""
    inner = [F.slice("words", k, F.size("words") - 1) for k in (1, 2)]
    longer = (candidates.where(F.size("words") > 2).select(F.explode(F.array(*inner)).alias("words"), F.col("n").alias("inside"))
              .groupBy("words").agg(F.max("inside").alias("inside")))
    parts = candidates.unionByName(words.select(F.array("hash").alias("words"), "n"))
    part = lambda side: parts.select(F.col("words").alias(f"{side}_words"), F.col("n").alias(side))
    # A phrase that always lies in a phrase of more words also always lies in one of one word more.
    own = candidates.join(longer, "words", "left").where("inside is null or inside < n").select("words", F.col("n").alias("a"))
    spelled = (own.select("words", F.posexplode("words").alias("at", "hash")).join(words.select("hash", "lang", "word"), "hash")
               .groupBy("words").agg(F.max("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("words", "lang", F.array_join("spelled.word", " ").alias("phrase")).join(totals, "lang"))
    cuts = (own.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .withColumn("l_words", F.slice("words", F.lit(1), F.col("k")))
            .withColumn("r_words", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))))
    exact = lambda column: F.col(column).cast("decimal(18,0)")
    scored = (cuts.join(part("l"), "l_words").join(part("r"), "r_words").join(spelled, "words")
              .withColumn("over", F.lit(1000).cast("decimal(4,0)") * exact("a") * exact("total")).withColumn("under", exact("l") * exact("r"))
              .withColumn("score", F.expr("over div under"))
              .groupBy("words", "lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    return (scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
