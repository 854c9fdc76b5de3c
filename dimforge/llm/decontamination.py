"""Benchmark passages in documents, found by latent semantic retrieval.

The benchmark's texts are cut into short passages, weighted by TF-IDF with document counts
from the whole corpus, and a randomised singular value decomposition gives them a latent
space of fewer dimensions. A large benchmark is split into blocks with a space each, as a
space of fixed rank holds only so many passages well enough to find their copies. Every passage of every document is folded into every space; those
near a benchmark passage by cosine are candidates. A candidate counts if enough of the
benchmark text appears there in order (longest common subsequence). A weaker match, as a
paraphrase gives, also needs the text's answer, its closing words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.words import PUNCTUATION, HashSet, Words, hash_words

#: Words of a passage, and words between the beginnings of benchmark passages.
PASSAGE, STRIDE = 12, 3
#: Dimensions of the latent space, extra ones while it is computed, and passes over the passages.
RANK, OVERSAMPLE, PASSES = 512, 16, 2
#: Benchmark passages that share a latent space, at most; about 200 texts of 40 words.
BLOCK_PASSAGES = 2_000
#: Least cosine of a candidate.
LEAST_COSINE = 0.45
#: Share of a benchmark text found in order: enough alone, and enough with the answer.
VERBATIM, PARAPHRASE, ANSWER = 0.8, 0.5, 0.75
ANSWER_WORDS = 6

LEAKS = "array<struct<item_id: bigint, share: double, word: int>>"


class Index(NamedTuple):
    """A block of the benchmark as every task needs it; together they follow the benchmark's size, not the corpus."""

    vocabulary: np.ndarray  # sorted word hashes
    idf: np.ndarray  # weight of each word of the vocabulary
    rare: float  # weight of any other word
    axes: np.ndarray  # vocabulary x dimensions
    passages: np.ndarray  # passages x dimensions, of length 1
    owners: np.ndarray  # the text of each passage
    items: list[int]
    texts: list[np.ndarray]  # word hashes


def _words_of(column: pa.Array) -> list[np.ndarray]:
    return [h for w in hash_words(column, PUNCTUATION) for h in np.split(w.hashes, w.starts[1:-1])]


def document_frequencies(docs: DataFrame, text: str, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each word of the vocabulary occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, n = HashSet(shared.value), len(shared.value)
        total = np.zeros(n + 1, np.int64)
        for batch in batches:
            total[n] += len(batch)
            for words in hash_words(batch.column(0), PUNCTUATION):
                at, place = members.find(words.hashes)
                seen = np.unique(words.rows[at] * n + place)
                total[:n] += np.bincount(seen % n, minlength=n)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    for row in docs.select(text).mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row["word"]] = row["n"]
    return counts[:-1], int(counts[-1])


def _times_own_transpose(passages: DataFrame, right: np.ndarray) -> np.ndarray:
    """A' A X for the passages' matrix A, added up over the cluster; a row per word of the vocabulary."""
    shared = passages.sparkSession.sparkContext.broadcast(right)

    def multiplied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x = shared.value
        total = np.zeros_like(x)
        for batch in batches:
            for at, weights in zip(batch.column("words").to_pylist(), batch.column("weights").to_pylist()):
                w = np.array(weights)
                total[at] += np.outer(w, w @ x[at])
        at = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(list(total[at]), pa.list_(pa.float64()))], ["word", "sums"])

    result = np.zeros_like(right)
    parts = passages.mapInArrow(multiplied, "word long, sums array<double>").toArrow()
    sums = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, right.shape[1])
    np.add.at(result, parts.column("word").to_numpy(), sums)
    return result


def build_indexes(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> list[Index]:
    """Weight the benchmark's passages by the corpus and decompose them, a block at a time; none for an empty benchmark."""
    rows = (benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
            .orderBy("item_id", "text").toPandas())
    texts = _words_of(pa.array(rows["text"], pa.string()))
    kept = [k for k, words in enumerate(texts) if len(words)]
    if not kept:
        return []
    texts, items = [texts[k] for k in kept], [int(rows["item_id"][k]) for k in kept]
    vocabulary = np.unique(np.concatenate(texts))
    counts, n = document_frequencies(docs, text, vocabulary)
    idf = np.log((n + 1) / (counts + 1)) + 0.05
    passages = [(owner, words[begin : begin + PASSAGE]) for owner, words in enumerate(texts)
                for begin in range(0, max(1, len(words) - PASSAGE + STRIDE), STRIDE)]
    cuts = np.linspace(0, len(passages), -(-len(passages) // BLOCK_PASSAGES) + 1).astype(int)
    indexes = []
    for begin, end in zip(cuts[:-1], cuts[1:]):
        # A text that lies across a cut belongs to both blocks, each with some of its passages.
        first, last = passages[begin][0], passages[end - 1][0]
        own = np.unique(np.concatenate(texts[first : last + 1]))
        indexes.append(_decomposed(
            docs.sparkSession, [words for _, words in passages[begin:end]], own, idf[np.searchsorted(vocabulary, own)],
            float(np.log(n + 1)), np.array([owner - first for owner, _ in passages[begin:end]]),
            items[first : last + 1], texts[first : last + 1]))
    return indexes


def _decomposed(spark: SparkSession, block: list[np.ndarray], vocabulary: np.ndarray, idf: np.ndarray, rare: float,
                owners: np.ndarray, items: list[int], texts: list[np.ndarray]) -> Index:
    """The latent space of a block of passages."""
    lists = []
    for words in block:
        at, times = np.unique(np.searchsorted(vocabulary, words), return_counts=True)
        weights = idf[at] * times
        lists.append((at.tolist(), (weights / np.linalg.norm(weights)).tolist()))
    passages = spark.createDataFrame(lists, "words array<long>, weights array<double>").repartition(4).cache()
    width = min(RANK + OVERSAMPLE, len(vocabulary))
    basis = np.random.default_rng(7).standard_normal((len(vocabulary), width))
    for _ in range(PASSES):
        basis, _ = np.linalg.qr(_times_own_transpose(passages, basis))
    values, turn = np.linalg.eigh(basis.T @ _times_own_transpose(passages, basis))
    passages.unpersist()
    axes = (basis @ turn[:, np.argsort(-values)[:RANK]]).astype(np.float32)
    latent = np.stack([np.array(w, np.float32) @ axes[at] for at, w in lists])
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    return Index(vocabulary, idf, rare, axes, latent, owners, items, texts)


def common_subsequence(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with one machine word operation per word of `b`."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        match = row & places.get(word, 0)
        row = (row + match | row - match) & full
    return len(a) - row.bit_count()


def _cell_width(text: np.ndarray) -> int:
    """Candidates so close together are checked at once."""
    return len(text) // 2 + 1


def _matches(index: Index, words: np.ndarray, cell: int, owner: int) -> tuple[float, int] | None:
    """Check one benchmark text around candidate passages that begin in a cell: share found in order, and where."""
    text = index.texts[owner]
    width = _cell_width(text)
    begin = max(0, cell * width - len(text))
    near = words[begin : (cell + 1) * width + PASSAGE + len(text)]
    share = common_subsequence(text, near) / len(text)
    if share < PARAPHRASE:
        return None
    # The region may hold unrelated words on both sides; the text itself takes about its own length.
    width = len(text) + len(text) // 4 + 1
    share = max(common_subsequence(text, near[k : k + width]) for k in range(0, max(1, len(near) - width + 4), 4)) / len(text)
    answer = text[-ANSWER_WORDS:]
    if share >= VERBATIM or share >= PARAPHRASE and common_subsequence(answer, near) >= ANSWER * len(answer):
        return share, begin
    return None


def _search(indexes: list[tuple[Index, HashSet]], column: pa.Array) -> list[list[dict]]:
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for words in hash_words(column, PUNCTUATION):
        if len(words.hashes):
            for index, members in indexes:
                _search_block(index, members, words, found)
    return found


def _search_block(index: Index, members: HashSet, words: Words, found: list[list[dict]]) -> None:
    """Add the block's texts that a slice of documents contains to what was found in them."""
    n = len(words.hashes)
    at, place = members.find(words.hashes)
    weights = np.full(n, index.rare**2)
    weights[at] = 0
    known = np.zeros(n)
    known[at] = index.idf[place] ** 2
    # Passages begin at every fourth word of a text; sums over them come from running totals.
    begins = np.flatnonzero((np.arange(n) - words.starts[words.rows]) % 4 == 0)
    ends = np.minimum(begins + PASSAGE, words.starts[words.rows[begins] + 1])
    run = lambda x: np.concatenate([[0.0], np.cumsum(x)])
    inside, outside = run(known), run(weights)
    norm2 = inside[ends] - inside[begins] + outside[ends] - outside[begins]
    # The words outside the vocabulary bound the cosine from above.
    likely = np.flatnonzero(inside[ends] - inside[begins] >= LEAST_COSINE**2 * norm2)
    vocabulary_place = np.full(n, -1)
    vocabulary_place[at] = place
    for part in np.array_split(likely, len(likely) // 512 + 1):
        if not len(part):
            continue
        window = begins[part][:, None] + np.arange(PASSAGE)
        places = np.where(window < ends[part][:, None], vocabulary_place[np.minimum(window, n - 1)], -1)
        values = np.where(places >= 0, index.idf[places], 0).astype(np.float32)
        latent = np.einsum("pw,pwd->pd", values, index.axes[places])
        cosine = latent @ index.passages.T / np.sqrt(norm2[part])[:, None].astype(np.float32)
        hits, passage = np.nonzero(cosine >= LEAST_COSINE)
        owners = index.owners[passage]
        rows, first = words.rows[begins[part[hits]]], begins[part[hits]]
        cells = (first - words.starts[rows]) // np.array([_cell_width(t) for t in index.texts])[owners]
        for row, owner, cell in sorted(set(zip(rows.tolist(), owners.tolist(), cells.tolist()))):
            leaks = found[words.first_row + row]
            if any(leak["item_id"] == index.items[owner] for leak in leaks):
                continue
            match = _matches(index, words.hashes[words.starts[row] : words.starts[row + 1]], cell, owner)
            if match:
                leaks.append({"item_id": index.items[owner], "share": match[0], "word": match[1]})


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", out: str = "leaks") -> DataFrame:
    """Add the benchmark texts that each document contains, literally or as a paraphrase.

    `out` is an array of (item_id, share of the text found in order, word from which it was
    looked for), empty for clean, null and empty texts. `benchmark` has item_id and text; rows
    with a null in either are left out. Documents and their other columns stay as they are.
    """
    indexes = build_indexes(docs, benchmark, text)
    if not indexes:
        return docs.withColumn(out, F.array().cast(LEAKS))
    shared = [docs.sparkSession.sparkContext.broadcast(index) for index in indexes]

    @F.arrow_udf(LEAKS)
    def searched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64()), ("word", pa.int32())]))
        blocks = [(index.value, HashSet(index.value.vocabulary)) for index in shared]
        for batch in batches:
            yield pa.array(_search(blocks, batch), kind)

    return docs.withColumn(out, searched(F.col(text)))
