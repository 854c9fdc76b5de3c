"""Packing of tokenized documents into training sequences of bounded length.

Documents keep their order. A sequence is a window of the running token stream, and windows
are cut by dynamic programming: a cut after a document costs nothing, a cut after a sentence
costs a little, a cut elsewhere costs more, and every window costs the padding that fills it
up. The cheapest way to reach a cut is the minimum over the window before it of (cost so far
+ position), which a monotone queue hands over in constant time.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.pretokens import MEMO_SIZE, Splitter, byte_symbols

#: Costs of a cut, in tokens of padding.
SENTENCE_CUT = 16
HARD_CUT = 64
#: Cuts after sentences are weighed about so many times per window.
CUTS_PER_WINDOW = 64


class WordEncoder(dict):
    """Token ids of a word, as little-endian 32-bit bytes."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.splitter = Splitter(tokenizer_json)
        self.model = self.splitter.tokenizer.model
        self.sentence_ends = self._sentence_ends()
        self.splitter.config = None  # encoders stay in their workers, and the vocabulary takes memory

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMO_SIZE:
            self.clear()
        special = self.splitter.specials.get(word)
        ids = [special] if special is not None else [t.id for t in self.model.tokenize(byte_symbols(word))]
        packed = self[word] = array("I", ids).tobytes()
        return packed

    def _sentence_ends(self) -> np.ndarray:
        """For every id, whether its token closes a sentence."""
        vocabulary = self.splitter.config["model"]["vocab"]
        suffix = self.splitter.config["model"]["end_of_word_suffix"] or ""
        ends = np.zeros(max(self.splitter.tokenizer.get_vocab_size(), max(vocabulary.values()) + 1), bool)
        for token, number in vocabulary.items():
            word = token.removesuffix(suffix)
            if token.endswith(suffix) and word and word[0] in ".!?" and not any(c.isalnum() for c in word):
                ends[number] = True
        return ends

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.splitter.words(text)))


def window_cuts(points: np.ndarray, costs: np.ndarray, size: int) -> list[int]:
    """Places to end windows of at most `size` tokens so that padding and cut costs are least.

    `points` are the allowed cuts in rising order, the last being the end of the stream, no
    two further apart than `size`; `costs` are their penalties. Windows whose length is a
    power of two need no padding in their last place only, which is left to the caller.
    """
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, -1)])  # cost so far + position, position, index
    came_from = [0] * len(points)
    for k, (point, cost) in enumerate(zip(points.tolist(), costs.tolist())):
        while queue[0][1] < point - size:
            queue.popleft()
        best, _, came_from[k] = queue[0]
        value = best + size + cost  # minus the point for the padding, plus it again for the queue
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, point, k))
    cuts, k = [], len(points) - 1
    while k >= 0:
        cuts.append(int(points[k]))
        k = came_from[k]
    return cuts[::-1]


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document ends, well-spaced sentence ends, and evenly spaced places where neither comes in time."""
    step = max(1, size // CUTS_PER_WINDOW)
    sentences = np.flatnonzero(ends[ids]) + 1
    if len(sentences):
        sentences = sentences[np.diff(sentences // step, prepend=-1) > 0]
    points = np.union1d(sentences, doc_ends)
    costs = np.where(np.isin(points, doc_ends), 0, SENTENCE_CUT)
    gaps = np.diff(points, prepend=0)
    wide = np.flatnonzero(gaps > size // 4)
    if len(wide):
        extra = np.concatenate([np.arange(points[k] - gaps[k] + step, points[k], step) for k in wide])
        points, costs = np.concatenate([points, extra]), np.concatenate([costs, np.full(len(extra), HARD_CUT)])
        order = np.argsort(points, kind="stable")
        points, costs = points[order], costs[order]
    return points, costs


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to a length, largest first."""
    return [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]


class Packer:
    """Packs a stream of documents; the last, unfilled window waits for the next batch."""

    def __init__(self, ends: np.ndarray, size: int, first_sequence: int):
        self.ends, self.size, self.sequence = ends, size, first_sequence
        self.ids = np.zeros(0, "<u4")
        self.pieces: list[tuple[int, int, int, int]] = []  # row, start, length, tokens of the document

    def add(self, docs: list[tuple[int, bytes]], last: bool) -> Iterator[tuple]:
        """Pieces of all full windows; with `last`, of everything left."""
        self.pieces += [(row, 0, len(ids) // 4, len(ids) // 4) for row, ids in docs]
        self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(ids for _, ids in docs), "<u4")])
        if not len(self.ids):
            return
        doc_ends = np.cumsum([piece[2] for piece in self.pieces])
        cuts = window_cuts(*cut_points(self.ids, doc_ends, self.ends, self.size), self.size)
        if last:
            before = cuts[-2] if len(cuts) > 1 else 0
            cuts = [*cuts[:-1], *(before + np.cumsum(powers_of_two(cuts[-1] - before))).tolist()]
        else:
            cuts.pop()
        yield from self._cut(cuts)

    def _cut(self, cuts: list[int]) -> Iterator[tuple]:
        begin = at = k = 0
        row, start, left, total = self.pieces[0]
        for cut in cuts:
            while at < cut:
                length = min(left, cut - at)
                yield row, start, length, total, self.sequence, at - begin, self.ids[at : at + length].tobytes()
                at, start, left = at + length, start + length, left - length
                if not left:
                    k += 1
                    row, start, left, total = self.pieces[k] if k < len(self.pieces) else (0, 0, 0, 0)
            self.sequence, begin = self.sequence + 1, cut
        self.pieces = [(row, start, left, total), *self.pieces[k + 1 :]] if k < len(self.pieces) else []
        self.ids = self.ids[at:].copy()


_encoders: dict[int, WordEncoder] = {}


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 4096, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pack every document into sequences of at most `size` tokens.

    A document is its text's tokens followed by `end_id`; a null text counts as empty. Every
    token lies in exactly one piece. Documents of a partition are packed in their order, so
    nothing is shuffled; what is left at a partition's end is cut into sequences whose
    lengths are powers of two, which need no padding. Returns one row per piece: the key
    (repeated or null keys are kept as they are), `start` in the document, `length`,
    `doc_tokens`, `sequence_id`, `offset` in the sequence, and the `ids` as little-endian
    32-bit bytes.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signature = hash(content.value)
        if signature not in _encoders:
            _encoders.clear()
            _encoders[signature] = WordEncoder(content.value)
        encoder = _encoders[signature]
        packer = Packer(encoder.sentence_ends, size, TaskContext.get().partitionId() << 33)
        keys: list = []  # of the documents that still have tokens waiting

        def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            if pieces:
                row, *columns = map(list, zip(*pieces))
                arrays = [pa.array([keys[r] for r in row], key_type)]
                arrays += [pa.array(c, pa.int64()) for c in columns[:-1]] + [pa.array(columns[-1], pa.binary())]
                yield pa.RecordBatch.from_arrays(arrays, names)

        names = [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
        key_type = pa.int64()
        for batch in batches:
            key_type = batch.schema.field(0).type
            for begin in range(0, len(batch), 1000):
                part = batch.slice(begin, 1000)
                first = len(keys)
                keys += part.column(0).to_pylist()
                docs = [(first + k, encoder.encode(t.as_py() or "") + end) for k, t in enumerate(part.column(1))]
                yield from rows(list(packer.add(docs, False)))
                drop = packer.pieces[0][0] if packer.pieces else len(keys)
                keys = keys[drop:]
                packer.pieces = [(row - drop, *rest) for row, *rest in packer.pieces]
        yield from rows(list(packer.add([], True)))

    chosen = docs.select(F.col(key), F.col(text))
    kind = docs.schema[key].dataType.simpleString()
    return chosen.mapInArrow(packed, f"`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, "
                                     "offset long, ids binary")
