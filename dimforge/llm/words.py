"""Word hashes of Arrow text columns, computed with numpy over whole batches.

A word is a maximal run of bytes other than separators, which are space and the control
characters 9-13 unless said otherwise; the letters A-Z are folded to lower case. A word's hash depends on its bytes only, so it is the
same in every task, on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; the arrays made for a slice take about 40 times as much.
SLICE_BYTES = 500_000

#: Bytes at a word's beginning that inflected and compounded forms are taken to share.
STEM_BYTES = 4

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
#: Separators by byte: white space alone, or everything in ASCII but letters and digits.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """The words of consecutive texts: hashes, their text's row, and where each text's words begin."""

    first_row: int
    hashes: np.ndarray  # uint64, one per word
    rows: np.ndarray  # int64, the text's place in this slice
    starts: np.ndarray  # int64, len(texts) + 1 offsets into hashes
    stems: np.ndarray  # uint64, hashes of the words' first STEM_BYTES bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    return values


_VALUES = _byte_values()
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the longest slice seen."""
    if not _powers or len(_powers[0]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE, np.uint64)
        back = np.full(len(steps), pow(_BASE, -1, 1 << 64), np.uint64)
        steps[0] = back[0] = 1
        _powers[:] = [np.multiply.accumulate(steps), np.multiply.accumulate(back)]
    return _powers[0], _powers[1]


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows: first row, text offsets from 0, bytes. Null: empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(n, max(end, row + 1))
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def hash_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """Hash every word of every text, a slice of rows at a time."""
    for first, offsets, data in slices(column):
        n_rows = len(offsets) - 1
        if not len(data):
            none = np.zeros(0, np.uint64)
            yield Words(first, none, np.zeros(0, np.int64), np.zeros(n_rows + 1, np.int64), none)
            continue
        inside = ~separators[data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = inside[heads]  # a word never runs on into the next text
        start = np.flatnonzero(begins)
        ends = inside
        ends[:-1] &= ~inside[1:] | begins[1:]
        end = np.flatnonzero(ends)
        power, inverse = _power_tables(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * power[: len(data)], out=total[1:])
        hashes = mix((total[end + 1] - total[start]) * inverse[start])
        stems = mix((total[np.minimum(end + 1, start + STEM_BYTES)] - total[start]) * inverse[start])
        starts = np.searchsorted(start, offsets)
        yield Words(first, hashes, np.repeat(np.arange(n_rows), np.diff(starts)), starts, stems)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and rows of all runs of `size` words; a text with fewer words gives its whole sequence once."""
    h, starts = words.hashes, words.starts
    counts = np.diff(starts)
    factor = np.uint64(0xD6E8FEB86659FD93)
    n = len(h) - size + 1
    if n > 0:
        total = h[:n].copy()
        for k in range(1, size):
            total *= factor
            total += h[k : k + n]
        whole = words.rows[:n] == words.rows[size - 1 :]
        total, rows = mix(total[whole]), words.rows[:n][whole]
    else:
        total, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        value = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = counts[short] > k
            value[there] = value[there] * factor + h[starts[short[there]] + k]
        value = mix(value + counts[short].astype(np.uint64))
        total, rows = np.concatenate([total, value]), np.concatenate([rows, short])
    return total, rows


class HashSet:
    """Looks up many hashes in a sorted array; a small table of their first bits answers most."""

    def __init__(self, members: np.ndarray):
        self.members = members  # sorted, distinct
        self.table = np.zeros(1 << 20, bool)
        self.table[(members >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in `hashes` that hold a member, and which member it is."""
        at = np.flatnonzero(self.table[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(at):
            return at, at
        place = np.minimum(np.searchsorted(self.members, hashes[at]), len(self.members) - 1)
        there = self.members[place] == hashes[at]
        return at[there], place[there]
