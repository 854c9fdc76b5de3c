"""Token counts of whole texts, from a tokenizer compiled into a transducer.

The transducer of a byte-pair vocabulary (``transducer.py``) carries the number of emitted
tokens on its transitions. White space puts it back into its first state, so the map that a
chunk of text applies to an unfinished word is fully described by three things: the text
before the chunk's first white space, the tokens between, and the text after its last.
Such maps compose associatively. Long texts are cut into chunks, whose maps are joined
pairwise in a parallel prefix scan, so memory stays bounded by the chunk.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.pretokens import MEMO_SIZE, Splitter, byte_symbols
from dimforge.llm.transducer import Transducer

#: Characters of text whose state map is worked out at once.
CHUNK_CHARS = 1 << 16
#: Characters that always separate words.
SPACES = " \n\t\r"
_SPACE = re.compile(f"[{SPACES}]")


class StateMap(NamedTuple):
    """What a chunk does to the machine: complete its word, add tokens, leave a new unfinished word."""

    head: str
    tokens: int | None  # None: the chunk has no white space, so it only lengthens the word
    tail: str


class WordCounter(dict):
    """Tokens of a word, by running the transducer over it once."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.splitter = Splitter(tokenizer_json)
        model = self.splitter.config["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.machine = Transducer(model["vocab"], merges, model["end_of_word_suffix"] or "")

    def __missing__(self, word: str) -> int:
        if len(self) >= MEMO_SIZE:
            self.clear()
        count = self[word] = 1 if word in self.splitter.specials else self.machine.count(byte_symbols(word))
        return count

    def run(self, text: str) -> int:
        return sum(map(self.__getitem__, self.splitter.words(text)))

    def state_map(self, chunk: str) -> StateMap:
        first = _SPACE.search(chunk)
        if first is None:
            return StateMap(chunk, None, "")
        last = max(chunk.rfind(space) for space in SPACES)
        return StateMap(chunk[: first.start()], self.run(chunk[first.start() : last]), chunk[last + 1 :])

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """The map of two neighbouring chunks: the words across their border are now complete."""
        if second.tokens is None:
            if first.tokens is None:
                return StateMap(first.head + second.head, None, "")
            return StateMap(first.head, first.tokens, first.tail + second.head)
        if first.tokens is None:
            return StateMap(first.head + second.head, second.tokens, second.tail)
        return StateMap(first.head, first.tokens + self.run(first.tail + second.head) + second.tokens, second.tail)

    def count_text(self, text: str) -> int:
        """Tokens of a whole text; its chunks' maps are joined pairwise, level by level."""
        maps = [self.state_map(text[k : k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            joined = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = joined + maps[len(joined) * 2 :]
        return sum(self.run(m.head) + (m.tokens or 0) + self.run(m.tail) for m in maps)


_counters: dict[int, WordCounter] = {}


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin, end or padding tokens.

    The counts equal those of the tokenizers library for the file. A null text counts as
    empty and has 0 tokens. Rows, their order within partitions and all other columns stay
    as they are; a column that already has the name `out` is replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        key = hash(content.value)
        if key not in _counters:
            _counters.clear()
            _counters[key] = WordCounter(content.value)
        counter = _counters[key]
        for batch in batches:
            yield pa.array((counter.count_text(value.as_py() or "") for value in batch), pa.int64(), size=len(batch))

    return docs.withColumn(out, counted(F.col(text)))
