"""A byte-pair vocabulary compiled into a deterministic transducer that counts tokens.

Byte-pair encoding works on words that the pre-tokenizer has cut out. Reading a word from
left to right, the last token of each prefix is settled by a bounded stretch before it: a
token may follow another exactly when encoding their joined text gives the two back. So the
encoding of a word is the run of a finite machine. Its state holds the longest suffix that
may still grow into a token, with the last tokens at the places inside that suffix. A
transition reads one symbol and is annotated with the change in the number of tokens.
States and transitions are compiled when they are first reached, and then reused.
"""

from __future__ import annotations

#: Transitions kept before the machine is compiled anew, which bounds its memory.
MAX_TRANSITIONS = 1_000_000


class Transducer:
    """Counts the tokens of one word, given as the characters of a byte-level vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.suffix = suffix
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.inner: set[str] = set()
        self.final: set[str] = set()
        self.beginnings: set[str] = set()
        for token in vocabulary:
            closing = bool(suffix) and token.endswith(suffix)
            text = token.removesuffix(suffix) if closing else token
            (self.final if closing else self.inner).add(text)
            self.beginnings.update(text[:k] for k in range(1, len(text)))
        if not suffix:
            self.final = self.inner
        self._reset()

    def _reset(self) -> None:
        #: A state: the growing suffix, and (last token, tokens so far) at each place in it.
        self.states: dict[tuple, int] = {("", ((None, 0),)): 0}
        self.keys: list[tuple] = [("", ((None, 0),))]
        self.steps: dict[tuple[int, str], tuple[int, int]] = {}
        self.ends: dict[tuple[int, str], int] = {}
        self.follows: dict[tuple, bool] = {}

    def encode(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair encoding: join the best-ranked pair until none is left."""
        symbols = list(symbols)
        while len(symbols) > 1:
            ranked = [(self.ranks.get(pair, 1 << 60), k) for k, pair in enumerate(zip(symbols, symbols[1:]))]
            rank, k = min(ranked)
            if rank == 1 << 60:
                break
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        return symbols

    def _may_follow(self, last: str | None, token: str, closing: bool) -> bool:
        """Whether `token` is itself encoded as one token and stays apart from the one before it."""
        key = (last, token, closing)
        known = self.follows.get(key)
        if known is None:
            symbols = list((last or "") + token)
            if closing:
                symbols[-1] += self.suffix
            whole = token + self.suffix * closing
            known = self.follows[key] = self.encode(symbols) == ([whole] if last is None else [last, whole])
        return known

    def _extend(self, state: int, symbol: str, closing: bool) -> tuple[str, str, int]:
        """The grown suffix, the token that now ends there, and the change in the token count."""
        suffix, places = self.keys[state]
        text = suffix + symbol
        allowed = self.final if closing else self.inner
        for k in range(len(text)):
            token = text[k:]
            last, count = places[k]
            if token in allowed and self._may_follow(last, token, closing):
                return text, token, count + 1 - places[-1][1]
        raise ValueError(f"no token of the vocabulary ends with {symbol!r}")

    def step(self, state: int, symbol: str) -> tuple[int, int]:
        """Read a symbol inside a word: next state, change in the number of tokens."""
        text, token, change = self._extend(state, symbol, False)
        places = (*self.keys[state][1], (token, self.keys[state][1][-1][1] + change))
        cut = 0
        while cut < len(text) and text[cut:] not in self.beginnings:
            cut += 1
        base = places[-1][1]
        key = (text[cut:], tuple((last, count - base) for last, count in places[cut:]))
        target = self.states.setdefault(key, len(self.keys))
        if target == len(self.keys):
            self.keys.append(key)
        self.steps[state, symbol] = target, change
        return target, change

    def count(self, word: str) -> int:
        """Number of tokens of a word of at least one symbol."""
        if len(self.steps) > MAX_TRANSITIONS:
            self._reset()
        state = total = 0
        steps = self.steps
        for symbol in word[:-1]:
            arc = steps.get((state, symbol)) or self.step(state, symbol)
            state = arc[0]
            total += arc[1]
        end = self.ends.get((state, word[-1]))
        if end is None:
            end = self.ends[state, word[-1]] = self._extend(state, word[-1], True)[2]
        return total + end
