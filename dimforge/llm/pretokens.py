"""How a tokenizer file cuts text into the words that its byte-pair merges work on.

White space always separates words. Words repeat a lot, so workers keep what they know of a
word in a bounded memo and work out only new ones.
"""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer

#: Words remembered per worker; a full memo is emptied.
MEMO_SIZE = 200_000

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_PATTERN = rf"{_CONTRACTIONS}|[\p{{L}}]+|[\p{{N}}]|[^\s\p{{L}}\p{{N}}]+"
#: The same for characters up to U+00FF, where lower-casing and composition need no library.
_LETTERS, _DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
_LATIN = re.compile(rf"{_CONTRACTIONS}|[{_LETTERS}]+|[{_DIGITS}]|[^\t-\r \x85\xa0{_LETTERS}{_DIGITS}]+")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


_BYTES = byte_characters()


def byte_symbols(word: str) -> str:
    """A word in the characters of a byte-level vocabulary."""
    return word.encode().decode("latin-1").translate(_BYTES)


class Splitter:
    """Cuts texts into the words of a lower-casing byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.config = json.loads(tokenizer_json)
        steps = (self.config["pre_tokenizer"] or {}).get("pretokenizers", [])
        if self.config["model"]["type"] != "BPE" or [s["type"] for s in steps] != ["Split", "ByteLevel"] \
                or steps[0]["pattern"].get("Regex") != _PATTERN:
            raise ValueError("expected a byte-pair tokenizer that drops white space and splits by letters and digits")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        split_only = self.config | {"pre_tokenizer": steps[0], "model": {"type": "BPE", "vocab": {}, "merges": []},
                                    "added_tokens": [], "post_processor": None}
        self.any_text = Tokenizer.from_str(json.dumps(split_only))
        self.specials = {token["content"]: token["id"] for token in self.config["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    def words(self, text: str) -> list[str]:
        """The text's words in lower case; a special token's string is a word of its own."""
        if not any(special in text for special in self.specials):
            return self._plain_words(text)
        found: list[str] = []
        for k, part in enumerate(self.special.split(text)):  # every other part is a special string
            found.extend([part] if k % 2 else self._plain_words(part))
        return found

    def _plain_words(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            normal = self.any_text.normalizer.normalize_str(text)
            return [word for word, _ in self.any_text.pre_tokenizer.pre_tokenize_str(normal)]
        return _LATIN.findall(text.lower())
