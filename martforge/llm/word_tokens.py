"""Ids of a word-level byte-pair vocabulary, word by word.

The vocabulary drops white space and never joins what white space parts, so a
text's ids are those of its words in a row. Words recur: each task keeps the ids
of those it has met. New words of Latin letters go through ``tiktoken``, which
merges by the same ranks at a fraction of the cost; every other word goes through
the vocabulary's own tokenizer.
"""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# White space that ends a word for certain; rarer kinds are left to the tokenizer.
_WORDS = re.compile(r"[^ \t-\r]+")
_WORD_END = "</w>"
_LATIN_END = "ɐ"
_KEPT_WORDS = 400_000
_KEPT_LENGTH = 64


def _byte_characters() -> dict[str, int]:
    """The characters that stand for the 256 bytes: printable ones themselves, others from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _letters_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary as ranks, with a zero byte for the end of a word."""
    with open(path, encoding="utf-8") as settings:
        content = json.load(settings)
    added = {token["id"] for token in content["added_tokens"]}
    byte, ranks = _byte_characters(), {}
    for token, rank in content["model"]["vocab"].items():
        if rank in added:
            continue
        ends = token.endswith(_WORD_END) and token != _WORD_END
        text = token.removesuffix(_WORD_END) if ends else token
        ranks[bytes(byte[c] for c in text) + b"\0" * ends] = rank
    return tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                             special_tokens={})


class WordTokens(dict):
    """Maps words to their ids (little-endian unsigned 32-bit); ``ids(text)`` joins them."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _letters_encoding(path)

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(".,")
        low = core.lower()
        if low.isalpha() and max(low) < _LATIN_END:
            if core != word:
                return self._keep(word, self[low] + self[word[len(core):]])
            if low != word:
                return self._keep(word, self[low])
            ids = self._letters.encode_ordinary(low + "\0")
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        return self._keep(word, array("I", ids).tobytes())

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        if len(word) <= _KEPT_LENGTH:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join([self[word] for word in _WORDS.findall(text)])
