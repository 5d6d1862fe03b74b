"""Encode texts with a word-level tokenizer, each distinct word once.

The tokenizer ignores case, drops white space and never joins what it separates,
so a text's ids are those of its words in turn.  It also separates letters and
digits from other marks, so a word's ids are those of its parts.  Words and parts
recur far more often than new ones appear, so their ids are remembered, up to a
fixed number of each.  Beyond it, those that were not seen again for longest go.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np

REMEMBERED_WORDS = 1_000_000
REMEMBERED_PARTS = 500_000
#: Letters and digits with the apostrophe before them, or other marks.  The control
#: characters are white space to Python but not to the tokenizer.
_PARTS = re.compile(r"'?[^\W_]+|(?:[^\w\s]+|[_\x1c-\x1f]+)+|\s").findall
_MARK = "\x01"


def word_parts(word: str) -> list[str]:
    """Cut a word where the tokenizer does, or at fewer places.

    Marks that would combine with the letter before them keep a word whole.
    Lower case is taken letter by letter, so a sigma has one form everywhere.
    """
    if word.isascii():
        return _PARTS(word.lower())
    lower = word.replace("Σ", "σ").lower()
    return _PARTS(lower) if is_normalized("NFC", word) and is_normalized("NFC", lower) else [word]


class WordEncoder:
    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        self.tokenizer.encode_special_tokens = True
        (self.mark_id,) = self._ids(_MARK)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.words_before: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn_parts(self, parts: list[str]) -> None:
        """Encode new parts as one text, with a mark after each."""
        marked = [p for p in parts if _MARK in p]
        self.parts.update((p, self._ids(p).tobytes()) for p in marked)
        parts = [p for p in parts if _MARK not in p]
        ids = self._ids("".join([f"{p} {_MARK} " for p in parts]))
        ends = (4 * np.flatnonzero(ids == self.mark_id)).tolist()
        data, start = ids.tobytes(), 0
        for part, end in zip(parts, ends, strict=True):
            self.parts[part] = data[start:end]
            start = end + 4

    def _learn(self, words: set[str]) -> None:
        cut = {w: word_parts(w) for w in words}
        new = {p for parts in cut.values() for p in parts if p not in self.parts}
        if len(self.parts) + len(new) > REMEMBERED_PARTS:
            self.parts.clear()
            new = {p for parts in cut.values() for p in parts}
        if new:
            self._learn_parts(list(new))
        known = self.parts
        self.words.update((w, b"".join([known[p] for p in parts])) for w, parts in cut.items())

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers.

        New words of all texts are learnt together.
        """
        if len(self.words) > REMEMBERED_WORDS // 2:
            self.words_before, self.words = self.words, {}
        known = self.words
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        new = {w for words in cut for w in words if w not in known}
        again = new & self.words_before.keys()
        known.update((w, self.words_before[w]) for w in again)
        self._learn(new - again)
        for words in cut:
            yield b"".join([known[w] for w in words])

    def __call__(self, text: str) -> bytes:
        return next(self.encode([text]))


@lru_cache(maxsize=2)
def encoder(tokenizer: bytes) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept for later tasks."""
    return WordEncoder(tokenizer)


def forget_encoders() -> None:
    """Free the encoders that earlier tasks left in this process.

    Spark reuses its Python processes, so a step that does not encode would
    otherwise hold their remembered words beside its own data.
    """
    encoder.cache_clear()
