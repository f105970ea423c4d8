"""Numbering words in Python tasks at dictionary speed.

Most words of a corpus are repeats, so whatever costs time per word is done
once per distinct word and looked up by number afterwards.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable

import numpy as np

# Letters, digits and the marks that belong to them, in any script.
PLAIN = re.compile("[^%s]+" % re.escape("".join(
    c for c in map(chr, range(1 << 16)) if unicodedata.category(c)[0] not in "LMN")))


def plain_words(text: str, longest: int, piece: int) -> list[str]:
    """Words in lower case without white space and punctuation.

    One of over ``longest`` characters, mostly a sentence in a script without
    spaces, counts as its overlapping pieces of ``piece`` characters.
    """
    words = PLAIN.findall(text.lower())
    if max(map(len, words), default=0) <= longest:
        return words
    return [p for w in words for p in (
        [w] if len(w) <= longest else [w[i:i + piece] for i in range(len(w) - piece + 1)])]


class Codes(dict):
    """Maps keys to 0, 1, 2 ... and lists the keys that were new."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list = []

    def __missing__(self, key) -> int:
        self[key] = code = len(self)
        self.new.append(key)
        return code

    def trim(self, size: int) -> None:
        """Forget the latest keys beyond ``size``; the first met, mostly frequent ones stay."""
        while len(self) > size:
            self.popitem()


class WordTable:
    """Rows of numbers per distinct word, made by ``describe`` when a word first occurs.

    Between batches the table goes back to its first ``limit`` words, which
    bounds its memory and changes no result.
    """

    def __init__(self, describe: Callable[[list], np.ndarray], limit: int = 200_000) -> None:
        self.describe, self.limit = describe, limit
        self.codes = Codes()
        self.rows: np.ndarray | None = None
        self.used = 0

    def start_with(self, words: list, rows: np.ndarray) -> None:
        """Fill an empty table with ``rows`` that are known already."""
        self.codes.update(zip(words, range(len(words)), strict=True))
        self.rows, self.used = rows, len(rows)

    def start_batch(self) -> None:
        self.codes.trim(self.limit)
        self.used = min(self.used, self.limit)

    def lookup(self, words: Iterable) -> np.ndarray:
        """The number of each word; ``rows[number]`` is its description."""
        found = np.fromiter(map(self.codes.__getitem__, words), np.int64)
        if self.codes.new:
            made = self.describe(self.codes.new)
            need = self.used + len(made)
            if self.rows is None or need > len(self.rows):
                grown = np.zeros((max(2 * need, 1024), *made.shape[1:]), made.dtype)
                if self.used:
                    grown[:self.used] = self.rows[:self.used]
                self.rows = grown
            self.rows[self.used:need] = made
            self.used, self.codes.new = need, []
        return found
