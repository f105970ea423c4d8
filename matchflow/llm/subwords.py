"""Byte-level BPE ids of whole texts, with each distinct word encoded once.

The tokenizer's split pattern always starts a new piece at a space between
two other characters that aren't white space, so the ids of a text are those
of its space-separated chunks in a row.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
from tokenizers import Tokenizer

from matchflow.llm.words import Codes

SPACE_AFTER_SPACE = re.compile(r"\s ")
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")
SENTENCE_MARKS = ".,;:!?"
JOINED = 64


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable bytes for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class SubwordEncoder:
    """Encodes texts with the byte-level BPE tokenizer file at ``path``.

    Gives the same ids as encoding each text whole, also where it holds the
    string of a special token.  Between batches only the first ``limit``
    chunks met stay known.
    """

    def __init__(self, path: str, limit: int = 120_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = (re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile(f"({'|'.join(sorted(added, key=len, reverse=True)) or '(?!)'})")
        self.model = self.tokenizer.model
        self.limit = limit
        self.letters = str.maketrans(byte_letters())
        self.space = byte_letters()[32]
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(self.space)]] = True
        self.codes = Codes()
        self.first, self.size, self.pool = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    @property
    def vocabulary(self) -> int:
        return self.tokenizer.get_vocab_size()

    def _chunk_ids(self, key: str | tuple[str]) -> list[int] | None:
        """The ids of one chunk, or None if it is one for ``_joined_ids``."""
        if type(key) is tuple:  # a text's first chunk, without a space before it
            return self.tokenizer.encode(key[0], add_special_tokens=False).ids if key[0] else []
        if (key[:-1] if key[-1:] in SENTENCE_MARKS else key).isalpha():
            # A word and a mark never share a token, so the pieces need no splitting first.
            word = key if key.isascii() else key.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(self.space + word)]
        if key and " " not in key and not key[0].isspace() and not key[-1].isspace():
            return None
        return self.tokenizer.encode(f" {key}", add_special_tokens=False).ids

    def _joined_ids(self, chunks: Sequence[str]) -> list[list[int]]:
        """The ids of chunks without spaces, encoded together: each starts at a token with a space."""
        ids = self.tokenizer.encode(f" {' '.join(chunks)}", add_special_tokens=False).ids
        starts = [*np.flatnonzero(self.opens[ids]).tolist(), len(ids)]
        return [ids[a:b] for a, b in pairwise(starts)]

    def chunk_ids(self, chunks: Sequence[str | tuple[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of chunks in a row and how many each has; all but one in a tuple have a space before them."""
        ids = [self._chunk_ids(key) for key in chunks]
        left = [i for i, found in enumerate(ids) if found is None]
        for at in range(0, len(left), JOINED):
            part = left[at:at + JOINED]
            for i, found in zip(part, self._joined_ids([chunks[i] for i in part]), strict=True):
                ids[i] = found
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum()), sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row (uint32) and the number of ids of each text."""
        if len(self.codes) > self.limit:
            self.codes.trim(self.limit)
            self.first, self.size = self.first[:self.limit], self.size[:self.limit]
            self.pool = self.pool[:self.first[-1] + self.size[-1]]
        split = []
        for text in texts:
            # What stands between special tokens is encoded like a text of its own.
            pieces = self.special.split(text) if self.special.search(text) else [text]
            found = []
            for piece in pieces:
                chunks = SAFE_SPACE.split(piece) if SPACE_AFTER_SPACE.search(piece) else piece.split(" ")
                chunks[0] = (chunks[0],)
                found += chunks
            split.append(found)
        if not split:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(split)), np.int64)
        if self.codes.new:
            made, sizes = self.chunk_ids(self.codes.new)
            self.first = np.concatenate([self.first, len(self.pool) + np.cumsum(sizes) - sizes])
            self.size = np.concatenate([self.size, sizes])
            self.pool = np.concatenate([self.pool, made])
            self.codes.new = []
        sizes = self.size[codes]
        ends = np.cumsum(sizes)
        ids = self.pool[np.repeat(self.first[codes] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.add.reduceat(sizes, np.cumsum([0, *map(len, split)])[:-1])


@lru_cache(maxsize=1)
def loaded_encoder(path: str) -> SubwordEncoder:
    """The encoder for ``path`` that all tasks of a Python worker share, with the chunks it knows."""
    return SubwordEncoder(path, limit=300_000)
