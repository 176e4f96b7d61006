"""Tokenizers for use inside Spark tasks.

A tokenizer's file is read once, by the process that plans the job, and its
content travels with the tasks, so executors need no copy of the file.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Callable
from types import ModuleType
from typing import Any

import numpy as np
import pyarrow as pa

# Words that a worker remembers with their ids, at about 300 bytes each.
REMEMBERED_WORDS = 500_000
# More than this many are forgotten when a task ends: an idle worker keeps its memory.
WORDS_BETWEEN_TASKS = 50_000

# How the byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def once_per_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object that lives as long as the Python worker; later tasks find it again."""
    state = sys.modules.setdefault("lendwise_worker_state", ModuleType("lendwise_worker_state"))
    if not hasattr(state, name):
        setattr(state, name, make())
    return getattr(state, name)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    letters = {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class WordEncoder(dict):
    """Ids of texts under a tokenizer that drops white space and never merges across it.

    So a text's ids are those of its words in turn, and each word is encoded
    once. Maps a word's bytes to its number in ``bounds``.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.pieces: dict[str, bytes] = {}  # packed ids of words without their case and stops
        self.ids, self.bounds = array("I"), array("q", [0])

    def _piece(self, text: str) -> bytes:
        if (ids := self.pieces.get(text)) is None:
            tokens = self.model.tokenize("".join([self.letters[b] for b in text.encode()]))
            self.pieces[text] = ids = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def _encode(self, word: str) -> bytes:
        # Plain Latin words, perhaps with a stop behind, need no normalisation but lower case.
        stem = word.rstrip(".,;:!?")
        low = stem.lower()
        if low.isalpha() and max(stem) < "ɐ":
            return self._piece(low) + (self._piece(word[len(stem) :]) if len(stem) < len(word) else b"")
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> int:
        self.ids.frombytes(self._encode(word.decode("utf-8", "replace")))
        self.bounds.append(len(self.ids))
        self[word] = number = len(self.bounds) - 2
        return number

    def forget_beyond(self, words: int) -> None:
        """Forget everything if more than ``words`` words are remembered."""
        if len(self) > words:
            self.clear()
            self.pieces.clear()
            self.ids, self.bounds = array("I"), array("q", [0])

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by the id ``end``, and where each text's begin."""
        self.forget_beyond(REMEMBERED_WORDS)
        self.setdefault(b"", self._end(end))
        numbers, words = [], np.zeros(len(texts) + 1, np.int64)
        for k, text in enumerate(texts.fill_null("").cast(pa.large_binary()).to_pylist()):
            own = text.split()
            own.append(b"")
            words[k + 1] = len(own)
            numbers.append(np.fromiter(map(self.__getitem__, own), np.int64, len(own)))
        numbers = np.concatenate([np.zeros(0, np.int64), *numbers])
        bounds, ids = np.array(self.bounds), np.array(self.ids, np.uint32)
        starts, counts = bounds[numbers], bounds[numbers + 1] - bounds[numbers]
        ends = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat(starts - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.cumsum(words)]

    def _end(self, end: int) -> int:
        if b"" in self:
            return self[b""]
        self.ids.append(end)
        self.bounds.append(len(self.ids))
        return len(self.bounds) - 2


class ByteEncoder:
    """Ids under a byte-level vocabulary, whose tokens cover a text's bytes without gaps."""

    def __init__(self, ranks: bytes):
        import tiktoken

        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.lengths = np.zeros(max(table.values()) + 1, np.int64)
        self.lengths[list(table.values())] = [len(token) for token in table]
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})

    def spans(self, text: str) -> np.ndarray:
        """End of each token, in bytes of the text."""
        return np.cumsum(self.lengths[self.encoding.encode_ordinary(text)])
