"""Word and shingle hashes of whole texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any, ClassVar

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class WordCache(dict):
    """What a function gives for each word, remembered in a worker process.

    It forgets everything when it holds `limit` words.  A worker runs the tasks
    of one operator after those of another, so only the cache used last keeps
    anything: `begin` empties the one before.
    """

    _last: ClassVar[WordCache | None] = None

    def __init__(self, value: Callable[[Any], Any] | None = None, limit: int = 500_000):
        super().__init__()
        self.value, self.limit = value, limit

    def begin(self) -> None:
        if WordCache._last is not self:
            if WordCache._last is not None:
                WordCache._last.clear()
            WordCache._last = self

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.value(word)
        return value


_hashes = WordCache(xxhash.xxh3_64_intdigest)


def forget_words() -> None:
    """Empty the cache used last; called at the end of a task, since a worker may idle for long after it."""
    if WordCache._last is not None:
        WordCache._last.clear()


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers so that equal inputs stay equal and others look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `width` words.

    Words are what ASCII white space separates, with A-Z lower-cased.  A text
    with fewer words is one shingle, a text without words has none.  Hashes
    have 64 bits, so two different shingles of a pair of texts collide with a
    chance below 10^-7 even at a million words.
    """
    _hashes.begin()
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(codes))
    last = len(codes) - width + 1
    rolled = codes[:last]
    for i in range(1, width):
        rolled = mix(rolled + _GOLDEN) + codes[i:last + i]
    return np.unique(mix(rolled))


def batches_by_bytes(texts: Iterable[str], limit: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about `limit` characters; a longer text stands alone."""
    batch, held = [], 0
    for text in texts:
        if batch and held + len(text) > limit:
            yield batch
            batch, held = [], 0
        batch.append(text)
        held += len(text)
    if batch:
        yield batch
