"""64-bit hashes of all words of a batch of texts at once, with numpy over the Arrow buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from hoverfleet.llm.bpe import text_bytes

GAPS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256) + 32 * ((np.arange(256) > 64) & (np.arange(256) < 91))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def noise(n: int, seed: int) -> np.ndarray:
    """``n`` odd 64-bit numbers that depend on nothing but ``seed``."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


BYTES = noise(256, 1)[LOWER]


@lru_cache(1)
def places(size: int) -> np.ndarray:
    return noise(size, 2)


def find_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and which of them begin one; texts begin at ``starts``."""
    solid = ~GAPS[data]
    follows = np.concatenate([[False], solid[:-1]]) if len(solid) else solid
    follows[starts[:-1][starts[:-1] < len(data)]] = False
    return solid, solid & ~follows


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of ``texts``, A-Z taken as a-z, and the number of words in each text.

    Words are what stands between spaces and tabs to carriage returns. A null text has none.
    """
    data, starts = text_bytes(texts)
    solid, begins = find_words(data, starts)
    return hash_words(data, solid, begins), np.diff(np.searchsorted(np.flatnonzero(begins), starts))


def hash_words(data: np.ndarray, solid: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The hashes of the words that ``find_words`` found in ``data``."""
    first = np.flatnonzero(begins[solid])
    if not len(first):
        return np.zeros(0, np.uint64)
    lengths = np.diff(first, append=int(solid.sum()))
    place = places(1 << int(lengths.max()).bit_length())[np.arange(int(solid.sum())) - np.repeat(first, lengths)]
    return mix(np.add.reduceat(BYTES[data[solid]] * place, first))
