"""Word and shingle hashes of whole texts, computed for many texts at once.

Words are maximal runs of bytes other than ASCII white space, with A-Z
lower-cased. Everything works on the UTF-8 bytes of an Arrow string array, so
the cost per byte is a few vector operations and no Python string is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in groups of about this many bytes, which bounds the memory
# of the vector operations; one longer text forms a group of its own.
GROUP_BYTES = 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWER = np.uint64(0xD1342543DE82EF95)  # odd, so it has an inverse modulo 2**64
_POWER_INVERSE = np.uint64(pow(int(_POWER), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + _STEP
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A value for each byte: 0 for white space, equal for both cases of a letter."""
    codes = np.arange(256)
    lowered = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    values = mix(lowered.astype(np.uint64))
    values[[32, 9, 10, 11, 12, 13]] = 0
    return values


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _POWER), np.full(n, _POWER_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins (with a
    last entry for the end). A null text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def row_groups(starts: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut consecutive rows into groups of at most ``most`` bytes or one row."""
    first, rows = 0, len(starts) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each text's first word
    (with a last entry for the number of words)."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    values = _byte_values()[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = starts[:-1][starts[:-1] < n]
    begins[edges] |= inside[edges]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    up, down = _powers(max(GROUP_BYTES, 1 << int(n - 1).bit_length()))
    values *= up[:n]
    return mix(np.add.reduceat(values, at) * down[at]), np.searchsorted(at, starts)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text, its distinct ``width``-word shingles as sorted 64-bit
    hashes. A shorter text is one shingle; a text without words has none."""
    data, starts = text_bytes(texts)
    for first, last in row_groups(starts):
        part = starts[first : last + 1]
        words, at = word_hashes(data[part[0] : part[-1]], part - part[0])
        rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for i in range(width):
            rolled = rolled * _POWER + words[i : i + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= width:
                found = np.sort(rolled[a : b - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for i in range(a, b):
                    whole = mix(whole * _POWER + words[i : i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
