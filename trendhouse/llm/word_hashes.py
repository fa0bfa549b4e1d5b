"""Word and n-gram hashes of Arrow text columns, computed on whole batches.

The functions work on the UTF-8 bytes of many texts at once, so a task spends
nanoseconds per byte and never builds Python strings. A word is a run of
bytes other than ASCII white space unless another byte table is given.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at once; numpy needs about fifty times this much memory.
BLOCK_BYTES = 2_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64)

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the murmur3 finaliser)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i spans offsets[i]:offsets[i + 1]."""

    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Yield (first row, end row, texts) of at most `block_bytes`, or one longer text.

    A null text counts as empty.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, Texts(data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first])
        first = end


@dataclass
class Words:
    """Byte spans of words; text i holds the words bounds[i]:bounds[i + 1]."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: Texts, inside: np.ndarray | None = None) -> Words:
    """Find the words of all texts; `inside` marks bytes that belong to words."""
    inside = NOT_SPACE[texts.data] if inside is None else inside
    text_start = np.zeros(len(texts.data) + 1, dtype=bool)
    text_start[texts.offsets] = True
    cut = np.ones(len(texts.data) + 1, dtype=bool)
    cut[1:-1] = ~inside[:-1] | ~inside[1:] | text_start[1:-1]
    starts = np.flatnonzero(inside & cut[:-1])
    ends = np.flatnonzero(inside & cut[1:]) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


_powers = np.zeros((2, 0), dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of _ODD and of its inverse modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        table = np.empty((2, n), dtype=np.uint64)
        table[:, 0] = 1
        table[0, 1:] = _ODD
        table[1, 1:] = np.uint64(pow(int(_ODD), -1, 2**64))
        _powers = np.multiply.accumulate(table, axis=1)
    return _powers[:, :n]


def hash_words(texts: Texts, words: Words, byte_map: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash per word; `byte_map` replaces bytes first, such as A-Z by a-z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    values = _BYTE_VALUES if byte_map is None else _BYTE_VALUES[byte_map]
    powers, inverses = _power_table(len(texts.data) + 1)
    sums = np.zeros(len(texts.data) + 1, dtype=np.uint64)
    np.cumsum(values[texts.data] * powers[:-1], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * inverses[words.starts])


def lower_ascii() -> np.ndarray:
    """A byte map that lower-cases A-Z only."""
    table = np.arange(256)
    table[65:91] += 32
    return table


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of `size` consecutive words, across text borders too."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i:i + n]
    return mix(total + np.uint64(size))


def window_starts(words: Words, size: int) -> np.ndarray:
    """Mark the words at which a window of `size` words of one text starts."""
    n = max(0, len(words.starts) - size + 1)
    end = np.repeat(words.bounds[1:], np.diff(words.bounds))[:n]
    return np.arange(n) + size <= end
