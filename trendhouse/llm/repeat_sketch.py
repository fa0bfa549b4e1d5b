"""A count-min sketch that tells which hashes may occur more than once.

Every task adds the hashes of its own rows to the sketch's cells and sends
the cells that it touched, sorted into slices of 65,536 cells. One task per
group of slices merges them and keeps one bit per cell: counted at least
twice. The merged sketch has a fixed size (32 MB by default) whatever the
corpus, so it can go to every worker. A count is never too low: a hash that
occurs twice always has all of its bits set. A fuller sketch only lets more
single hashes through to the exact step behind it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trendhouse.llm.word_hashes import mix

ROWS = 2
ROW_BITS = 27
SLICE_BITS = 16
# Cells gathered before a task sends them.
FLUSH = 4_000_000


def _cells(hashes: np.ndarray, row: int, row_bits: int) -> np.ndarray:
    return (mix(hashes + np.uint64(row)) >> np.uint64(64 - row_bits)) + np.uint64(row << row_bits)


def _packed(hashes: np.ndarray, row_bits: int) -> pa.RecordBatch:
    """One row per touched slice: its number and the touched cells, twice if counted twice."""
    cells = np.sort(np.concatenate([_cells(hashes, r, row_bits) for r in range(ROWS)]))
    third = np.zeros(len(cells), dtype=bool)
    third[2:] = cells[2:] == cells[:-2]
    cells = cells[~third]
    slices, starts = np.unique(cells >> np.uint64(SLICE_BITS), return_index=True)
    offsets = np.append(starts, len(cells)).astype(np.int32) * 2
    values = (cells & np.uint64(2**SLICE_BITS - 1)).astype(np.uint16)
    binary = pa.Array.from_buffers(pa.binary(), len(slices), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return pa.RecordBatch.from_arrays([pa.array(slices.astype(np.int32)), binary], ["slice", "cells"])


def repeated_hashes(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                    row_bits: int = ROW_BITS) -> np.ndarray:
    """Build the merged sketch of all hashes that `hashes_of` finds in `rows`.

    Returns its bits packed into bytes, for `may_repeat`.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for hashes in hashes_of(batch):
                held.append(hashes)
                n += len(hashes)
                if n >= FLUSH:
                    yield _packed(np.concatenate(held), row_bits)
                    held, n = [], 0
        if n:
            yield _packed(np.concatenate(held), row_bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, cells in zip(batch["slice"].to_pylist(), batch["cells"], strict=True):
                touched = np.bincount(np.frombuffer(cells.as_buffer(), np.uint16), minlength=2**SLICE_BITS)
                if number not in once:
                    once[number], twice[number] = np.packbits(touched > 0), np.packbits(touched > 1)
                else:
                    more = np.packbits(touched > 0)
                    twice[number] |= np.packbits(touched > 1) | (once[number] & more)
                    once[number] |= more
        if once:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(twice), pa.int32()), pa.array([x.tobytes() for x in twice.values()], pa.binary())],
                ["slice", "bits"])

    merged = (rows.mapInArrow(count, "slice int, cells binary")
              .repartition("slice")
              .mapInArrow(merge, "slice int, bits binary"))
    sketch = np.zeros((ROWS << (row_bits - SLICE_BITS), 2**SLICE_BITS // 8), dtype=np.uint8)
    slices = merged.toArrow()  # at most one row per slice: a fixed number
    for number, bits in zip(slices["slice"].to_pylist(), slices["bits"], strict=True):
        sketch[number] = np.frombuffer(bits.as_buffer(), np.uint8)
    return sketch.reshape(-1)


def may_repeat(sketch: np.ndarray, hashes: np.ndarray, row_bits: int = ROW_BITS) -> np.ndarray:
    """Mark the hashes counted at least twice in every row of the sketch."""
    found = np.ones(len(hashes), dtype=bool)
    for row in range(ROWS):
        cells = _cells(hashes, row, row_bits)
        bits = sketch[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))
        found &= (bits & 1).astype(bool)
    return found
