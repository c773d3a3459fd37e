"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: unsigned 64-bit integers to ones that look independent."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True where an element differs from the one before it, and for the first."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """For each element, how many equal elements stand directly before it."""
    places = np.arange(len(values))
    return places - np.maximum.accumulate(places * run_start_mask(values))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where each of several joined items starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, end to end and uncopied, and their offsets."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``joined_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive items that add up to about ``size``; no item is cut."""
    firsts = np.flatnonzero(run_start_mask(offsets[:-1] // size))
    return pairwise([*firsts.tolist(), len(offsets) - 1])
