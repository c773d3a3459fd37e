"""Minimizers (Roberts et al., 2004): select a representative q-gram for each window of a text.

A window's anchor is its q-gram with the minimum hash. It depends only on the window's bytes, so
identical windows have the same anchor wherever they occur, and adjacent windows usually share one.
A hash collision only groups unrelated windows together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlake.llm.arrays import flatten_bytes, run_start_mask

MAX_WINDOW = 1 << 15

_POSITION_BITS = 17
_WINDOWS_PER_BATCH = 1 << 16
# Periodic text has a single anchor throughout, so cap segments at about this many windows.
_WINDOWS_PER_SEGMENT = 1024
_HASH_BASE = 0x9E3779B97F4A7C15


def split_into_anchored_segments(
    texts: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    """Split ``(source, data)`` rows into overlapping segments whose windows share an anchor.

    Every window belongs to exactly one segment. Returns ``source``, the segment's ``start`` and
    ``size`` in bytes, its ``anchor``, and ``places``, the number of positions at which its windows
    selected that anchor.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _AnchorScanner(window_size, gram_size)
        for batch in batches:
            data, offsets = flatten_bytes(batch["data"])
            chunk_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH)
            if segments := [
                scanner.stretches(data, offsets, start) for start in chunk_starts
            ]:
                rows, *columns = map(np.concatenate, zip(*segments))
                names = ["source", "start", "size", "anchor", "places"]
                yield pa.record_batch([batch["source"].take(rows), *columns], names)

    source_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, start long, size long, anchor long, places long"
    return texts.select("source", "data").mapInArrow(scan_batches, schema)


class _AnchorScanner:
    def __init__(self, window_size: int, gram_size: int):
        self._window, self._gram = window_size, gram_size
        buffer_size = _WINDOWS_PER_BATCH + window_size
        self._powers = np.cumprod(np.full(buffer_size + 1, _HASH_BASE, np.uint64))[1:]
        self._inverses = np.cumprod(
            np.full(buffer_size, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )
        self._positions = np.arange(buffer_size, dtype=np.uint64)

    def stretches(
        self, data: np.ndarray, offsets: np.ndarray, base: int
    ) -> list[np.ndarray]:
        """Compute the segments for one chunk of the concatenated texts, starting at byte ``base``.

        Returns arrays of row indices, starts, sizes, anchors and anchor position counts.
        """
        hashes = self._gram_hashes(
            data[base : base + _WINDOWS_PER_BATCH + self._window - 1]
        )
        min_positions = self._least_positions(hashes)
        is_boundary = run_start_mask(min_positions)
        low, high = np.searchsorted(
            offsets, [base, base + len(min_positions) + self._window]
        )
        bounds = (
            np.concatenate([offsets[low:high], offsets[low:high] - self._window + 1])
            - base
        )
        is_boundary[bounds[(bounds >= 0) & (bounds < len(min_positions))]] = True

        starts = np.flatnonzero(is_boundary)
        anchors = hashes[min_positions[starts]]
        n_windows = np.diff(starts, append=len(min_positions))
        rows = np.searchsorted(offsets, starts + base, "right") - 1
        in_bounds = starts + base + self._window <= offsets[rows + 1]
        rows = rows[in_bounds]
        anchors = anchors[in_bounds]
        n_windows = n_windows[in_bounds]
        starts = starts[in_bounds] + base - offsets[rows]

        is_new_segment = (
            run_start_mask(rows)
            | run_start_mask(anchors)
            | run_start_mask(starts // _WINDOWS_PER_SEGMENT)
        )
        first_idx = np.flatnonzero(is_new_segment)
        sizes = np.add.reduceat(n_windows, first_idx) + self._window - 1
        n_positions = np.diff(first_idx, append=len(rows))
        return [
            rows[first_idx],
            starts[first_idx],
            sizes,
            anchors[first_idx].view(np.int64),
            n_positions,
        ]

    def _gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial hash of every q-gram using prefix sums modulo 2**64."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        gram_sums = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        return gram_sums * self._inverses[: len(gram_sums)]

    def _least_positions(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimum-hash q-gram, taking the leftmost on ties."""
        minima = (hashes >> _POSITION_BITS << _POSITION_BITS) | self._positions[
            : len(hashes)
        ]
        covered = 1
        grams_per_window = self._window - self._gram + 1
        while covered < grams_per_window:
            step = min(covered, grams_per_window - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima & np.uint64((1 << _POSITION_BITS) - 1)
