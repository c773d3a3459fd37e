"""Standard BPE for windows spanning boundaries: repeatedly merge the lowest-ranked adjacent pair.

Ties go to the leftmost pair. The result is an array of *marks*, one per byte: the id of the token
that starts at that byte, or ``INSIDE_TOKEN``.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from postlake.llm.arrays import flatten_bytes

INSIDE_TOKEN = -1
MARK_DTYPE = np.dtype("<i4")

# Windows up to this size are merged in a vectorised batch, one merge per window per pass. Longer
# windows would need too many passes.
_SHORT_BYTES = 48
_NO_RANK = 2**31 - 1


class BpeMerger:
    """Encodes byte strings independently of each other. Every input byte must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self.byte_ranks = np.array(
            [ranks.get(bytes([n]), _NO_RANK) for n in range(256)], MARK_DTYPE
        )
        rank_by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(rank_by_pair), np.int64)
        self._pair_ranks = np.array([*rank_by_pair.values(), _NO_RANK])

    def marks(self, windows: pa.Array) -> np.ndarray:
        """Encode non-empty byte strings and return their concatenated marks."""
        data, offsets = flatten_bytes(windows)
        marks = self.byte_ranks[data]
        bounds = np.column_stack([offsets[:-1], offsets[1:]])
        is_short = np.diff(offsets) <= _SHORT_BYTES
        self._merge_together(marks, bounds[is_short])
        for start, stop in bounds[~is_short]:
            marks[start:stop] = self._merge_by_queue(data[start:stop].tobytes())
        return marks

    def _merge_together(self, marks: np.ndarray, bounds: np.ndarray) -> None:
        """Apply merges to a batch of windows in place.

        Each token's candidate packs the rank of merging with the next token into the high 32 bits
        and the token's own position into the low 32 bits.
        """
        positions = np.arange(len(marks) + 1)
        no_candidate = _NO_RANK << 32
        start_of = positions - 1
        stop_of = positions + 1
        candidates = np.full(len(positions), no_candidate)

        def update_candidates(boundaries: np.ndarray) -> None:
            starts = start_of[boundaries]
            pair_indices = self._pairs.get_indexer(
                marks[starts].astype(np.int64) << 32 | marks[boundaries]
            )
            candidates[starts] = self._pair_ranks[pair_indices] << 32 | starts

        update_candidates(positions[1:-1])
        candidates[bounds[:, 1] - 1] = no_candidate
        while len(bounds):
            best = np.minimum.reduceat(candidates, bounds.ravel())[::2]
            bounds = bounds[best < no_candidate]
            best = best[best < no_candidate]
            start = best & 0xFFFFFFFF
            boundary = stop_of[start]
            stop = stop_of[boundary]
            marks[start], marks[boundary] = best >> 32, INSIDE_TOKEN
            stop_of[start], start_of[stop] = stop, start
            candidates[start] = candidates[boundary] = no_candidate
            update_candidates(
                np.concatenate([start[start > bounds[:, 0]], stop[stop < bounds[:, 1]]])
            )

    def _merge_by_queue(self, window: bytes) -> list[int]:
        size, ranks = len(window), self._ranks
        marks = [ranks[window[i : i + 1]] for i in range(size)]
        start_of = list(range(-1, size))
        stop_of = list(range(1, size + 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < size:
                start = start_of[boundary]
                stop = stop_of[boundary]
                if (rank := ranks.get(window[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, stop))

        for boundary in range(1, size):
            push_candidate(boundary)
        while heap:
            rank, start, boundary, stop = heapq.heappop(heap)
            if (
                marks[start] != INSIDE_TOKEN
                and stop_of[start] == boundary
                and stop_of[boundary] == stop
            ):
                marks[start], marks[boundary] = rank, INSIDE_TOKEN
                stop_of[start], start_of[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return marks
