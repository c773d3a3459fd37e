"""Task-local suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postlake.llm.arrays import iter_chunk_ranges, run_start_mask

GRAM_BYTES = 8

_SUFFIXES_PER_BATCH = 16_384
_COMPARED_BYTES_PER_BATCH = 1 << 20


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each gets a pointer to its bucket. A
    bucket whose suffixes match up to some offset is refined by sorting on the pointers at that
    offset. Pointers are updated in place, a few buckets at a time, so each refinement reuses the
    results of earlier ones. Singleton buckets are never revisited.
    """
    size = len(data)
    suffix_array = np.arange(size)
    pointers = np.zeros(size + 1, np.int64)

    def refine(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by key and return the indices that still share a bucket."""
        order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][order]
        is_bucket_start = run_start_mask(keys[order])
        pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start) + 1
        return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    unsorted = refine(np.arange(size), _leading_grams(data))
    offset = GRAM_BYTES
    while len(unsorted) and offset < depth:
        buckets = pointers[suffix_array[unsorted]]
        bounds = np.append(np.flatnonzero(run_start_mask(buckets)), len(buckets))
        remaining = []
        for start, stop in iter_chunk_ranges(bounds, _SUFFIXES_PER_BATCH):
            chunk = slice(bounds[start], bounds[stop])
            offset_pointers = pointers[
                np.minimum(suffix_array[unsorted[chunk]] + offset, size)
            ]
            remaining.append(
                refine(unsorted[chunk], (buckets[chunk] << 32) | offset_pointers)
            )
        unsorted = np.concatenate(remaining)
        offset = 2 * offset
    return suffix_array


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start offsets of repeated ``length``-byte substrings in concatenated texts.

    Substrings cannot cross the text boundaries in ``offsets``. Equal substrings are adjacent in
    the suffix array, so only neighbours are compared.
    """
    if len(data) < length:
        return np.zeros(0, np.int64)
    in_bounds = np.arange(len(data)) + length <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    suffixes = build_suffix_array(data, length)
    suffixes = suffixes[in_bounds[suffixes]]
    windows = sliding_window_view(data, length)
    last_bytes = data[suffixes + length - 1]
    candidates = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
    is_repeated = np.zeros(len(data), bool)
    for chunk in np.array_split(
        candidates, 1 + len(candidates) * length // _COMPARED_BYTES_PER_BATCH
    ):
        matches = chunk[
            (windows[suffixes[chunk]] == windows[suffixes[chunk + 1]]).all(axis=1)
        ]
        is_repeated[suffixes[matches]] = is_repeated[suffixes[matches + 1]] = True
    return np.flatnonzero(is_repeated)


def _leading_grams(data: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)
