"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes separately.

The pieces are the matches of ``SPLIT_PATTERN``. Each piece boundary depends only on a few
neighbouring characters, so boundary detection is vectorised over whole character arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlake.llm.arrays import run_start_mask

# Contractions, then letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_LETTER, _NUMBER, _SPACE = 1, 2, 3


def piece_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the pieces' byte offsets in concatenated UTF-8 texts delimited by ``offsets``."""
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    is_text_boundary = np.zeros(len(byte_offsets), bool)
    is_text_boundary[np.searchsorted(byte_offsets, offsets)] = True

    char_classes = _classify_code_points(code_points)
    is_start = np.append(run_start_mask(char_classes), True) | is_text_boundary
    # Split off the last whitespace character before other text. A plain space prefixes that text.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + distance]]
            matches = matches[code_points[matches + distance] == ord(letter)]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
    return byte_offsets[is_start]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Return each code point's character class (0 for other), looking up only distinct values."""
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    chars = pa.array(map(chr, distinct), pa.string())
    masks = {
        _LETTER: pc.utf8_is_alpha(chars),
        _NUMBER: pc.utf8_is_numeric(chars),
        _SPACE: pc.match_substring_regex(chars, _WHITESPACE_PATTERN),
    }
    lookup[distinct] = np.select(
        [np.asarray(mask) for mask in masks.values()], list(masks)
    )
    return lookup[code_points]
