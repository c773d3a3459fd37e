"""Byte-level BPE as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. So a string is encoded by
encoding its halves and joining them, and a join re-encodes only a window around the seam. It can
stop there because a sequence of tokens is the encoding of its bytes exactly if every two neighbours
are the encoding of theirs (Berglund and van der Merwe, 2023): the first merge across any seam of
the whole would also happen between those two alone. Halves recur far more often than words do, so
each level of the tree is worked out for a whole batch at once, and for each distinct string once.

Inside a task, an encoding is an array of *marks*, one per byte: the id of the token that starts
there, or -1 inside a token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_ranges,
    split_bytes,
)
from postlake.llm.merges import INSIDE_TOKEN, MARK_DTYPE, BpeMerger
from postlake.llm.pieces import piece_offsets

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

_BYTES_PER_BATCH = 2 << 20
_DECODE_LEAF_SIZE = 256


@dataclass(frozen=True)
class Tokenizer:
    """Column expressions for a vocabulary of ranks, which travels to the executors with the tasks.

    Each match of ``pieces.SPLIT_PATTERN`` is encoded separately, and there are no special tokens.
    A null text is empty, bytes that are not UTF-8 count as U+FFFD, and null ids are no ids.
    """

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Read lines of a base64 token and its rank, by default from ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, text: Column | str) -> Column:
        """The token ids of a whole text, as an array of integers."""

        def encode_all(codec: Codec, texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(codec.encode(texts))

        return self._column(encode_all, "array<int>", F.make_valid_utf8(text))

    def count(self, text: Column | str) -> Column:
        """The length of ``encode(text)``; the ids never leave the task."""

        def count_all(codec: Codec, texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(ids.value_lengths() for ids in codec.encode(texts))

        return self._column(count_all, "int", F.make_valid_utf8(text)).cast("long")

    def decode(self, ids: Column | str) -> Column:
        """The bytes that an array of ids stands for; null if it holds a null or unknown id."""

        def decode_all(codec: Codec, lists: pa.Array) -> pa.Array:
            arrays = (
                one.values.to_numpy(False).tolist() if one.is_valid else []
                for one in lists
            )
            return pa.array(map(codec.try_decode, arrays), pa.binary())

        return self._column(decode_all, "binary", ids)

    def _column(self, work: Callable, kind: str, argument: Column | str) -> Column:
        codec = Codec(self.ranks)
        function = F.arrow_udf(lambda batch: work(codec, batch), kind)
        # Otherwise the optimizer copies the call into every expression that uses its result.
        return function.asNondeterministic()(argument)


class Codec:
    """One task's encoder and decoder."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._merger = BpeMerger(ranks)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of each text, a few megabytes at a time.

        No merge crosses from one piece to the next, so between pieces a join only concatenates.
        """
        texts = texts.fill_null("")
        for first, last in iter_chunk_ranges(flatten_bytes(texts)[1], _BYTES_PER_BATCH):
            data, offsets = flatten_bytes(texts[first:last])
            marks = _mark_with_dedup(
                split_bytes(data, piece_offsets(data, offsets)), self._mark_pieces
            )
            cuts = _token_offsets(marks)
            yield pa.ListArray.from_arrays(
                np.searchsorted(cuts, offsets), marks[cuts[:-1]]
            )

    def reduce(self, strings: pa.Array) -> np.ndarray:
        """The marks of some byte strings, end to end, from those of their halves."""
        data, offsets = flatten_bytes(strings)
        starts, stops = offsets[:-1], offsets[1:]
        seams = (starts + stops) // 2
        if not (is_long := seams > starts).any():
            return self._merger.byte_ranks[data]
        halves = split_bytes(
            data, np.append(np.column_stack([starts, seams]), len(data))
        )
        marks = _mark_with_dedup(halves, self.reduce)
        return self.join(data, marks, np.stack([starts, seams, stops])[:, is_long])

    def join(
        self, data: np.ndarray, marks: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Join pairs of encoded neighbours, given as rows of their starts, seams and stops.

        A window over each seam is re-encoded, and each side of it doubles until it is stable.
        """
        cuts, joined = _token_offsets(marks), marks.copy()
        first, seam, last = np.searchsorted(cuts, neighbours)
        low, high = seam - 1, seam + 1
        while len(seam):
            places, window_marks = self._mark_windows(data, cuts[low], cuts[high])
            joined[places] = window_marks
            left, right = low > first, high < last
            left[left] = self._merge_across(data, joined, cuts[low[left]])
            right[right] = self._merge_across(data, joined, cuts[high[right]])
            low = np.maximum(low - left * (seam - low), first)
            high = np.minimum(high + right * (high - seam), last)
            first, low, seam, high, last = np.stack([first, low, seam, high, last])[
                :, left | right
            ]
        return joined

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= _DECODE_LEAF_SIZE:
            return b"".join(map(self._tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def try_decode(self, ids: Sequence[int]) -> bytes | None:
        try:
            return self.decode(ids)
        except KeyError:
            return None

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self._ranks.items()}

    @cached_property
    def _vocabulary(self) -> tuple[pa.Array, pa.Array]:
        return pa.array(iter(self._ranks), pa.large_binary()), pa.array(
            self._ranks.values()
        )

    def _mark_pieces(self, pieces: pa.Array) -> np.ndarray:
        """A piece that is a token stays whole, even if no merges lead to that token."""
        tokens, ranks = self._vocabulary
        whole = (
            ranks.take(pc.index_in(pieces, tokens)).fill_null(INSIDE_TOKEN).to_numpy()
        )
        marks = self.reduce(pieces)
        offsets = flatten_bytes(pieces)[1]
        is_token = whole != INSIDE_TOKEN
        marks[np.repeat(is_token, np.diff(offsets))] = INSIDE_TOKEN
        marks[offsets[:-1][is_token]] = whole[is_token]
        return marks

    def _merge_across(
        self, data: np.ndarray, marks: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Whether the two tokens that meet at each edge would not be parted there on their own."""
        cuts = _token_offsets(marks)
        alone = np.empty_like(marks)
        at = np.searchsorted(cuts, edges)
        places, pair_marks = self._mark_windows(data, cuts[at - 1], cuts[at + 1])
        alone[places] = pair_marks
        return alone[edges] == INSIDE_TOKEN

    def _mark_windows(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The places of all bytes in some windows, and their marks if each window stood alone."""
        offsets = sizes_to_offsets(stops - starts)
        places = np.arange(offsets[-1]) + np.repeat(
            starts - offsets[:-1], stops - starts
        )
        return places, _mark_with_dedup(
            split_bytes(data[places], offsets), self._merger.marks
        )


def _token_offsets(marks: np.ndarray) -> np.ndarray:
    """Where each token starts, and where the last one ends."""
    return np.flatnonzero(np.append(marks != INSIDE_TOKEN, True))


def _mark_with_dedup(
    strings: pa.Array, mark: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """The marks of all strings, end to end, calling ``mark`` on the distinct ones only."""
    encoded = strings.dictionary_encode()
    offsets = flatten_bytes(encoded.dictionary)[1] * MARK_DTYPE.itemsize
    marked = split_bytes(mark(encoded.dictionary), offsets)
    return flatten_bytes(marked.take(encoded.indices))[0].view(MARK_DTYPE)
