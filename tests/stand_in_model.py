"""A stub sentence embedding model, since tests cannot assume a pretrained one is installed.

The stub is NOT a transformer. It is the ``token_vectors`` table, rotated into 384 dimensions and
saved as an ONNX model directory. Everything else uses the production code path: the directory is
distributed to the executors, texts are tokenised and windowed, and onnxruntime runs in batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from postlake.sources.tables import read_table

DIMENSIONS = 384
SPECIAL_TOKENS = ["[UNK]", "[CLS]", "[SEP]"]

# ONNX TensorProto.DataType enum values.
_FLOAT, _INT64 = 1, 7


def _build_onnx_model(weights: np.ndarray, rotation: np.ndarray) -> bytes:
    """Serialize ``weights[input_ids] @ rotation`` to ONNX from protobuf ``(tag, value)`` pairs."""

    def encode_tensor(name: str, matrix: np.ndarray) -> bytes:
        dims = ((1, size) for size in matrix.shape)
        return _encode_message(
            *dims, (2, _FLOAT), (8, name), (9, matrix.astype("<f4").tobytes())
        )

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "looked_up"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "looked_up"), (1, "rotation"), (2, "hidden"), (4, "MatMul")
            ),
        ),
        (2, "stand_in"),
        (5, encode_tensor("weights", weights)),
        (5, encode_tensor("rotation", rotation)),
        (11, encode_value_info("input_ids", _INT64)),
        (11, encode_value_info("attention_mask", _INT64)),
        (12, encode_value_info("hidden", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for tag, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(tag << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(tag << 3 | 2) + _encode_varint(len(payload)) + payload
            )
    return encoded


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )
