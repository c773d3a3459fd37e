import random
import sys

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from postlake.functions import vectors
from postlake.operators.encoders import TokenEncoder
from postlake.schemas import INPUT_SCHEMAS
from tests.support import assert_same_rows, collect_as_dict, frame, rows


def make_token_encoder(spark, **weights):
    return TokenEncoder(frame(spark, weights.items(), INPUT_SCHEMAS["token_vectors"]))


def test_to_text_rounds_half_even_to_six_decimals_without_negative_zero(spark):
    df = frame(
        spark, [([0.6, -1.0, 0.0078125, 0.0234375, -1e-9, 1e-6],)], "v array<double>"
    )
    expected = "[0.600000,-1.000000,0.007812,0.023438,0.000000,0.000001]"
    assert rows(df.select(vectors.to_text("v"))) == [(expected,)]


def test_text_serialization_round_trip(spark):
    rng = random.Random(0)
    df = frame(spark, [([rng.uniform(-1, 1) for _ in range(500)],)], "v array<double>")
    serialized_df = df.withColumn("text", vectors.to_text("v"))
    [(original, rounded, parsed)] = rows(
        serialized_df, "v", vectors.round_vector("v"), vectors.from_text("text")
    )
    assert parsed == rounded == [float(f"{x:.6f}") for x in original]


def test_validates_and_parses_vector_strings(spark):
    expected_statuses = {
        **dict.fromkeys([None, "", " \t\n", "[]", " [ ] "], "blank"),
        **dict.fromkeys(
            ["[0.5,-0.5]", "0.6,0.8", "\x0b[ 1e-3 ,\n+2. ]\x0c", "[0,.0]"], "ok"
        ),
        **dict.fromkeys(["[1.0]", "[1.0,2.0,3.0]", "1," * 5000 + "1"], "wrong_length"),
        **dict.fromkeys(["[", "[1,2", "1,2]", "[[1,2]]", "[1,]"], "malformed"),
        **dict.fromkeys(["[nan,1]", "[1e999,1]"], "malformed"),
        **dict.fromkeys(
            ["[1 2]", "[1d,2]", "[١,2]", "\xa0[1,2]", "9" * 400], "malformed"
        ),
    }
    df = frame(spark, [(text,) for text in expected_statuses], "text string")
    validated_df = df.withColumn("status", vectors.text_status("text", 2))
    assert collect_as_dict(validated_df, "text", "status") == expected_statuses
    parsed_vectors = rows(
        validated_df.filter("status = 'ok'"), vectors.from_text("text")
    )
    assert parsed_vectors == [([0, 0],), ([0.001, 2],), ([0.5, -0.5],), ([0.6, 0.8],)]


def test_token_encoder_counts_every_occurrence_and_keeps_empty_texts(
    spark, either_join
):
    encoder = make_token_encoder(spark, up=[1.5, 0.0], down=[-1.5, 0.0], the=[0.0, 4.0])
    texts = list(enumerate(["UP the up zzqx", "up down", None, "ups"]))
    encoded_df = encoder.encode(
        frame(spark, texts, "n int, text string"), F.col("text"), "n"
    )
    zero_vector = [0.0, 0.0]
    assert_same_rows(
        rows(encoded_df),
        [
            (0, 3, [0.6, 0.8]),
            (1, 2, zero_vector),
            (2, 0, zero_vector),
            (3, 0, zero_vector),
        ],
    )


def test_token_encoder_rejects_inconsistent_dimensions(spark):
    with pytest.raises(ValueError, match="same length"):
        make_token_encoder(spark, a=[1.0], b=[1.0, 2.0])
