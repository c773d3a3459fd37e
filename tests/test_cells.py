from datetime import datetime, timedelta, timezone

import pytest

from postlake.functions import cells
from postlake.session import setting
from tests.support import frame, rows

TIMESTAMP_CASES = {
    "2024-01-02": datetime(2024, 1, 2),
    " 2024-01-02 03:04 ": datetime(2024, 1, 2, 3, 4),
    "2024-01-02T03:04:05Z": datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02 03:04:05.25": datetime(2024, 1, 2, 3, 4, 5, 250_000),
    "2024-01-01T01:00:00+05:30": datetime(2023, 12, 31, 19, 30),
    "2024-01-01 23:45:00-00:30": datetime(2024, 1, 2, 0, 15),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    **dict.fromkeys(
        ["1700000000", "2024", "12:30:00", "2023-02-29", "2024-01-02 24:00", "", "NA"]
    ),
    **dict.fromkeys(
        ["2024-1-2", "\t2024-01-02", "2024-01-02\n", "0000-01-01", "٢٠٢٤-01-02"]
    ),
    **dict.fromkeys(
        ["2024-01-02 03:04:05.1234567", "2024-01-02 03:04:05+25:00", "2024-01-02T"]
    ),
}
INTEGER_CASES = {
    **{
        "12": 12,
        " +012 ": 12,
        "12.0": 12,
        "12.5": 13,
        "-12.5": -13,
        "1.2e3": 1200,
        ".5": 1,
    },
    **{
        "2147483647.4": 2**31 - 1,
        "-2147483648": -(2**31),
        "1e-999999999": 0,
        "0e999999999": 0,
    },
    **{"0.49999999999999999999": 0, "0" * 60 + "7": 7, "1." + "0" * 60: 1},
    **dict.fromkeys(
        ["2147483647.5", "3000000000", "1e999999999", "1,204", "1.2k", "1d", "0x1F"]
    ),
    **dict.fromkeys(["", "nan", "Infinity", "\t1", "1\n", "١٢", "1 2", "-", "e3"]),
}


@pytest.fixture(
    params=[("UTC", "true"), ("America/New_York", "false")], ids=["utc", "new_york"]
)
def any_session(request, spark):
    time_zone, ansi_enabled = request.param
    with setting(
        spark,
        {
            "spark.sql.session.timeZone": time_zone,
            "spark.sql.ansi.enabled": ansi_enabled,
        },
    ):
        yield spark


def evaluate_expression(spark, expression, texts):
    df = frame(spark, [(text,) for text in texts], "cell string")
    return dict(rows(df.select("cell", expression.alias("value"))))


def test_lenient_timestamp_parses_iso_or_returns_null(any_session):
    assert (
        evaluate_expression(
            any_session, cells.lenient_timestamp("cell"), TIMESTAMP_CASES
        )
        == TIMESTAMP_CASES
    )


def test_lenient_integer_rounds_half_away_from_zero_or_returns_null(any_session):
    assert (
        evaluate_expression(any_session, cells.lenient_integer("cell"), INTEGER_CASES)
        == INTEGER_CASES
    )


def test_run_id_uses_utc_timestamp(any_session):
    run_time = datetime(2024, 3, 10, 4, 30, 5, 999, timezone(timedelta(hours=2)))
    run_id = cells.build_run_id("run", cells.utc_timestamp_literal(run_time))
    assert evaluate_expression(any_session, run_id, ["x"]) == {
        "x": "run_20240310_023005"
    }


def test_missing_markers_match_whole_cells_exactly(spark):
    non_markers = [" N/A ", "none", "NAN", " "]
    actual = evaluate_expression(
        spark, cells.null_if_missing("cell"), [*cells.MISSING_MARKERS, *non_markers]
    )
    assert {value for value in actual.values() if value is not None} == set(non_markers)


def test_strips_only_leading_and_trailing_unicode_whitespace(spark):
    cases = {"\u3000\t a\n b\xa0\u2028": "a\n b", "\u200ba": "\u200ba", "\x85": ""}
    assert evaluate_expression(spark, cells.strip_whitespace("cell"), cases) == cases
