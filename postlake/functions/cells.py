"""Lenient type casting and cleaning of raw string cells."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and scrapers, matched against the whole cell.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DECIMAL_NUMBER = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+"

_SQL_SPECIAL_CHARS = set("'\\$")
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_UTC_TIMESTAMP_PATTERN = (
    rf"^ *{_DATE_PATTERN}(?:[ T]\d\d:\d\d(?:{_SECONDS_PATTERN}Z?)?)? *\z"
)
_OFFSET_TIMESTAMP_PATTERN = (
    rf"^ *{_DATE_PATTERN}[ T]\d\d:\d\d{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN} *\z"
)


def null_if_missing(name: str, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    if not markers:
        return F.col(name)
    # Check the length first to skip the lookup for long strings.
    is_short = (
        f"octet_length({name}) <= {max(len(marker.encode()) for marker in markers)}"
    )
    return F.expr(
        f"IF({is_short} AND {name} IN ({sql_string_literals(markers)}), NULL, {name})"
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return F.expr(f"array({sql_string_literals(values)})")


def string_map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a ``map<string, string>`` literal."""
    return F.map_from_arrays(
        string_array_literal(mapping), string_array_literal(mapping.values())
    )


def sql_string_literals(values: Iterable[str]) -> str:
    """Format values as comma-separated SQL string literals.

    Values containing special characters are hex-encoded to prevent SQL injection.
    """
    return ", ".join(
        (
            f"CAST(X'{value.encode().hex()}' AS STRING)"
            if _SQL_SPECIAL_CHARS & set(value)
            else f"'{value}'"
        )
        for value in values
    )


def strip_whitespace(column: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(column, F.lit(WHITESPACE))


def lenient_timestamp(name: str) -> Column:
    """Parse an ISO date or timestamp to UTC, ignoring the session time zone; null if invalid.

    The format is validated first because Spark's cast also accepts a bare year or time of day.
    """
    return F.expr(f"""
        CASE WHEN {name} RLIKE r'{_UTC_TIMESTAMP_PATTERN}' THEN try_cast({name} AS TIMESTAMP_NTZ)
        WHEN {name} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' THEN
            try_cast(regexp_replace({name}, r'{_UTC_OFFSET_PATTERN}', '') AS TIMESTAMP_NTZ)
            - try_cast(regexp_extract({name}, r'{_UTC_OFFSET_PATTERN}', 0) AS INTERVAL HOUR TO MINUTE)
        END""")


def lenient_integer(name: str) -> Column:
    """Parse a number as a 32-bit int, rounding half away from zero; null if invalid or too large.

    Decimal arithmetic keeps ties exact. The double cast only guards against extreme exponents.
    """
    return F.expr(rf"""
        CASE WHEN {name} RLIKE r'^ *{DECIMAL_NUMBER} *\z' THEN
            CASE WHEN abs(try_cast({name} AS DOUBLE)) < 0.1 THEN 0
                 WHEN abs(try_cast({name} AS DOUBLE)) < 3e9
                 THEN try_cast(try_cast({name} AS DECIMAL(38, 0)) AS INT)
            END
        END""")


def utc_timestamp_literal(run_timestamp: datetime | None = None) -> Column:
    """Return the run timestamp (default: now) as a literal. Naive datetimes are treated as UTC."""
    timestamp = run_timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def build_run_id(prefix: str, run_timestamp: Column) -> Column:
    """Build ``<prefix>_YYYYMMDD_HHMMSS``, using a string cast to bypass the session time zone."""
    digits = F.translate(F.substring(run_timestamp.cast("string"), 1, 19), " -:", "_")
    return F.concat(F.lit(f"{prefix}_"), digits)


def month_start(name: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return F.expr(f"trunc(CAST({name} AS DATE), 'month')")
