"""Vector arithmetic on ``array<double>`` columns, and conversion to and from ``[x,y,...]`` text.

Most functions take column names because they reference their input more than once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlake.functions.cells import DECIMAL_NUMBER

DEFAULT_DIMENSIONS = 32

_PLAIN_NUMBER = r"-?+\d\.\d++"
_NUMBER_LIST = rf"^\s*+{DECIMAL_NUMBER}\s*+(?:,\s*+{DECIMAL_NUMBER}\s*+)*+\z"


def dot(left: str, right: str) -> Column:
    """Compute the dot product. A dimension mismatch raises an error instead of returning null."""
    return F.expr(
        f"""
        IF(array_size({left}) != array_size({right}),
           raise_error('vectors differ in length; were they made by the same model?'),
           aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, xy) -> total + xy))"""
    )


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.expr(f"sqrt(aggregate({vector}, 0D, (squares, x) -> squares + x * x))")


def l2_normalize(vector: str) -> Column:
    """Scale the vector to unit length. A zero vector stays zero."""
    return F.expr(
        f"""
        aggregate({vector}, 0D, (squares, x) -> squares + x * x,
                  squares -> transform({vector}, x -> IF(squares = 0, 0D, x / sqrt(squares))))"""
    )


def is_nonzero(vector: Column | str) -> Column:
    return F.exists(vector, lambda x: x != 0)


def sum_vectors(vector: str, dimensions: int, weight: str = "1") -> Column:
    """Aggregate vectors into a weighted element-wise sum, ignoring nulls and missing elements.

    Using one built-in sum per dimension preserves code generation and map-side combining.
    """
    sums = (
        f"coalesce(sum({weight} * get({vector}, {i})), 0)" for i in range(dimensions)
    )
    return F.expr(f"array({', '.join(sums)})")


def round_vector(vector: str) -> Column:
    """Round each element to six decimal places, matching the text format."""
    return F.expr(f"transform({vector}, x -> rint(x * 1e6) / 1e6 + 0D)")


def to_text(vector: str) -> Column:
    """Format as ``[x,y,...]`` with six decimals (ties to even), without exponents, spaces or -0."""
    millionths = "CAST(CAST(rint(x * 1e6) AS BIGINT) AS DECIMAL(19, 0))"
    elements = f"transform({vector}, x -> CAST({millionths} * 0.000001 AS STRING))"
    return F.expr(f"concat('[', array_join({elements}, ','), ']')")


def from_text(text: str) -> Column:
    """Parse a vector from text. Use :func:`text_status` to validate the input."""
    return F.expr(_parse_vector_sql(text))


def text_status(text: str, dimensions: int) -> Column:
    """Classify vector text as ``blank``, ``malformed``, ``wrong_length`` or ``ok``.

    Brackets and whitespace are optional. A fast path accepts the canonical format in one scan, so
    the remaining checks only run on other input.
    """
    canonical_pattern = (
        rf"^\[{_PLAIN_NUMBER}(?:,{_PLAIN_NUMBER}){{{dimensions - 1}}}+\]\z"
    )
    unbracketed = rf"regexp_replace({text}, r'(?s)^\s*+\[(.*)\]\s*+\z', '$1')"
    return F.expr(rf"""
        CASE WHEN {text} RLIKE r'{canonical_pattern}' THEN 'ok'
             WHEN {text} IS NULL OR {text} RLIKE r'^\s*+(?:\[\s*+\]\s*+)?\z' THEN 'blank'
             WHEN {unbracketed} NOT RLIKE r'{_NUMBER_LIST}'
                  OR arrays_overlap({_parse_vector_sql(text)}, array(double('inf'), double('-inf')))
             THEN 'malformed'
             WHEN size(split({text}, ',')) != {dimensions} THEN 'wrong_length'
             ELSE 'ok' END""")


def _parse_vector_sql(text: str) -> str:
    return f"try_cast(split(replace(replace({text}, '['), ']'), ',') AS ARRAY<DOUBLE>)"
