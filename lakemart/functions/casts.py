"""Safe casts from raw strings to numbers and timestamps. Invalid values become null, not errors.

Spark's casts are too lenient for dirty data: they parse ``1d`` as 1.0, ``NaN`` as a value that
propagates through every sum, and ``2021`` as a timestamp. Each cast here is guarded by a regex,
which also avoids the cost of an exception for every invalid value. A fast path matches common,
unpadded values first, which halves the cost of casting a table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.catalog import ColumnType
from lakemart.functions.text import quoted, strip, strip_sql

_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?"
_COMMON_TIMESTAMP_PATTERN = r"20\d\d-\d\d-\d\d \d\d:\d\d:\d\d"

# Restrict years to 1678-2261, the range that all dataframe and BI tools support. This excludes
# sentinel dates such as 0001-01-01 and 9999-12-31.
_YEAR_RANGE_LOOKAHEAD = r"(?=2[01]|22[0-5]|226[01]|1[7-9]|16[89]|167[89])"

# Non-ISO date formats in order of preference, as (regex, replacement that produces ISO).
DATE_LAYOUTS = {
    "MM/DD/YYYY": (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"),
    "DD/MM/YYYY": (r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"),
    "YYYY/MM/DD": (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3"),
}


def is_integer(name: str) -> Column:
    """Check whether the trimmed string consists of an optional sign followed by digits."""
    return strip(name).rlike(rf"\A{_INTEGER_PATTERN}\z")


def is_number(name: str) -> Column:
    """Check whether :func:`to_number` can parse the string."""
    return strip(name).rlike(rf"\A{_NUMBER_PATTERN}\z")


def to_integer(name: str) -> Column:
    """Cast optionally signed digits to bigint without precision loss; null on overflow."""
    return _guarded_cast(
        name, "bigint", usual=_INTEGER_PATTERN, allowed=_INTEGER_PATTERN
    )


def to_number(name: str) -> Column:
    """Cast a numeric string with an optional sign, decimal point and exponent to double."""
    return _guarded_cast(name, "double", usual=_NUMBER_PATTERN, allowed=_NUMBER_PATTERN)


def to_whole(name: str) -> Column:
    """Cast an integer-valued number to bigint: ``3.0`` becomes 3 and ``2.5`` becomes null."""
    double_sql = f"try_cast({strip_sql(name)} AS double)"
    return F.expr(
        f"""CASE WHEN {_full_match_sql(quoted(name), _INTEGER_PATTERN)} THEN try_cast({quoted(name)} AS bigint)
                 WHEN {_full_match_sql(strip_sql(name), _NUMBER_PATTERN)} AND {double_sql} % 1 = 0
                     THEN try_cast({double_sql} AS bigint) END"""
    )


def to_time(name: str) -> Column:
    """Parse an ISO date with an optional time component as ``timestamp_ntz``."""
    return _guarded_cast(
        name,
        "timestamp_ntz",
        usual=_COMMON_TIMESTAMP_PATTERN,
        allowed=_YEAR_RANGE_LOOKAHEAD + _TIMESTAMP_PATTERN,
    )


def to_time_with_layout(name: str, layout: str) -> Column:
    """Parse like :func:`to_time`, using a :data:`DATE_LAYOUTS` format. ISO dates become null."""
    if layout not in DATE_LAYOUTS:
        raise ValueError(
            f"Unknown date layout {layout}; choose from {', '.join(DATE_LAYOUTS)}"
        )
    pattern, replacement = DATE_LAYOUTS[layout]
    iso_sql = rf"regexp_replace({strip_sql(name)}, r'\A{pattern}', '{replacement}')"
    matches_layout = f"contains({quoted(name)}, '/') AND {_full_match_sql(iso_sql, _YEAR_RANGE_LOOKAHEAD + _TIMESTAMP_PATTERN)}"
    return F.expr(
        f"CASE WHEN {matches_layout} THEN try_cast({iso_sql} AS timestamp_ntz) END"
    )


PARSERS_BY_TYPE = {
    ColumnType.TEXT: strip,
    ColumnType.NUMBER: to_number,
    ColumnType.WHOLE: to_whole,
    ColumnType.TIME: to_time,
}


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def _guarded_cast(name: str, data_type: str, usual: str, allowed: str) -> Column:
    when_clauses = (
        f"WHEN {_full_match_sql(expr, pattern)} THEN try_cast({expr} AS {data_type})"
        for expr, pattern in ((quoted(name), usual), (strip_sql(name), allowed))
    )
    return F.expr(f"CASE {' '.join(when_clauses)} END")
