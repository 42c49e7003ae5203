"""Type inference for tables without a declared schema."""

import sys
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, btrim, count, length, lit, regexp_replace, when

from lakemart.functions.casts import is_integer, to_integer, to_number
from lakemart.functions.text import quoted, strip

# Limits on significant digits and integer magnitude for a lossless round trip through a double.
DOUBLE_DIGITS = 15
MAX_SAFE_INTEGER = 2**53 - 1
SMALLEST_NORMAL_DOUBLE = sys.float_info.min

BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")


def with_inferred_types(df: DataFrame, skip: Collection[str] = ()) -> DataFrame:
    """Cast each string column to boolean, bigint or double where the cast is lossless.

    All values are checked in a single scan. Nulls never widen a type. A column remains a string
    if any value has leading zeros (e.g. IDs and zip codes) or exceeds numeric precision or range.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in skip
    ]
    if not string_cols:
        return df
    parsers = (_as_boolean, _as_integer, _as_double)
    counts_by_column = df.select(
        [
            array(count(quoted(name)), *(count(parser(name)) for parser in parsers))
            for name in string_cols
        ]
    ).first()
    for name, (non_null_count, *parsed_counts) in zip(
        string_cols, counts_by_column, strict=True
    ):
        if non_null_count and non_null_count in parsed_counts:
            df = df.withColumn(name, parsers[parsed_counts.index(non_null_count)](name))
    return df


def _as_boolean(name: str) -> Column:
    return when(strip(name).isin(*BOOLEAN_TOKENS), strip(name).try_cast("boolean"))


def _as_integer(name: str) -> Column:
    return when(~_has_leading_zero(name), to_integer(name))


def _as_double(name: str) -> Column:
    number = to_number(name)
    digits = _significant_digits(strip(name))
    in_range = F.abs(number).between(SMALLEST_NORMAL_DOUBLE, sys.float_info.max) | (
        digits == ""
    )
    preserves_precision = when(
        is_integer(name), F.abs(number) <= MAX_SAFE_INTEGER
    ).otherwise(
        (length(digits) <= DOUBLE_DIGITS)
        | (digits == _significant_digits(number.cast("string")))
    )
    return when(~_has_leading_zero(name) & in_range & preserves_precision, number)


def _has_leading_zero(name: str) -> Column:
    return strip(name).rlike(r"\A[+-]?0\d")


def _significant_digits(number: Column) -> Column:
    return btrim(regexp_replace(number, r"[eE].*|\D", ""), lit("0"))
