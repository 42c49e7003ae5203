"""Column expressions for parsing individual CSV records with an unknown number of fields.

``from_csv`` requires a schema and does not expose the actual field count, which validation and
schema drift detection need. The regexes never backtrack, so they run in linear time and constant
stack space on input of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from lakemart.functions.text import quoted

# Missing-value markers written by spreadsheets, databases and dataframe libraries.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNCLOSED_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'{_UNCLOSED_QUOTED_FIELD}"'
_FIELD = rf'(?:{_QUOTED_FIELD}|[^",\r\n]*+)'


def _raw_fields_sql(name: str) -> str:
    pattern = rf",({_QUOTED_FIELD}(?=,|\z)|[^,]*+)"
    return f"regexp_extract_all(concat(',', {quoted(name)}), r'{pattern}', 1)"


def is_well_formed(name: str) -> Column:
    """Check whether every field is either properly quoted or free of quotes and line breaks."""
    return expr(rf"{quoted(name)} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'")


def ends_in_quotes(name: str, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field. Only a field's leading quote opens one."""
    line_sql = f"""concat('"', {quoted(name)})""" if starts_in_quotes else quoted(name)
    pattern = rf'\A(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+{_UNCLOSED_QUOTED_FIELD}\z'
    has_quote = f"""contains({quoted(name)}, '"')"""
    return expr(f"if({has_quote}, {line_sql} RLIKE r'{pattern}', {starts_in_quotes})")


def field_count(name: str) -> Column:
    """Count the fields in a record, including empty fields."""
    return expr(f"size({_raw_fields_sql(name)})")


def fields(name: str) -> Column:
    """Split a record into an array of unquoted, unescaped fields."""
    is_quoted = (
        """length(field) > 1 AND startswith(field, '"') AND endswith(field, '"')"""
    )
    unquoted_sql = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    return expr(
        f"transform({_raw_fields_sql(name)}, field -> if({is_quoted}, {unquoted_sql}, field))"
    )


def defused(name: str) -> Column:
    """Escape the quotes in a malformed record, leaving well-formed records unchanged.

    Otherwise, an unclosed quote would make a CSV reader treat later records as part of its field.
    """
    escaped_sql = (
        f"""concat('"', replace(replace({quoted(name)}, '"', '""'), ',', '","'), '"')"""
    )
    return when(is_well_formed(name), expr(quoted(name))).otherwise(expr(escaped_sql))


def strip_bom(name: str) -> Column:
    """Remove the byte order mark (BOM) that some exporters prepend to the header line."""
    return expr(rf"regexp_replace({quoted(name)}, r'\A\ufeff', '')")


def null_if_token(name: str) -> Column:
    """Replace values that exactly match one of :data:`NULL_TOKENS` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return expr(f"if({quoted(name)} IN ({tokens}), NULL, {quoted(name)})")
