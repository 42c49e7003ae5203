"""String cleaning, normalisation and tokenisation."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf

# All Unicode whitespace characters. Spark's built-in trim removes only the ASCII space.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_ESCAPED_WHITESPACE = "".join(f"\\u{ord(character):04x}" for character in WHITESPACE)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def strip_sql(name: str) -> str:
    """Return the SQL equivalent of :func:`strip`, for use inside a larger expression."""
    return f"btrim({quoted(name)}, '{_ESCAPED_WHITESPACE}')"


def strip(name: str) -> Column:
    """Trim leading and trailing whitespace, preserving case. Blank strings become empty."""
    # btrim is slow, so skip it for values that start and end with a visible ASCII character.
    column = quoted(name)
    last_byte = f"substr(binary({quoted(name)}), -1)"
    is_trimmed = f"{column} >= '!' AND {column} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    return expr(f"if({is_trimmed}, {column}, {strip_sql(name)})")


def fold(name: str) -> Column:
    """Normalise text for comparison: apply NFD decomposition, strip accents and lowercase.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct
    values to limit the overhead.
    """

    @pandas_udf("string")
    def normalise_text(texts: pd.Series) -> pd.Series:
        def strip_accents_and_lower(text: str) -> str:
            decomposed = unicodedata.normalize("NFD", text)
            return "".join(
                char for char in decomposed if unicodedata.category(char) != "Mn"
            ).lower()

        return texts.map(strip_accents_and_lower, na_action="ignore")

    return normalise_text(quoted(name))


def words(*names: str) -> Column:
    """Tokenise the columns into lowercase words in any Unicode script, skipping nulls."""
    text_sql = f"lower(concat_ws(' ', {', '.join(map(quoted, names))}))"
    return expr(rf"regexp_extract_all({text_sql}, r'[\p{{L}}\p{{M}}\p{{N}}]+', 0)")
