"""Reference SQL definitions of the Spark jobs.

Each package stores its definitions in its ``sql`` folder. They use the DuckDB dialect and are
written for clarity rather than scale. They query the ``bronze_<source>`` and ``csv_records``
views, and the tests compare the Spark output against their results. A ``{{ name }}`` placeholder
expands to the named file's SQL in parentheses.
"""

import re
from functools import cache
from pathlib import Path


@cache
def definition_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by definition name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_definition(name: str) -> str:
    """Load a definition as a self-contained SQL statement."""
    return expand_definitions(definition_files()[name].read_text(encoding="utf-8"))


def expand_definitions(sql: str) -> str:
    """Recursively replace each ``{{ name }}`` placeholder with the named definition."""
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{load_definition(match[1])})", sql
    )
