from collections.abc import Callable, Iterable

import hypothesis
import pytest
from pyspark.sql import DataFrame

# Disable deadlines because Spark's load on the machine makes per-example timings unreliable.
hypothesis.settings.register_profile(
    "steady", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("steady")


@pytest.fixture
def corpus(table) -> Callable[[Iterable], DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from (doc_id, text) pairs."""
    return lambda rows: table("doc_id long, text string", list(rows)).repartition(3)
