"""Tokenizer, URL rule and source mixing settings for the corpus jobs."""

from pyspark.sql import DataFrame

from lakemart.llm.mixing import SourceMix, cyclic_weights

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 1024

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

SOURCE_WEIGHTS = (5, 2, 1)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def plan_mix(sizes: DataFrame) -> SourceMix:
    """Plan the source mix using the configured weights, budget ratio and epoch limit."""
    return SourceMix.plan(
        sizes, cyclic_weights(SOURCE_WEIGHTS), BUDGET_RATIO, MAX_EPOCHS
    )
