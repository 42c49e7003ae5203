"""Pre-tokenization: split texts into the pieces that byte-level tokenizers encode independently."""

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession

from lakemart.llm.workers import prepare_workers
from lakemart.sources.location import Location

# The split pattern of byte-level vocabularies: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16, as hex code points. The regex package supports them,
# but tiktoken and tokenizers do not yet, and split them off as symbols.
RECENT_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

MAX_VOCABULARY_BYTES = 64 * 1024 * 1024

# Limit each worker's piece cache to about 60 MB. These limits do not affect results.
MAX_CACHE_ENTRIES = 400_000
MAX_CACHE_KEY_LENGTH = 40


class BoundedCache[K, V](dict[K, V]):
    """Memoizes a function for short keys. The cache is cleared when it is full."""

    def __init__(self, compute: Callable[[K], V]) -> None:
        self._compute = compute

    def __missing__(self, key: K) -> V:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PreTokenizer:
    """Finds the matches of a split pattern, with letters and digits as of Unicode 16."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        recent_class = _recent_unicode_class(r"\U{:08X}")
        unicode16_pattern = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{recent_class}]", pattern
        )
        self._usual = regex.compile(pattern)
        self._careful = regex.compile(unicode16_pattern, regex.V1)

    def patterns(self, texts: pa.Array) -> Iterator[tuple[str, regex.Pattern]]:
        """Yield each text with its split pattern. Few texts need the slower Unicode 16 pattern."""
        recent_mask = pc.match_substring_regex(
            texts, _recent_unicode_class(r"\x{{{:X}}}")
        ).to_pylist()
        for text, has_recent_chars in zip(texts, recent_mask):
            yield text.as_py(), self._careful if has_recent_chars else self._usual


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file to the executors. A path without a scheme is driver-local."""
    file = Location(spark, path if "://" in path else f"file://{os.path.abspath(path)}")
    content = file.first_bytes(MAX_VOCABULARY_BYTES + 1)
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    prepare_workers(spark)
    return spark.sparkContext.broadcast(content)


def _recent_unicode_class(escape_format: str) -> str:
    ranges = regex.sub(
        r"\w+",
        lambda match: escape_format.format(int(match[0], 16)),
        RECENT_UNICODE_RANGES,
    )
    return f"[{''.join(ranges.split())}]"
