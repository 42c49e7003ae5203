"""Count byte-level BPE tokens without materializing token ids.

Each pre-tokenized piece starts as a linked list of bytes. A min-heap selects the lowest-ranked
adjacent pair to merge until no mergeable pairs remain. The token count is the number of bytes minus
the number of merges.
"""

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from lakemart.llm.corpus import text_or_empty
from lakemart.llm.pieces import BoundedCache, PreTokenizer, broadcast_vocabulary
from lakemart.llm.workers import get_or_build_cached

# A tokenizer.json maps these bytes to their own code points, and all others to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

MODEL_OPTIONS = (
    "dropout",
    "ignore_merges",
    "continuing_subword_prefix",
    "end_of_word_suffix",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed from each row's full ``text``.

    Counts match the tokenizers library for a byte-level BPE ``tokenizer.json``, without inserting
    special tokens, truncating or padding. A special token that appears in the text counts as one
    token. Other tokenizer types raise ``ValueError``. Null text is treated as empty and has no
    tokens. Rows are processed independently of their ids, with no shuffle. Existing columns are
    preserved unless they share a name with an output column.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    _check_supported(json.loads(vocabulary.value))

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = get_or_build_cached(_build_token_counter, vocabulary.value)
        for texts in batches:
            yield pa.array(counter.counts(texts), pa.int64())

    text = text_or_empty()
    return docs.withColumns(
        {
            "n_bytes": octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(make_valid_utf8(text)),
        }
    )


class TokenCounter:
    """Count tokens using a tokenizer's merge ranks, caching the count for each piece."""

    def __init__(self, tokenizer: dict) -> None:
        non_printable_bytes = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        to_latin1 = {
            0x100 + offset: byte for offset, byte in enumerate(non_printable_bytes)
        }
        self._ranks: dict[tuple[str, str], int] = {}
        for rank, merge in enumerate(tokenizer["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[left.translate(to_latin1), right.translate(to_latin1)] = rank

        added_tokens = sorted(
            (token["content"] for token in tokenizer.get("added_tokens", [])), key=len
        )
        self._added = regex.compile(
            "|".join(map(regex.escape, reversed(added_tokens))) or "(?!)"
        )
        self._splitter = PreTokenizer()
        self._known = BoundedCache(self.count_piece)

    def counts(self, texts: pa.Array) -> Iterator[int]:
        for text, pattern in self._splitter.patterns(texts):
            segments = self._added.split(text)
            total = len(segments) - 1
            for segment in segments:
                total += sum(
                    map(
                        self._known.__getitem__,
                        pattern.findall(segment, concurrent=False),
                    )
                )
            yield total

    def count_piece(self, piece: str) -> int:
        """Count the tokens in one piece in O(n log n). Pairs of equal rank merge left to right."""
        symbols: list[str | None] = list(piece.encode().decode("latin-1"))
        n_bytes, get_rank = len(symbols), self._ranks.get
        pair_ranks = map(get_rank, zip(symbols, symbols[1:]))
        heap = [
            (rank, index) for index, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapify(heap)
        # One None sentinel terminates both ends of the list, since index -1 wraps around to it.
        symbols.append(None)
        prev_indices = list(range(-1, n_bytes))
        next_indices = list(range(1, n_bytes + 2))

        n_merges = 0
        while heap:
            rank, left = heappop(heap)
            right = next_indices[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            symbols[right] = None
            prev_index = prev_indices[left]
            next_index = next_indices[right]
            next_indices[left], prev_indices[next_index] = next_index, left
            n_merges += 1
            if (rank := get_rank((symbols[prev_index], merged))) is not None:
                heappush(heap, (rank, prev_index))
            if (rank := get_rank((merged, symbols[next_index]))) is not None:
                heappush(heap, (rank, left))
        return n_bytes - n_merges


def _build_token_counter(tokenizer_json: bytes) -> TokenCounter:
    return TokenCounter(json.loads(tokenizer_json))


def _check_supported(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer.get("pre_tokenizer") or {}
    added_tokens = tokenizer.get("added_tokens", [])
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or tokenizer.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, MODEL_OPTIONS))
        or any(
            token.get(option)
            for token in added_tokens
            for option in ADDED_TOKEN_OPTIONS
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
