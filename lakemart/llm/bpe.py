"""Byte-level BPE encoding, using longest-match backtracking, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: merging the pair's bytes yields the same two tokens (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). The encoder therefore never runs merges over a text. It
takes the longest token at each position, tries shorter ones while the pair is incompatible, and
backtracks when none is compatible. Only one valid sequence leads to any position, so each position
is visited at most once and encoding takes linear time.
"""

import base64
import struct
from collections.abc import Iterator
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from lakemart.llm.corpus import text_or_empty, make_unique_column_name
from lakemart.llm.pieces import (
    SPLIT_PATTERN,
    BoundedCache,
    PreTokenizer,
    broadcast_vocabulary,
)
from lakemart.llm.words import counts_to_offsets
from lakemart.llm.workers import (
    get_or_build_cached,
    list_array,
    packed_array,
    iter_chunk_bounds,
    unpack,
)

TOKEN_ID_DTYPE = np.dtype("<u4")


def encode(
    docs_df: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and ``n_tokens`` columns.

    The ids match tiktoken's for the same ``.tiktoken`` rank file and split pattern, without
    special tokens. They are returned as an array or, with ``packed``, as binary little-endian
    unsigned 32-bit integers, the format used in training shards. ``round_trip`` also decodes the
    ids into a binary ``decoded`` column in the same pass.

    Null text is treated as empty and yields no tokens. Rows are encoded independently of their
    ``doc_id``, with no shuffle. Other columns are preserved unless an output has the same name.
    """
    vocabulary = broadcast_vocabulary(docs_df.sparkSession, ranks_path)
    output_types = {
        "token_ids": "binary" if packed else "array<int>",
        "n_tokens": "long",
    }
    if round_trip:
        output_types["decoded"] = "binary"

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = get_or_build_cached(_build_codec, vocabulary.value, pattern)
        for texts in batches:
            for start, stop in iter_chunk_bounds(texts):
                packed_ids = codec.encode(texts[start:stop])
                ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
                columns = [
                    packed_ids if packed else list_array(ids.astype(np.int32), offsets),
                    pa.array(np.diff(offsets)),
                    *([codec.decode(ids, offsets)] if round_trip else []),
                ]
                yield pa.StructArray.from_arrays(columns, list(output_types))

    temp_column = make_unique_column_name(docs_df, "encoded")
    encoded_df = docs_df.withColumn(
        temp_column, encode_udf(make_valid_utf8(text_or_empty()))
    )
    return encoded_df.withColumns(
        {name: col(temp_column)[name] for name in output_types}
    ).drop(temp_column)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``token_ids``, packed or not, into a binary ``decoded`` column.

    The output is binary because a slice of ids can end in the middle of a character. Null
    ``token_ids`` decode to empty bytes. An out-of-vocabulary id raises an error.
    """
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, ranks_path)

    @arrow_udf("binary")
    def decode_udf(sequences: pa.Array) -> pa.Array:
        codec = get_or_build_cached(_build_codec, vocabulary.value, SPLIT_PATTERN)
        if not pa.types.is_list(sequences.type):
            return codec.decode(*unpack(sequences.fill_null(b""), TOKEN_ID_DTYPE))
        lengths = sequences.value_lengths().fill_null(0).to_numpy()
        return codec.decode(sequences.flatten().to_numpy(), counts_to_offsets(lengths))

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


class BpeCodec:
    """BPE codec for one vocabulary that caches encoded pieces and token pair compatibility.

    The automaton matches characters, so tokens and pieces are represented as Latin-1 strings,
    which map each byte to the code point of the same value.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        if not all(chr(byte) in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self._spelling = {rank: token for token, rank in self._ranks.items()}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._bytes = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

        self._automaton = ahocorasick.Automaton()
        self._next_shorter: dict[int, int | None] = {}
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
            prefix_ids = (
                self._ranks.get(token[:end]) for end in range(len(token) - 1, 0, -1)
            )
            self._next_shorter[rank] = next(
                (prefix_id for prefix_id in prefix_ids if prefix_id is not None), None
            )
        self._automaton.make_automaton()

        self._splitter = PreTokenizer(pattern)
        self._compatible = BoundedCache(self._stay_apart)
        self._known = BoundedCache(self._packed_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as packed token ids."""
        sequences = (
            b"".join(
                map(self._known.__getitem__, pattern.findall(text, concurrent=False))
            )
            for text, pattern in self._splitter.patterns(texts)
        )
        return pa.array(sequences, pa.binary())

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each range of token ids, delimited by ``offsets``, to bytes."""
        tokens = self._bytes.take(ids)
        if tokens.null_count:
            raise ValueError("A token id is not in the vocabulary")
        content, token_offsets = unpack(tokens)
        return packed_array(content, token_offsets[offsets])

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode one piece as token ids. As in tiktoken, a piece in the vocabulary is not split."""
        piece_text = piece.decode("latin-1")
        if piece_text and piece_text in self._ranks:
            return [self._ranks[piece_text]]
        # Matches are ordered by end position, so the last one at each start is the longest.
        longest_matches: list[int | None] = [None] * (len(piece_text) + 1)
        for end, (end_offset, token) in self._automaton.iter(piece_text):
            longest_matches[end - end_offset] = token

        token_texts = self._spelling
        next_shorter = self._next_shorter
        compatible = self._compatible
        tokens: list[int] = []
        position = 0
        token = longest_matches[0]
        size = len(piece_text)
        while position < size:
            if token is None:
                rejected_token = tokens.pop()
                position -= len(token_texts[rejected_token])
                token = next_shorter[rejected_token]
            elif not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token_texts[token])
                token = longest_matches[position]
            else:
                token = next_shorter[token]
        return tokens

    def _packed_piece(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Return whether rank-ordered merges rebuild both tokens without crossing their boundary."""
        left = self._spelling[pair[0]]
        right = self._spelling[pair[1]]
        get_rank = self._ranks.get
        if left + right in self._ranks:
            return False
        parts = list(left + right)
        boundary = len(left) - 1
        ranks = [
            get_rank(first + second, inf) for first, second in zip(parts, parts[1:])
        ]
        while (min_rank := min(ranks)) < inf:
            index = ranks.index(min_rank)
            if index == boundary:
                return False
            boundary -= index < boundary
            merged = parts[index] = parts[index] + parts.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = get_rank(parts[index - 1] + merged, inf)
            if index < len(ranks):
                ranks[index] = get_rank(merged + parts[index + 1], inf)
        return len(parts) == 2


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file in which each line holds a Base64 token, a space and its rank."""
    lines = (line.rpartition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}


def _build_codec(rank_file: bytes, pattern: str) -> BpeCodec:
    return BpeCodec(read_ranks(rank_file), pattern)
