"""Vectorized 64-bit hashing of words and word n-grams for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

from lakemart.llm.corpus import ASCII_WHITESPACE
from lakemart.llm.workers import packed_array, unpack

# The 64-bit golden ratio (an odd multiplier) and the SplitMix64 finalizer constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


@dataclass(frozen=True)
class HashedWords:
    """Word hashes for a batch of texts, where text ``i`` spans ``offsets[i]:offsets[i + 1]``.

    Hashes are ASCII case-insensitive. ``starts`` and ``ends`` are UTF-8 byte offsets within each
    word's source text.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = ASCII_WHITESPACE) -> Self:
        """Split non-null texts on any of the given ASCII separators and hash the words."""
        content, bounds = unpack(texts)
        lowered = content.tobytes().lower()
        word_byte_table = bytes(chr(byte) not in separators for byte in range(256))
        is_word_byte = np.frombuffer(lowered.translate(word_byte_table), np.bool_)

        continues_word = np.zeros(len(is_word_byte) + 1, np.bool_)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[bounds] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        hashes = cls._hashed(lowered, starts, ends, separators)
        offsets = np.searchsorted(starts, bounds)
        text_starts = np.repeat(bounds[:-1], np.diff(offsets))
        return cls(hashes, offsets, starts - text_starts, ends - text_starts)

    @staticmethod
    def _hashed(
        text: bytes, starts: np.ndarray, ends: np.ndarray, separators: str
    ) -> np.ndarray:
        word_bytes = np.frombuffer(text.translate(None, separators.encode()), np.uint8)
        encoded = packed_array(
            word_bytes, counts_to_offsets(ends - starts)
        ).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def runs(self, width: int) -> np.ndarray:
        """Hash the ``width``-word n-gram starting at each word, truncated at the end of its text."""
        prefix_sums, scales = self._polynomial
        stops = np.repeat(self.offsets[1:], self.counts)
        stops = np.minimum(np.arange(width, width + len(stops)), stops)
        return splitmix64((prefix_sums[stops] - prefix_sums[:-1]) * scales)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct ``width``-word shingle hashes, sorted as int64, and offsets.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        shingles = self.runs(width).view(np.int64)[
            concat_ranges(self.offsets[:-1], counts)
        ]
        values, _, offsets = count_values_by_range(shingles, counts_to_offsets(counts))
        return values, offsets

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial hash prefix sums and the inverse powers that shift a range to position 0."""
        powers, inverses = (
            np.cumprod(np.full(len(self.hashes), base, np.uint64))
            for base in (GOLDEN_GAMMA, pow(GOLDEN_GAMMA, -1, 2**64))
        )
        return np.cumsum(np.insert(self.hashes * powers, 0, 0)), inverses


class FastHashedWords(HashedWords):
    """A faster variant for equality checks, where hashes do not need to match XXH3.

    Hashing is vectorized in eight-byte chunks. Only very long words fall back to XXH3.
    """

    LONG_BYTES = 32

    @classmethod
    def _hashed(
        cls, text: bytes, starts: np.ndarray, ends: np.ndarray, _: str
    ) -> np.ndarray:
        chunks = np.ndarray(len(text), "<u8", text + bytes(8), strides=1)
        sizes = ends - starts
        hashes, pending = splitmix64(sizes.view(np.uint64)), slice(None)
        for offset in range(0, cls.LONG_BYTES, 8):
            shift = 8 * np.maximum(offset + 8 - sizes[pending], 0).view(np.uint64)
            hashes[pending] = splitmix64(
                hashes[pending] ^ chunks[starts[pending] + offset] << shift
            )
            pending = np.flatnonzero(sizes > offset + 8)
        long_words = (
            text[start:end] for start, end in zip(starts[pending], ends[pending])
        )
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64
        )
        return hashes


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a seed-dependent pseudo-random permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(seed * GOLDEN_GAMMA % 2**64)
    for shift, factor in SPLITMIX64_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed


def count_values_by_range(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's sorted distinct values, their counts and the new offsets."""
    values, bounds = values.copy(), offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, np.bool_)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    run_starts = np.flatnonzero(is_first)
    return (
        values[run_starts[:-1]],
        np.diff(run_starts),
        np.searchsorted(run_starts, offsets),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive range lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_range_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
