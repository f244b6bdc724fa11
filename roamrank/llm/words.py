"""Vectorized tokenization and 64-bit hashing of words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roamrank.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which each input bit affects every output bit."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(
    prefix_hashes: np.ndarray, last_word_hashes: np.ndarray
) -> np.ndarray:
    """Hash word sequences by combining each prefix hash with the hash of the last word."""
    return mix64(prefix_hashes * _GOLDEN_GAMMA + last_word_hashes)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive word hashes."""
    n_windows = max(len(hashes) - size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


@dataclass(frozen=True)
class WordSpans:
    """Word boundaries in a batch of texts. ``starts`` and ``ends`` index into ``text.values``."""

    text: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSpans:
        text = RaggedArray.from_bytes(texts)
        in_word = np.zeros(len(text.values) + 2, bool)
        in_word[1:-1] = (text.values != 0x20) & (
            (text.values < 0x09) | (text.values > 0x0D)
        )
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[text.offsets] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(
            text, RaggedArray(starts, np.searchsorted(starts, text.offsets)), ends
        )

    def hashes(self) -> RaggedArray:
        """Hash all bytes of each word in 8-byte chunks."""
        padded = np.concatenate([self.text.values, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = self.starts.values
        lengths = self.ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = uint64_view[starts[word_idx] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64))
        hashes[long_word_idx] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return RaggedArray(mix64(hashes + lengths.view(np.uint64)), self.starts.offsets)


def lowercase_word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the word hashes of each text after ASCII lowercasing."""
    return WordSpans.of(pc.ascii_lower(texts)).hashes()


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> RaggedArray:
    """Return each text's distinct shingles of ``size`` lowercased words as sorted 63-bit hashes.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    words = lowercase_word_hashes(texts)
    padded_starts = words.starts + size * np.arange(len(words))
    padded = np.zeros(len(words.values) + size * len(words), np.uint64)
    padded[concat_ranges(padded_starts, words.lengths)] = words.values
    counts = np.maximum(words.lengths - size + 1, words.lengths > 0)
    hashes = window_hashes(padded, size)[
        concat_ranges(padded_starts, counts)
    ] >> np.uint64(1)
    shingles = RaggedArray.of(hashes.view(np.int64), counts)
    for start, end in pairwise(shingles.offsets.tolist()):
        shingles.values[start:end].sort()
    is_first_occurrence = run_starts(shingles.values)
    is_first_occurrence[shingles.starts[counts > 0]] = True
    return shingles.where(is_first_occurrence)
