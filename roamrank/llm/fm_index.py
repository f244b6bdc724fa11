"""A compressed FM-index over the words of one shard, used to compute matching statistics.

The index stores neither the text nor its suffix array. It holds the Burrows-Wheeler transform in a
wavelet tree (Ferragina and Manzini, 2000; Grossi, Gupta and Vitter, 2003), plus bit vectors marking
the boundaries between sorted contexts, which let a failed backward search fall back to a shorter
match (Ohlebusch, Gog and Kügel, 2010). Thousands of searches run at once, vectorized with NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roamrank.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    run_starts,
    concat_ranges,
)

# Words covered by one search. Longer texts are split into segments that are searched together.
SEGMENT_WORDS = 96
_LOW_BIT_MASKS = np.array([2**bit - 1 for bit in range(33)], np.uint32)


class BitVector:
    """A bit vector packed into 32-bit blocks, with a precomputed rank for each block."""

    def __init__(self, bits: np.ndarray):
        self._cells = np.zeros(len(bits) // 32 + 1, "<u4")
        packed = np.packbits(bits, bitorder="little")
        self._cells.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._cells)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block = positions >> 5
        return self._before[block] + np.bitwise_count(
            self._cells[block] & _LOW_BIT_MASKS[positions & 31]
        )

    def previous_one(self, positions: np.ndarray) -> np.ndarray:
        """Find the nearest set bit at or before each position. Such a bit must exist."""
        block = positions >> 5
        bits = self._cells[block] & _LOW_BIT_MASKS[(positions & 31) + 1]
        misses = np.flatnonzero(bits == 0)
        block[misses] = np.searchsorted(self._before, self._before[block[misses]]) - 1
        bits[misses] = self._cells[block[misses]]
        return 32 * block + np.frexp(bits)[1] - 1

    def next_one(self, positions: np.ndarray) -> np.ndarray:
        """Find the nearest set bit at or after each position. Such a bit must exist."""
        block = positions >> 5
        bits = self._cells[block] & ~_LOW_BIT_MASKS[positions & 31]
        misses = np.flatnonzero(bits == 0)
        block[misses] = (
            np.searchsorted(self._before, self._before[block[misses] + 1], "right") - 1
        )
        bits[misses] = self._cells[block[misses]]
        return 32 * block + np.bitwise_count(~bits & (bits - 1))


@dataclass(frozen=True)
class _WaveletLevel:
    """The concatenated nodes at one depth. Symbols with shorter codes occupy the preceding rows."""

    first_row: int
    first_child: int
    bits: BitVector
    child_shifts: np.ndarray


class WaveletTree:
    """Stores a sequence in under one bit per symbol above its entropy, plus the rank counts.

    The tree is shaped by a Shannon code. Symbols must be numbered from 0 by descending frequency.
    """

    def __init__(self, symbols: np.ndarray):
        counts = np.bincount(symbols)
        first_rows = lengths_to_offsets(counts)
        code_lengths = np.maximum(np.ceil(np.log2(len(symbols) / counts)), 1).astype(
            np.int64
        )
        self._height = height = int(code_lengths[-1])
        self._codes = lengths_to_offsets(1 << (height - code_lengths))[:-1].astype(
            np.int32
        )
        self._lengths = code_lengths.astype(np.uint8)
        self._levels: list[_WaveletLevel] = []

        codes = self._codes[symbols]
        for depth in range(height):
            first_symbol = int(np.searchsorted(code_lengths, depth, "right"))
            remaining_bits = height - depth - 1
            children = self._codes[first_symbol:] >> remaining_bits
            child_rows = first_rows[first_symbol:-1][run_starts(children)]
            sizes = np.diff(child_rows, append=len(symbols))
            shifts = child_rows.astype(np.int32)
            for bit in (0, 1):
                shifts[bit::2] -= lengths_to_offsets(sizes[bit::2])[:-1]

            level_codes = codes[first_rows[first_symbol] :].copy()
            child = (level_codes >> remaining_bits) - children[0]
            bits = child & 1
            ones = np.cumsum(bits, dtype=np.int32) - bits
            zeros = np.arange(len(level_codes), dtype=np.int32) - ones
            codes[zeros + bits * (ones - zeros) + shifts[child]] = level_codes
            vector = BitVector(bits.astype(bool))
            self._levels.append(
                _WaveletLevel(
                    int(first_rows[first_symbol]), int(children[0]), vector, shifts
                )
            )

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count all smaller symbols plus the equal ones before each position (the LF mapping).

        ``positions`` has one column per symbol.
        """
        order = np.argsort(self._lengths[symbols], kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        codes = self._codes[symbols].astype(np.int64)
        n_done_by_depth = np.searchsorted(
            self._lengths[symbols], np.arange(self._height), "right"
        )
        for depth, (level, n_done) in enumerate(zip(self._levels, n_done_by_depth)):
            child = (codes[n_done:] >> (self._height - depth - 1)) - level.first_child
            level_positions = positions[:, n_done:] - level.first_row
            ones = level.bits.rank(level_positions)
            zeros = level_positions - ones
            positions[:, n_done:] = (
                zeros + (child & 1) * (ones - zeros) + level.child_shifts[child]
            )
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


def _build_partial_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Sort the positions of a cyclic sequence by at least their next ``depth`` symbols."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -prefix_length * i)
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_starts(keys[order])) - 1


class FMIndex:
    """Finds sequences of up to ``depth`` words in ``texts``, which are rows of word hashes."""

    def __init__(self, texts: RaggedArray, depth: int):
        self._depth = depth
        encoded = pa.array(texts.values).dictionary_encode()
        self._alphabet = encoded.dictionary
        # Append a separator symbol to each text so that matches cannot cross text boundaries.
        word_ids = np.insert(
            encoded.indices.to_numpy(), texts.offsets[1:], len(self._alphabet)
        )
        positions = np.insert(
            np.arange(len(texts.values), dtype=np.int32), texts.offsets[1:], -1
        )
        self._symbols = np.argsort(np.argsort(-np.bincount(word_ids))).astype(np.int32)
        sequence = self._symbols[word_ids]

        suffix_array = _build_partial_suffix_array(sequence, depth)
        self._transform = WaveletTree(sequence[suffix_array - 1])
        # boundaries[n] marks the rows whose first n symbols differ from the previous row's.
        self._line = len(sequence) + 1
        boundaries = np.zeros((depth + 1, self._line), bool)
        boundaries[:, [0, -1]] = True
        for n in range(depth):
            boundaries[n + 1, :-1] = boundaries[n, :-1] | run_starts(
                np.roll(sequence, -n)[suffix_array]
            )
        self._changes = BitVector(boundaries.ravel())
        self._first_places = np.minimum.reduceat(
            positions[suffix_array], np.flatnonzero(boundaries[-1, :-1])
        )

    def matching_statistics(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of the longest match starting at each word of ``texts``.

        Lengths are capped at the index depth. For a match of that full length, the position is its
        first occurrence among the indexed words; for shorter matches it is -1.
        """
        word_ids = pc.fill_null(
            pc.index_in(texts.values, self._alphabet), -1
        ).to_numpy()
        symbols = np.where(word_ids < 0, -1, self._symbols[word_ids])
        lengths = np.zeros(len(symbols), np.int64)
        rows = np.zeros(len(symbols), np.int64)

        # Each search overlaps the next segment, whose own search later overwrites the overlap.
        n_segments = -(-texts.lengths // SEGMENT_WORDS)
        starts = np.repeat(texts.starts, n_segments) + SEGMENT_WORDS * concat_ranges(
            0, n_segments
        )
        text_ends = np.repeat(texts.offsets[1:], n_segments)
        n_steps = np.minimum(text_ends - starts, SEGMENT_WORDS + self._depth - 1)
        last_positions = (starts + n_steps - 1)[np.argsort(-n_steps)]
        intervals = np.repeat([[0], [self._line - 1]], len(last_positions), axis=1)
        match_lengths = np.zeros(len(last_positions), np.int64)
        for step in range(n_steps.max(initial=0)):
            n_active = np.count_nonzero(n_steps > step)
            positions = last_positions[:n_active] - step
            self._prepend(
                symbols[positions], intervals[:, :n_active], match_lengths[:n_active]
            )
            lengths[positions], rows[positions] = (
                match_lengths[:n_active],
                intervals[0, :n_active],
            )

        is_full_match = lengths == self._depth
        depth_offset = np.array([self._depth * self._line])
        contexts = self._changes.rank(
            depth_offset + rows[is_full_match]
        ) - self._changes.rank(depth_offset)
        match_positions = np.full(len(symbols), -1)
        match_positions[is_full_match] = self._first_places[contexts]
        return lengths, match_positions

    def _prepend(
        self, symbols: np.ndarray, intervals: np.ndarray, match_lengths: np.ndarray
    ) -> None:
        """Run one backward search step in place, dropping trailing words until a match extends."""
        np.minimum(
            match_lengths, np.where(symbols < 0, 0, self._depth - 1), out=match_lengths
        )
        pending = np.flatnonzero(symbols >= 0)
        while len(pending):
            offsets = match_lengths[pending] * self._line
            low = self._changes.previous_one(offsets + intervals[0, pending])
            high = self._changes.next_one(offsets + intervals[1, pending])
            low, high = self._transform.sorted_rank(
                symbols[pending], np.stack([low, high]) - offsets
            )
            found = low < high
            intervals[0, pending[found]], intervals[1, pending[found]] = (
                low[found],
                high[found],
            )
            match_lengths[pending] += np.where(found, 1, -1)
            pending = pending[~found]
