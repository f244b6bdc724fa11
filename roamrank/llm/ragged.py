"""Ragged arrays backed by flat NumPy arrays, and helpers for sizing Arrow batches by bytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes per batch. The derived NumPy arrays can be up to 50x larger.
MAX_BATCH_BYTES = 2 * 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows covering ``values``. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
        """Reinterpret a string or binary column as rows of ``dtype``. Nulls become empty rows."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array, field: str | None = None) -> RaggedArray:
        """Convert a list column, or one ``field`` of its structs. Nulls become empty rows."""
        values = column.flatten() if field is None else column.flatten().field(field)
        return cls.of(
            values.to_numpy(), pc.fill_null(column.value_lengths(), 0).to_numpy()
        )

    def to_bytes(self) -> pa.Array:
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return a zero-copy slice of the rows in ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def pieces(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Gather slices of ``values`` into a new ragged array, one row per slice."""
        return RaggedArray.of(self.values[concat_ranges(starts, lengths)], lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        return self.pieces(self.starts[indices], self.lengths[indices])

    def heads(self, max_length: np.ndarray | int) -> RaggedArray:
        return self.pieces(self.starts, np.minimum(self.lengths, max_length))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by ``mask``, preserving the number of rows."""
        return RaggedArray.of(self.values[mask], self.sums(mask, np.int64))

    def sums(self, weights: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        totals = np.zeros(len(self), dtype or weights.dtype)
        is_nonempty = self.lengths > 0
        totals[is_nonempty] = np.add.reduceat(
            weights, self.starts[is_nonempty], dtype=totals.dtype
        )
        return totals


def _byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy()


def slice_by_bytes(column: pa.Array, limit: int = MAX_BATCH_BYTES) -> list[slice]:
    """Split a string or binary column into consecutive slices of about ``limit`` bytes each."""
    chunk_ids = lengths_to_offsets(_byte_lengths(column))[:-1] // limit
    chunk_starts = np.flatnonzero(run_starts(chunk_ids)).tolist() or [0]
    return [slice(*bounds) for bounds in pairwise([*chunk_starts, len(column)])]


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about ``limit`` bytes of ``text``."""
    for batch in filter(len, batches):
        for row_slice in slice_by_bytes(batch["text"], limit):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch],
    group_col: str,
    content_col: str,
    limit: int = MAX_BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows presorted by ``group_col``, splitting between groups after ``limit`` bytes."""
    pending, pending_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        group_keys = batch[group_col].to_numpy()
        is_group_start = run_starts(group_keys)
        is_group_start[0], last_key = group_keys[0] != last_key, group_keys[-1]
        byte_offsets = lengths_to_offsets(_byte_lengths(batch[content_col])).tolist()
        start = 0
        for boundary in np.flatnonzero(is_group_start).tolist():
            if pending_bytes + byte_offsets[boundary] - byte_offsets[start] >= limit:
                yield pa.concat_batches([*pending, batch[start:boundary]])
                pending, pending_bytes, start = [], 0, boundary
        pending.append(batch[start:])
        pending_bytes += byte_offsets[-1] - byte_offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Return freed memory to the OS, since Python workers stay alive and idle between tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
