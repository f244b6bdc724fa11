"""Counts keyed by n-gram hash: aggregated by Spark, stored as sorted arrays, and memory-mapped.

The hash space is range-partitioned into equal shards, one file each. A file holds little-endian
64-bit integers: the entry count, the entries in ascending order, a sparse index of every 64th entry
(``signposts``), and the shard's distinct rows of counts. Each entry packs a 48-bit key, which
identifies a hash within the shard, and a 16-bit index into those rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

from roamrank.llm.ragged import run_starts

SHARD_PART_SCHEMA = "shard int, n_entries int, keys binary, counts binary"
ROW_BITS = np.uint64(16)
ROW_MASK = (1 << ROW_BITS) - 1
SPARSE_INDEX_INTERVAL = 64
# Number of entries to buffer before merging them into a shard's totals.
PENDING_ENTRIES = 1_000_000
# Limit on mapped files per table; operating systems allow about 65,000 mappings per process.
MAX_MAPPED_SHARDS = 8_000
# Maps Hadoop URI schemes to their PyArrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI to one that PyArrow can open."""
    scheme, colon, rest = uri.partition(":")
    return ARROW_SCHEMES.get(scheme, scheme) + colon + rest


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and each input key's index among them.

    Equivalent to ``np.unique``, which spends most of its time comparing keys. Hashes are uniformly
    distributed, so radix sorting on their leading 16 bits first avoids most of those comparisons.
    """
    shift = max(int(keys.max(initial=0)).bit_length() - 16, 0)
    order = np.argsort((keys >> shift).astype(np.uint16), kind="stable")
    order = order.take(np.argsort(keys.take(order), kind="stable"))
    sorted_keys = keys.take(order)
    is_new = run_starts(sorted_keys)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_new) - 1
    return sorted_keys.compress(is_new), inverse


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order, and the sum of each key's rows of ``values``."""
    distinct, inverse = factorize_keys(keys)
    return distinct, np.column_stack(
        [np.bincount(inverse, column) for column in values.T]
    )


@dataclass
class NGramTable:
    """A sharded table in ``folder`` that stores ``n_fields`` integer counts per hash."""

    folder: str
    n_shards: int
    n_fields: int
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return {**vars(self), "_mapped": {}}

    def parts(self, hashes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Pre-aggregate a batch by hash and emit one compressed row per shard for the shuffle."""
        hashes, sums = sum_by_key(hashes, values)
        keys, shard_slices = self._locate(hashes)
        sums = sums.astype(np.float32)
        # Sorted keys compress well when their bytes are grouped by significance.
        byte_planes = keys.view(np.uint8).reshape(-1, 8).T
        slices = list(shard_slices.values())
        return pa.record_batch(
            {
                "shard": pa.array(list(shard_slices), pa.int32()),
                "n_entries": pa.array(
                    [rows.stop - rows.start for rows in slices], pa.int32()
                ),
                "keys": pa.array(
                    [_compress(byte_planes[:, rows]) for rows in slices], pa.binary()
                ),
                "counts": pa.array(
                    [_compress(sums[rows]) for rows in slices], pa.binary()
                ),
            }
        )

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Merge the partial sums from :meth:`parts`, write each shard and yield its counts.

        The input must be sorted by shard. Every shard must be written, even from an empty part.
        """
        parts = (part for batch in batches for part in batch.to_pylist())
        for shard, shard_parts in groupby(parts, itemgetter("shard")):
            buffered = [(np.zeros(0, np.uint64), np.zeros((0, self.n_fields), "f4"))]
            n_pending = 0
            for part in filter(itemgetter("n_entries"), shard_parts):
                buffered.append(self._unpack(part))
                n_pending += part["n_entries"]
                if n_pending > PENDING_ENTRIES:
                    buffered = [sum_by_key(*map(np.concatenate, zip(*buffered)))]
                    n_pending = 0
            keys, sums = sum_by_key(*map(np.concatenate, zip(*buffered)))
            counts = np.rint(sums).astype(np.uint64)
            self._save(shard, keys, counts)
            yield counts

    def lookup(self, hashes: np.ndarray, n_fields: int | None = None) -> np.ndarray:
        """Return the first ``n_fields`` counts, one column per hash. Missing hashes get zeros."""
        distinct, inverse = factorize_keys(hashes)
        return self._counts_of(distinct, n_fields or self.n_fields).take(
            inverse, axis=1
        )

    def _counts_of(self, sorted_hashes: np.ndarray, n_fields: int) -> np.ndarray:
        """Perform :meth:`lookup` for sorted hashes, reading only the count rows they reference."""
        keys, shard_slices = self._locate(sorted_hashes)
        result = np.zeros((n_fields, len(keys)))
        for shard, rows in shard_slices.items():
            entries, sparse_index, counts = self._open(shard)
            if len(entries):
                candidates = _first_from(entries, sparse_index, keys[rows] << ROW_BITS)
                candidate_counts = counts.take(
                    (candidates & ROW_MASK).astype(np.intp), axis=0
                ).T[:n_fields]
                np.copyto(
                    result[:, rows],
                    candidate_counts,
                    where=candidates >> ROW_BITS == keys[rows],
                )
        return result

    def _locate(self, sorted_hashes: np.ndarray) -> tuple[np.ndarray, dict[int, slice]]:
        """Return each hash's key within its shard, and the slice of hashes in each shard."""
        shard_width = 2**63 // self.n_shards + 1
        halved = sorted_hashes >> np.uint64(1)
        shards = halved // np.uint64(shard_width)
        keys = (halved - shards * np.uint64(shard_width)) // np.uint64(
            shard_width // 2**48 + 1
        )
        starts = np.flatnonzero(run_starts(shards))
        slices = (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(keys)]))
        return keys, dict(zip(shards[starts].tolist(), slices))

    def _unpack(self, part: dict) -> tuple[np.ndarray, np.ndarray]:
        n = part["n_entries"]
        byte_planes = np.frombuffer(
            pa.decompress(part["keys"], 8 * n, "zstd"), np.uint8
        )
        sums = np.frombuffer(
            pa.decompress(part["counts"], 4 * n * self.n_fields, "zstd"), "f4"
        )
        return byte_planes.reshape(8, n).T.ravel().view(np.uint64), sums.reshape(n, -1)

    def _path(self, shard: int) -> tuple[fs.FileSystem, str]:
        filesystem, folder = fs.FileSystem.from_uri(to_arrow_uri(self.folder))
        return filesystem, f"{folder}/{shard:08d}.grams"

    def _save(self, shard: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write to a unique temp file and rename it, so a failed task leaves no partial shard."""
        row_type = pa.binary(8 * self.n_fields)
        rows = pa.Array.from_buffers(row_type, len(keys), [None, pa.py_buffer(counts)])
        rows = rows.dictionary_encode()
        if len(rows.dictionary) > 1 << int(ROW_BITS):
            raise OverflowError(
                f"shard {shard} has too many different counts; use more shards"
            )
        entries = keys << ROW_BITS | rows.indices.to_numpy().astype(np.uint64)
        filesystem, path = self._path(shard)
        filesystem.create_dir(os.path.dirname(path))
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(len(entries).to_bytes(8, "little"))
            stream.write(entries)
            stream.write(
                entries[SPARSE_INDEX_INTERVAL - 1 :: SPARSE_INDEX_INTERVAL].tobytes()
            )
            stream.write(
                rows.dictionary.buffers()[1][
                    : len(rows.dictionary) * row_type.byte_width
                ]
            )
        filesystem.move(temp_path, path)

    def _open(self, shard: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return memory-mapped views of a shard's entries, sparse index and count rows."""
        if shard not in self._mapped:
            if len(self._mapped) >= MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(_ensure_local_file(*self._path(shard))) as mapped:
                data = np.frombuffer(mapped.read_buffer(), "<u8")
            n = int(data[0])
            entries, sparse_index, counts = np.split(
                data[1:], [n, n + n // SPARSE_INDEX_INTERVAL]
            )
            self._mapped[shard] = (
                entries,
                sparse_index,
                counts.reshape(-1, self.n_fields),
            )
        return self._mapped[shard]


def _first_from(
    entries: np.ndarray, signposts: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Return the first entry at or above each ``wanted`` value, or the last entry if none is.

    The binary searches advance in lockstep so that their memory accesses overlap, hiding latency.
    """
    low = np.searchsorted(signposts, wanted) * SPARSE_INDEX_INTERVAL - 1
    step = SPARSE_INDEX_INTERVAL
    while step := step // 2:
        low += step * (entries.take(low + step, mode="clip") < wanted)
    return entries.take(low + 1, mode="clip")


def _compress(values: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(values), "zstd", asbytes=True)


def _ensure_local_file(filesystem: fs.FileSystem, path: str) -> str:
    """Return a local path to the file, caching remote files in the ``SparkFiles`` directory."""
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_key = f"{path} {filesystem.get_file_info(path).mtime_ns}"
    local_path = SparkFiles.get(
        f"{uuid.uuid5(uuid.NAMESPACE_URL, cache_key).hex}.grams"
    )
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path
