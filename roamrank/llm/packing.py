"""Pack documents into fixed-length training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of windows open and places each document in the best-fitting one.
If none fits and the open-window limit is reached, the fullest window is emitted (Csirik and Johnson,
2001). Only windows still open at the end of a partition are shuffled. These are repacked the same
way in groups of partitions until a single group remains.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roamrank.llm.corpus import limit_arrow_batches
from roamrank.llm.ragged import RaggedArray, split_batches, release_memory
from roamrank.llm.tokenizing import Vocabulary
from roamrank.storage.scratch import materialize

SEQUENCE_LENGTH = 1024
MAX_OPEN_WINDOWS = 64
MAX_PADDING = 8
# Merge fan-in: the number of partitions whose open windows are repacked by one task.
MERGED_AT_ONCE = 16
WINDOWS_PER_BATCH = 1_000
BYTES_PER_TOKEN_ID = 4

_SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"), pa.int64()
    )
    | {"ids": pa.binary(), "is_open": pa.bool_()}
)
_room = attrgetter("room")


def pack_documents(
    docs: DataFrame,
    tokenizer: str = "",
    length: int = SEQUENCE_LENGTH,
    separator: int = 0,
    open_windows: int = MAX_OPEN_WINDOWS,
    max_padding: int = MAX_PADDING,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per segment.

    Each document is encoded with the ``tokenizer`` file and followed by ``separator``, for a total
    of ``doc_tokens`` tokens. A segment covers ``length`` tokens from ``start`` and is placed at
    ``offset`` in ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers. Sequence
    ids are unique but not consecutive.

    A document is split if it is longer than a sequence, or to fill a window that would otherwise
    need more than ``max_padding`` padding tokens, so at most one sequence exceeds that limit. A null
    or empty text produces only the separator. Duplicate rows are each packed.
    """
    if length < 1 or open_windows < 1:
        raise ValueError(
            "packing needs room for at least one token and one open window"
        )
    limit_arrow_batches(docs.sparkSession)
    packer = SequencePacker(length, open_windows, max_padding)
    pack_partition = partial(
        _pack_texts, packer, Vocabulary.load(docs.sparkSession, tokenizer), separator
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    passes = [
        materialize(
            texts.mapInArrow(pack_partition, from_arrow_schema(_SEGMENT_SCHEMA))
        )
    ]

    # The upper 32 bits of a sequence id identify the packer that produced it.
    packer_id = F.shiftright("sequence_id", 32)
    first_packer = 0
    last_packer = passes[0].agg(F.max(packer_id)).first()[0]
    while last_packer is not None:
        n_groups = (last_packer - first_packer) // MERGED_AT_ONCE + 1
        first_packer = last_packer + 1
        open_segments = passes[-1].where("is_open").repartition(n_groups)
        sorted_segments = open_segments.sortWithinPartitions(
            F.desc("length"), "sequence_id", "offset"
        )
        repack_partition = partial(_pack_leftovers, packer, first_packer, n_groups == 1)
        passes.append(
            materialize(
                sorted_segments.mapInArrow(
                    repack_partition, from_arrow_schema(_SEGMENT_SCHEMA)
                )
            )
        )
        last_packer = last_packer + n_groups if n_groups > 1 else None
    return reduce(DataFrame.union, passes).where("NOT is_open").drop("is_open")


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` padded to ``length`` and ``piece_lengths``."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids,
        BYTES_PER_TOKEN_ID * length,
        F.lit(pad.to_bytes(BYTES_PER_TOKEN_ID, "little")),
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


class DocumentSegment(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // BYTES_PER_TOKEN_ID

    def part(self, start: int, end: int) -> DocumentSegment:
        ids = self.ids[BYTES_PER_TOKEN_ID * start : BYTES_PER_TOKEN_ID * end]
        return DocumentSegment(self.doc_id, self.start + start, self.doc_tokens, ids)


@dataclass
class ContextWindow:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[DocumentSegment] = field(default_factory=list)

    def add(self, segment: DocumentSegment) -> ContextWindow:
        self.pieces.append(segment)
        self.room -= segment.length
        return self


@dataclass
class SequencePacker:
    """A best-fit packer that keeps up to ``capacity`` open ``windows``, sorted fullest first."""

    length: int
    capacity: int
    max_padding: int
    windows: list[ContextWindow] = field(default_factory=list, init=False)

    def pack(self, segments: Iterable[DocumentSegment]) -> Iterator[ContextWindow]:
        """Pack segments in input order, yielding each window as it is closed."""
        for segment in segments:
            aligned_length = segment.length - segment.length % self.length
            for start in range(0, aligned_length, self.length):
                yield ContextWindow(self.length).add(
                    segment.part(start, start + self.length)
                )
            if aligned_length < segment.length:
                yield from self._place(segment.part(aligned_length, segment.length))

    def _place(self, segment: DocumentSegment) -> Iterator[ContextWindow]:
        best_index = bisect_left(self.windows, segment.length, key=_room)
        window = (
            self.windows.pop(best_index)
            if best_index < len(self.windows)
            else ContextWindow(self.length)
        )
        if len(self.windows) == self.capacity:
            fullest = self.windows.pop(0)
            if (free_tokens := fullest.room) > self.max_padding:
                yield fullest.add(segment.part(0, free_tokens))
                yield from self._place(segment.part(free_tokens, segment.length))
                return
            yield fullest
        if window.add(segment).room:
            insort(self.windows, window, key=_room)
        else:
            yield window


def _pack_texts(
    shelf: SequencePacker,
    vocabulary: Vocabulary,
    separator: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def tokenize_documents() -> Iterator[DocumentSegment]:
        encode = vocabulary.text_encoder()
        for batch in split_batches(batches):
            ids = encode(batch["text"])
            terminated_ids = RaggedArray.of(
                np.insert(ids.values, ids.offsets[1:], separator), ids.lengths + 1
            )
            for doc_id, token_bytes in zip(
                batch["doc_id"].to_pylist(), terminated_ids.to_bytes().to_pylist()
            ):
                yield DocumentSegment(
                    doc_id, 0, len(token_bytes) // BYTES_PER_TOKEN_ID, token_bytes
                )

    shelf = replace(shelf)
    yield from _build_segment_batches(
        0, shelf.pack(tokenize_documents()), shelf.windows
    )
    release_memory()


def _pack_leftovers(
    shelf: SequencePacker,
    first_packer: int,
    is_last: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    segments = (
        DocumentSegment(**row)
        for batch in batches
        for row in batch.select(DocumentSegment._fields).to_pylist()
    )
    shelf = replace(shelf)
    closed_windows = list(shelf.pack(segments))
    if not is_last:
        return _build_segment_batches(first_packer, closed_windows, shelf.windows)
    # No more input will arrive, so repack the underfilled windows together.
    closed_windows += [
        window for window in shelf.windows if window.room <= shelf.max_padding
    ]
    underfilled = [
        window.pieces for window in shelf.windows if window.room > shelf.max_padding
    ]
    final_packer = replace(shelf, capacity=1)
    closed_windows += final_packer.pack(chain.from_iterable(underfilled))
    return _build_segment_batches(
        first_packer, closed_windows + final_packer.windows, []
    )


def _build_segment_batches(
    first_packer: int,
    closed_windows: Iterable[ContextWindow],
    open_windows: list[ContextWindow],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of segments. ``open_windows`` is read only after ``closed_windows`` is exhausted."""
    first_id = (first_packer + TaskContext.get().partitionId()) << 32
    window_groups = ((False, closed_windows), (True, open_windows))
    indexed_windows = enumerate(
        ((is_open, window) for is_open, group in window_groups for window in group),
        first_id,
    )
    while chunk := list(islice(indexed_windows, WINDOWS_PER_BATCH)):
        rows = []
        for sequence_id, (is_open, window) in chunk:
            offset = 0
            for segment in window.pieces:
                placement = {
                    "sequence_id": sequence_id,
                    "offset": offset,
                    "is_open": is_open,
                }
                rows.append(
                    {**segment._asdict(), "length": segment.length, **placement}
                )
                offset += segment.length
        yield pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)
