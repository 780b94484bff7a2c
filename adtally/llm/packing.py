"""Online best-fit packing of documents into training sequences with bounded memory.

Each task keeps a fixed number of open windows (bins) and places each document in the best-fitting one. If it fits
in none, the fullest window is emitted and a new one is opened. Only the windows still open at the end of a task are
shuffled: they are grouped across a fixed number of tasks and repacked together.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import to_list_array, group_offsets, value_lengths
from adtally.llm.encoding import ENCODING_CHUNK_BYTES
from adtally.llm.steps import (
    Columns,
    Layout,
    with_kernel_columns,
    iter_chunks,
    save_result,
    share,
    text_column,
)
from adtally.llm.tokenizer import Tokenizer
from adtally.session import overridden

_PIECE_SCHEMA = "doc_id LONG, start LONG, doc_tokens LONG, ids BINARY, length LONG, sequence_id LONG, offset LONG"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of tasks whose leftover pieces are repacked in one merge group.
_TASKS_PER_MERGE = 64

# The JVM and the worker each hold two copies of a batch, and batches above the encoder's chunk size bring no benefit.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ENCODING_CHUNK_BYTES * 3 // 4)
}

# A sequence id has the packer number in its high bits and a counter in this many low bits.
_SERIAL_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A window that would be emitted with more than ``max_padding`` free slots is first filled by splitting a
    document. With ``max_padding=length``, only documents longer than a sequence are split.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 64
    max_padding: int = 16

    def __post_init__(self) -> None:
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, and max_padding not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _TOKEN_ID_DTYPE.itemsize

    def part(self, offset: int, length: int) -> Piece:
        """Return a slice of up to ``length`` tokens starting at ``offset``."""
        ids = self.ids[
            offset
            * _TOKEN_ID_DTYPE.itemsize : (offset + length)
            * _TOKEN_ID_DTYPE.itemsize
        ]
        return self._replace(start=self.start + offset, ids=ids)


@dataclass
class _Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)


class Packer:
    """Best-fit packer for one task. Keeps open windows sorted fullest first and buffers emitted pieces."""

    def __init__(self, config: PackingConfig, number: int) -> None:
        self._packing = config
        self._next_id = number << _SERIAL_BITS
        self._open: list[_Window] = []
        self._emitted: list[tuple] = []

    def place(self, piece: Piece) -> None:
        """Emit any full-length sequences in a piece and place the remainder in the best-fitting window."""
        length = self._packing.length
        remainder_start = piece.length - piece.length % length
        for offset in range(0, remainder_start, length):
            self._emit([piece.part(offset, length)])
        if remainder_start == piece.length:
            return
        piece = piece.part(remainder_start, length)
        if (
            len(self._open) == self._packing.open_windows
            and self._open[-1].free < piece.length
        ):
            piece = self._emit_fullest(piece)
        best_idx = bisect_left(self._open, piece.length, key=attrgetter("free"))
        self._add(
            self._open.pop(best_idx) if best_idx < len(self._open) else _Window(length),
            piece,
        )

    def finish(self) -> None:
        """Flush all windows, filling the fuller ones from the emptiest so that only the last is heavily padded."""
        while self._open:
            if len(self._open) == 1 or self._open[0].free <= self._packing.max_padding:
                self._emit(self._open.pop(0).pieces)
                continue
            for piece in self._open.pop().pieces:
                while self._open and self._open[-1].free < piece.length:
                    piece = self._emit_fullest(piece)
                self.place(piece)

    def leftovers(self) -> list[Piece]:
        """Return the pieces still in open windows."""
        return [piece for window in self._open for piece in window.pieces]

    def take(self) -> list[tuple]:
        """Drain the output buffer. Each row has a piece's fields followed by its length, sequence id and offset."""
        rows, self._emitted = self._emitted, []
        return rows

    def _add(self, window: _Window, piece: Piece) -> None:
        window.pieces.append(piece)
        window.free -= piece.length
        if window.free:
            insort(self._open, window, key=attrgetter("free"))
        else:
            self._emit(window.pieces)

    def _emit_fullest(self, unplaced: Piece) -> Piece:
        """Emit the fullest window, filling it from the oversized piece if needed, and return that piece's remainder."""
        fullest = self._open.pop(0)
        if fullest.free > self._packing.max_padding:
            fullest.pieces.append(unplaced.part(0, fullest.free))
            unplaced = unplaced.part(fullest.free, unplaced.length)
        self._emit(fullest.pieces)
        return unplaced

    def _emit(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self._emitted.append((*piece, piece.length, self._next_id, offset))
            offset += piece.length
        self._next_id += 1


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and assign every token to exactly one piece of one sequence.

    Returns one row per piece: ``doc_id``, ``start`` (token offset within the document), ``doc_tokens``, ``ids``
    (little-endian uint32), ``length``, ``sequence_id`` (unique, not consecutive) and ``offset``.

    A null or empty text yields only the end id, and a long text spans several sequences. Every row is treated as a
    document, including duplicates and rows with a null ``doc_id``. Ties between equally full windows go to the one
    that reached that level first. Other columns are ignored, and empty input yields no pieces. The layout depends on
    the input partitioning and is materialized before it is read, so a task retry cannot place a token twice.
    """
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)
    schema = Layout(f"{_PIECE_SCHEMA}, merge LONG")

    def to_columns(rows: list[tuple], merge_group: int | None = None) -> Columns:
        return (
            [*zip(*rows), [merge_group] * len(rows)]
            if rows
            else [[]] * len(schema.arrow)
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        packer = Packer(config, 2 * partition_id)
        for texts, doc_ids in iter_chunks(batches, ENCODING_CHUNK_BYTES):
            for piece in _iter_document_pieces(
                doc_ids, broadcast_tokenizer.value.encode(texts), config.end_id
            ):
                packer.place(piece)
            yield schema.batch(to_columns(packer.take()))
        leftovers = [(*piece, piece.length, None, None) for piece in packer.leftovers()]
        yield schema.batch(to_columns(leftovers, partition_id // _TASKS_PER_MERGE))

    def merge_leftovers(pieces: pa.Table) -> pa.Table:
        packer = Packer(config, 2 * pieces["merge"][0].as_py() + 1)
        longest_first = pieces.sort_by(
            [("length", "descending"), *((name, "ascending") for name in Piece._fields)]
        )
        for piece in longest_first.select(Piece._fields).to_pylist():
            packer.place(Piece(**piece))
        packer.finish()
        return schema.table(to_columns(packer.take()))

    texts = docs.select(text_column(), F.col("doc_id").cast("long"))
    with overridden(docs.sparkSession, _SMALL_BATCH_CONF):
        pieces = save_result(texts.mapInArrow(pack_partition, schema.spark), "packed")
    merged = (
        pieces.filter("merge IS NOT NULL")
        .groupBy("merge")
        .applyInArrow(merge_leftovers, schema.spark)
    )
    return pieces.filter("merge IS NULL").unionByName(merged).drop("merge")


def _iter_document_pieces(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int
) -> Iterator[Piece]:
    flat_ids = token_ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE)
    end_bytes = np.array(end_id, _TOKEN_ID_DTYPE).tobytes()
    offsets = group_offsets(value_lengths(token_ids)).tolist()
    for doc_id, start, end in zip(doc_ids.to_pylist(), offsets, offsets[1:]):
        yield Piece(
            doc_id, 0, end - start + 1, flat_ids[start:end].tobytes() + end_bytes
        )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, the piece ``offsets`` and ``ids``. The ids are padded to ``length`` unless
    the token count is a power of two.
    """

    def pad_sequences(blobs: pa.Array) -> Columns:
        rows = [np.frombuffer(blob, _TOKEN_ID_DTYPE) for blob in blobs.to_pylist()]
        sizes = np.array(
            [len(row) if len(row).bit_count() == 1 else length for row in rows]
        )
        padded = [
            np.pad(row, (0, size - len(row)), constant_values=pad_id)
            for row, size in zip(rows, sizes)
        ]
        return [to_list_array(np.concatenate(padded).astype(np.int32), sizes)]

    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sorted_pieces["offset"].alias("offsets"),
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
    return with_kernel_columns(
        sequences, [F.col("ids")], pad_sequences, "ids ARRAY<INT>"
    )
