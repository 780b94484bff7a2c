"""Partition indexed rows into blocks of bounded size, and join data between blocks.

A graph iteration involves dozens of edges per node and thousands per search. With one row per edge, the shuffle costs
far more than the computation, so all data from one block to another is sent as one row of packed arrays, a *message*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import find_runs
from adtally.llm.steps import Columns, Layout, SaveFn

_MESSAGE_SCHEMA = (
    "block INT, sender INT, pending LONG, types STRING, arrays ARRAY<BINARY>"
)

# Messages are large rows, so a row count limit alone would not bound the batch size.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

# Smaller blocks would not justify the task overhead.
_MIN_BLOCK_SIZE = 64

# Number of bits `monotonically_increasing_id` uses for the row number within a partition.
_ROW_BITS = 33


class BlockMessage(NamedTuple):
    """Arrays sent between blocks. ``block`` is the destination when sending and the sender when receiving.

    Arrays are flattened in transit. ``pending`` is a count of remaining work that Spark can aggregate.
    """

    block: int
    arrays: Sequence[np.ndarray]
    pending: int = 0


# Maps a block id and its incoming messages to its outgoing messages.
Kernel = Callable[[int, Iterator[BlockMessage]], Iterable[BlockMessage]]


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str, save: SaveFn
) -> DataFrame:
    """Add a zero-based row index in the given sort order. Only partition sizes are collected to the driver."""
    sorted_df = save(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    partition_offset = F.get(F.lit(np.array(offsets, np.int64)), partition_id)
    return sorted_df.withColumn(
        index_col, partition_offset + F.col(index_col) % (1 << _ROW_BITS)
    )


@dataclass(frozen=True)
class BlockPartitioner:
    """Partitions the row indices below ``n_rows`` into contiguous blocks of ``size`` rows, with one task per block."""

    n_rows: int
    size: int
    n_tasks: int

    @classmethod
    def of(cls, n_rows: int, max_size: int, n_cores: int) -> BlockPartitioner:
        """Create a partitioner with blocks of at most ``max_size`` rows, balanced across cores."""
        n_blocks = n_cores * max(1, ceil(n_rows / (max_size * n_cores)))
        size = max(min(_MIN_BLOCK_SIZE, max_size), ceil(n_rows / n_blocks))
        return cls(n_rows, size, max(1, ceil(n_rows / size)))

    @property
    def dtype(self) -> type:
        """An integer type wide enough for every row index."""
        return np.int32 if self.n_rows + self.size < 2**31 else np.int64

    def packed(
        self, df: DataFrame, key: str, pack: Callable[[pa.Table], Sequence[np.ndarray]]
    ) -> DataFrame:
        """Build one message per block by applying ``pack`` to the block's rows, sorted by ``key``."""
        output_schema = Layout(_MESSAGE_SCHEMA)

        def pack_block(table: pa.Table) -> pa.Table:
            block = table["block"][0].as_py()
            return output_schema.table(
                _serialize_message(BlockMessage(block, pack(table.sort_by(key))), block)
            )

        blocks = df.withColumn("block", F.expr(f"{key} DIV {self.size}"))
        return (
            blocks.repartition(self.n_tasks, "block")
            .groupBy("block")
            .applyInArrow(pack_block, output_schema.spark)
        )

    def addressed(
        self, row_indices: np.ndarray, *values: np.ndarray
    ) -> Iterator[BlockMessage]:
        """Group ``row_indices`` by block and yield a message per group, with its local positions and values."""
        blocks, positions = np.divmod(row_indices, self.size)
        order = np.argsort(blocks, kind="stable")
        for start, size in zip(*find_runs(blocks[order])):
            idx = order[start : start + size]
            yield BlockMessage(
                blocks[idx[0]],
                [self.narrow(positions[idx]), *(array[idx] for array in values)],
            )

    def narrow(self, positions: np.ndarray) -> np.ndarray:
        """Downcast block-local positions to the smallest integer type that fits the block size."""
        return positions.astype(np.min_scalar_type(self.size))

    def numbers(self, block: int, positions: np.ndarray) -> np.ndarray:
        """Convert block-local positions to global row indices."""
        return positions.astype(self.dtype) + block * self.size

    def joined(self, kernel: Kernel, *dfs: DataFrame) -> DataFrame:
        """Shuffle messages to their blocks and stream them through ``kernel``, ordered by input table and sender."""
        messages = reduce(
            DataFrame.union,
            (df.withColumn("turn", F.lit(i)) for i, df in enumerate(dfs)),
        )
        shuffled = messages.repartitionById(self.n_tasks, "block").sortWithinPartitions(
            "block", "turn", "sender"
        )
        return map_blocks(kernel, shuffled.drop("turn"))


def map_blocks(kernel: Kernel, messages: DataFrame) -> DataFrame:
    """Apply ``kernel`` to each block and return its output. Messages must already be co-located and grouped by block."""
    output_schema = Layout(_MESSAGE_SCHEMA)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, incoming in groupby(_deserialize_messages(batches), itemgetter(0)):
            for message in kernel(block, map(itemgetter(1), incoming)):
                yield output_schema.batch(_serialize_message(message, block))

    return messages.mapInArrow(apply_kernel, output_schema.spark)


def unpack_messages(
    messages: DataFrame, unpack: Callable[..., Columns], schema: str
) -> DataFrame:
    """Expand messages into regular rows by calling ``unpack`` with each message's block and arrays."""
    output_schema = Layout(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            output_schema.batch(unpack(block, *message.arrays))
            for block, message in _deserialize_messages(batches)
        )

    return messages.mapInArrow(unpack_batches, output_schema.spark)


def pending(messages: DataFrame) -> int:
    """Return the total pending work across all messages."""
    return messages.agg(F.sum("pending")).first()[0] or 0


def _serialize_message(message: BlockMessage, sender: int) -> Columns:
    types = "".join(array.dtype.char for array in message.arrays)
    arrays = [array.tobytes() for array in message.arrays]
    return [int(message.block)], [sender], [int(message.pending)], [types], [arrays]


def _deserialize_messages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, BlockMessage]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["block"], BlockMessage(
                row["sender"], list(map(np.frombuffer, row["arrays"], row["types"]))
            )
