"""The Spark steps that the corpus operators share: Arrow kernels over texts, and intermediate tables."""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.llm.arrays import value_lengths, chunk_slices
from adtally.session import overridden
from adtally.sources.scratch import materialize, scratch_folder, written_to

Columns = Sequence[pa.Array | np.ndarray | Sequence]
SaveFn = Callable[[DataFrame], DataFrame]

# A kernel sees about this much text at a time, which bounds its memory whatever the size of Spark's batches.
CHUNK_BYTES = 1 << 20
_ROW_BYTES = 512

# Ids are broadcast up to this many, which is 8 MB of them.
_BROADCAST_IDS = 1_000_000

# A step that ends in a table never needs its shuffle files again.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Layout:
    """The columns that a kernel returns, as Spark and as Arrow declare them."""

    def __init__(self, ddl: str) -> None:
        self.spark = StructType.fromDDL(ddl)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """The columns, in order, under their declared names and types."""
        return pa.record_batch(list(columns), schema=self.arrow)

    def table(self, columns: Columns) -> pa.Table:
        """The same as a table."""
        return pa.Table.from_batches([self.batch(columns)])


def iter_chunks(
    batches: Iterator[pa.RecordBatch], budget: int = CHUNK_BYTES
) -> Iterator[list[pa.Array]]:
    """The columns of the batches, a few rows at a time by the size of the first column. No row is cut."""
    for batch in batches:
        for rows in chunk_slices(value_lengths(batch.column(0)) + _ROW_BYTES, budget):
            yield batch[rows].columns
        # Workers live on between tasks, and Arrow's allocator would keep their peak for itself.
        pa.default_memory_pool().release_unused()


def map_chunks(
    rows: DataFrame, kernel: Callable[..., Columns], schema: str
) -> DataFrame:
    """Replace ``rows`` by whatever rows ``kernel`` makes of their columns, a portion at a time."""
    layout = Layout(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (layout.batch(kernel(*columns)) for columns in iter_chunks(batches))

    apply.__name__ = getattr(kernel, "func", kernel).__name__
    return rows.mapInArrow(apply, layout.spark)


def with_kernel_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Columns],
    schema: str,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``inputs``, replacing any of the same names.

    The other columns never leave the JVM, and nothing is shuffled.
    """
    layout = Layout(schema)

    @F.arrow_udf(layout.spark)
    def apply(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in iter_chunks(
            map(pa.RecordBatch.from_struct_array, structs), budget
        ):
            yield layout.batch(kernel(*columns)).to_struct_array()

    result = temp_column_name()
    arguments = F.struct(
        *(column.alias(f"argument_{at}") for at, column in enumerate(inputs))
    )
    # Catalyst would run a deterministic function a second time for a filter on its result.
    rows = rows.withColumn(result, apply.asNondeterministic()(arguments))
    return rows.withColumns(
        {name: F.col(result)[name] for name in layout.spark.names}
    ).drop(result)


def text_column() -> Column:
    """The ``text`` column as strings, also where a source typed it otherwise for holding only nulls."""
    return F.col("text").cast("string").alias("text")


def temp_column_name() -> str:
    """A name for a working column that no table of a caller has."""
    return f"working_{uuid.uuid4().hex}"


class _PickleByValue:
    """Unpickles as the value that it wraps, also where the class of that value is not installed."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of fixed size. A Python worker keeps its copy, caches included, from task to task."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[SaveFn]:
    """Give a function that saves a DataFrame as a table in the shared folder, until the block ends.

    Saving cuts the lineage, so a lost executor costs only the tasks of the current step.
    """
    numbers = count()
    with scratch_folder(spark, purpose) as folder, overridden(
        spark, _SHUFFLE_CLEANUP_CONF
    ):
        yield lambda rows: written_to(rows, f"{folder}/{next(numbers)}")


def save_result(rows: DataFrame, purpose: str) -> DataFrame:
    """Save a table that outlives its workspace, because a lazy result reads it."""
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, purpose)


def filter_by_ids(
    rows: DataFrame, key: Column, ids: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose integer ``key`` is in the only column of ``ids``, or with ``how="anti"`` the others.

    The ids are counted. Few are broadcast, so that the texts in ``rows`` stay put; more are joined by a shuffle.
    """
    name = temp_column_name()
    ids = ids.toDF(name)
    return rows.join(
        F.broadcast(ids) if ids.count() <= _BROADCAST_IDS else ids,
        key == F.col(name),
        how,
    )
