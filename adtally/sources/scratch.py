"""Materialize intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from adtally.session import overridden
from adtally.sources.files import TemporaryFolder

# Use small row groups so that files written by a few tasks can be read in parallel by many.
SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(4 << 20)}

# With one split per core, a date filter that matches only some files would leave most cores idle.
_SPLITS_PER_CORE = 4

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adtally-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder under :func:`shared_folder`. The active :func:`scratch_scope`, if any, removes it on exit."""
    folder = TemporaryFolder(spark, shared_folder(spark), purpose)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders this thread created in the block, including those backing lazy DataFrames.

    Write or collect those DataFrames inside the block. Scopes can be nested; each folder belongs to the innermost one.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def written_to(
    rows: DataFrame, path: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new path and read them back, using the ``spark`` session if given."""
    n_splits = _SPLITS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    with overridden(
        rows.sparkSession, {"spark.sql.files.minPartitionNum": str(n_splits)}
    ):
        rows.write.options(**SPLITTABLE_WRITE_OPTIONS).parquet(path)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` for reuse. The result is read lazily, so only a :func:`scratch_scope` removes its files."""
    return written_to(rows, f"{scratch_folder(rows.sparkSession, purpose).path}/rows")


@contextmanager
def staged(
    rows: DataFrame, purpose: str, spark: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block and remove the files on exit.

    A micro-batch's session has adaptive query execution disabled; pass ``spark`` to continue in another session.
    """
    with scratch_folder(rows.sparkSession, purpose) as folder:
        yield written_to(rows, f"{folder}/rows", spark)
