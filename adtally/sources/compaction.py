"""Small-file compaction for partitioned tables that receive frequent appends."""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.sources.inputs import list_files
from adtally.sources.tables import Table

logger = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> None:
    """Compact multi-file partitions whose average file size is at most half of ``target_bytes``.

    Each is rewritten into the fewest files of about ``target_bytes`` or less. Other partitions are not read. Merged
    files can be small again after compression, so this repeats until no partition qualifies, making it idempotent.

    Rows are first staged next to the table. Per-partition row counts are validated on the staged copy before any file
    is replaced, and on the table before that copy is deleted. If interrupted, the next writer completes the rewrite.
    """
    if not table.partition_by or target_bytes < 1:
        raise ValueError("compaction needs a partitioned table and a positive target")
    table.recover()
    while (
        table.exists()
        and (partitions := _find_partitions_to_compact(table, target_bytes)).num_rows
    ):
        logger.info("Compacting %d partitions of %s", partitions.num_rows, table.path)
        _compact_partitions(table, partitions)


def _find_partitions_to_compact(table: Table, target_bytes: int) -> pa.Table:
    """Return the partition values and target file count (``n_files``) of each partition that needs compaction."""
    sizes = list_files(table.spark, table.path).groupBy(
        F.regexp_replace("path", "/[^/]*$", "").alias("folder")
    )
    sizes = sizes.agg(F.expr("count(*) AS n_stored"), F.expr("sum(length) AS n_bytes"))
    small_file_folders = sizes.filter(
        f"n_stored > 1 AND 2 * n_bytes / n_stored <= {target_bytes}"
    )
    partitions = table.partitions().join(small_file_folders, "folder")
    return partitions.selectExpr(
        *table.partition_by, f"ceil(n_bytes / {target_bytes}) AS n_files"
    ).toArrow()


def _compact_partitions(table: Table, partitions: pa.Table) -> None:
    task_end_offsets = np.cumsum(partitions["n_files"].to_numpy())
    plan = table.spark.createDataFrame(
        partitions.append_column("end_task", pa.array(task_end_offsets))
    )
    scope = table.scope_of(plan)
    rows = table.read(scope)
    expected_counts = set(table.row_counts(rows).collect())

    def validate_row_counts(df: DataFrame) -> None:
        if set(table.row_counts(df).collect()) != expected_counts:
            raise OSError(
                f"the compacted rows of {table.path} differ in number from the stored ones"
            )

    def repartition_by_output_file(df: DataFrame) -> DataFrame:
        # The plan has only one row per partition. Hash on row position so that duplicate rows cannot cause skew.
        numbered_df = df.withColumn("position", F.monotonically_increasing_id())
        joined_df = lookup_join(numbered_df, F.broadcast(plan), table.partition_by)
        task_id = F.expr("int(end_task - 1 - pmod(xxhash64(position), n_files))")
        return joined_df.repartitionById(int(task_end_offsets[-1]), task_id).select(
            df.columns
        )

    with table.safeguarded(rows, scope, validate_row_counts) as staged_df:
        table.overwrite_partitions(staged_df, repartition_by_output_file)
        validate_row_counts(table.read(scope))
