"""Replay a stored table in batches to run an incremental job over historical data."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.session import unsorted_writes
from adtally.sources import files
from adtally.sources.scratch import SPLITTABLE_WRITE_OPTIONS, scratch_folder

# Each task holds one open file and one small row group buffer for every delivery in a write pass.
_DELIVERIES_PER_PASS = 16


def deliver_by_day(
    df: DataFrame, cutoffs: Sequence[date], landing_dir: str
) -> Iterator[bool]:
    """Split ``df`` into deliveries, starting a new one at each cutoff date.

    Each iteration moves one delivery into ``landing_dir`` and yields whether it was the last.
    """
    spark = df.sparkSession
    delivery_id = sum(
        ((F.col("ds") >= cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    )
    with scratch_folder(spark, "deliveries") as staging_dir:
        for i in range(len(cutoffs) + 1):
            if i % _DELIVERIES_PER_PASS == 0:
                pass_dir, in_pass = f"{staging_dir}/{i}", delivery_id.between(
                    i, i + _DELIVERIES_PER_PASS - 1
                )
                writer = (
                    df.filter(in_pass)
                    .withColumn("delivery", delivery_id)
                    .write.options(**SPLITTABLE_WRITE_OPTIONS)
                )
                with unsorted_writes(spark, _DELIVERIES_PER_PASS):
                    writer.partitionBy("delivery").parquet(pass_dir)
            if files.exists(spark, partition_dir := f"{pass_dir}/delivery={i}"):
                files.move(spark, partition_dir, f"{landing_dir}/delivery={i}")
            yield i == len(cutoffs)
