"""Shared defaults and setup helpers for plans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from adtally.sources.inputs import read_input
from adtally.sources.scratch import scratch_folder
from adtally.sources.warehouse import Warehouse

# Default values of ``today`` for plans that read the stored facts and the log, respectively.
FACTS_TODAY = date(2024, 3, 1)
LOG_TODAY = date(2024, 3, 9)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse in the shared scratch directory and copy the named input tables into it."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse").path)
    targets = {
        "ad_log": warehouse.log,
        "hourly_counts": warehouse.facts,
        "ingest_marks": warehouse.marks,
        "artifact_lines": warehouse.artifact_lines,
        "quality_audit": warehouse.audit,
    }
    for table in tables:
        targets[table].write(read_input(spark, data_dir, table))
    return warehouse
