"""Readers for the input tables, each stored as a ``<table>.parquet`` file or folder under one data folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally import schemas
from adtally.sources import files

INPUT_SCHEMAS = {
    "ad_log": schemas.AD_LOG,
    "campaigns": schemas.CAMPAIGNS,
    "hourly_counts": schemas.HOURLY_COUNTS,
    "ingest_marks": schemas.INGEST_MARKS,
    "legacy_hourly": schemas.LEGACY_HOURLY,
    "artifact_lines": schemas.ARTIFACT_LINES,
    "quality_audit": schemas.QUALITY_AUDIT,
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tracker log."""
    return read_input(spark, data_dir, "ad_log")


def list_files(spark: SparkSession, table_path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified`` time of a table's data files without opening them."""
    listing = spark.read.load(table_path, "binaryFile", recursiveFileLookup=True)
    return listing.selectExpr("path", "length", "modificationTime AS modified")


def read_files(
    spark: SparkSession, table_path: str, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read the given Parquet files of a table, including its partition columns."""
    is_single_file = list(paths) == files.matching(spark, table_path)
    reader = spark.read if is_single_file else spark.read.option("basePath", table_path)
    return reader.schema(schema).parquet(*map(files.as_pattern, paths))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with its inferred schema, so that checks can detect missing or mistyped columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files recursively from ``landing_dir``, at most ``files_per_batch`` per micro-batch."""
    files.make_folder(spark, landing_dir)
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
