"""Shared Spark session and test data fixtures."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from adtally import schemas
from adtally.plans.catalog import get_all_plans
from adtally.session import build_session
from adtally.sources.inputs import INPUT_SCHEMAS, read_landing_stream
from adtally.sources.warehouse import Warehouse
from tests.messy import write_messy_tables
from tests.rows import make_arrow_table, make_df, sort_rows


def get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables, such as {scale_factor}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "adtally-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual time zone to catch results that depend on it.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables large enough to exercise every plan."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """Directory of sample tables large enough to measure model accuracy."""
    return get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Directory of small synthetic tables with many edge-case rows of each kind."""
    data_dir = tmp_path_factory.mktemp("messy")
    write_messy_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def plan(spark, tmp_path_factory):
    """Run a named plan on tables passed as row lists and return sorted rows, optionally projected to ``columns``."""

    def run_plan(name, columns=("*",), **kwargs):
        data_dir = tmp_path_factory.mktemp("tables")
        for table in INPUT_SCHEMAS.keys() & kwargs.keys():
            pq.write_table(
                make_arrow_table(INPUT_SCHEMAS[table], kwargs.pop(table)),
                data_dir / f"{table}.parquet",
            )
        result = (
            get_all_plans()[name](spark, str(data_dir), **kwargs)
            .select(*columns)
            .toArrow()
        )
        return sort_rows(row.values() for row in result.to_pylist())

    return run_plan


@pytest.fixture
def place(spark, tmp_path):
    """Keyword arguments required by every job."""
    return {"spark": spark, "folder": str(tmp_path / "job")}


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to the landing directory, then resume a streaming job until all available data is processed."""

    def land_and_run(job, rows=(), schema=schemas.AD_LOG):
        if rows:
            make_df(spark, schema, rows).coalesce(1).write.parquet(
                str(tmp_path / "landing" / uuid.uuid4().hex)
            )
        job.run_available(read_landing_stream(spark, str(tmp_path / "landing"), schema))

    return land_and_run
