"""Tests that per-task memory during stream replay does not grow with log size."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from adtally.sources.deliveries import deliver_by_day
from adtally.streaming import attribution, cleaning, windows
from adtally.streaming.replay import replay
from tests.rows import at, day, make_log_df, print_row, collect_tuples

PARTITION_SIZE_CONF_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)

JOBS = [
    attribution.Attribution,
    cleaning.CleanEvents,
    windows.HourlyConversions,
    attribution.HourlyClicks,
    windows.SiteHealth,
]


def test_delivery_writes_avoid_sort_and_limit_open_files(spark, tmp_path):
    log_df = make_log_df(spark, [print_row("p", at(9, days=n)) for n in range(20)])
    original_write = DataFrameWriter.parquet
    write_stats = []

    def write_and_record_stats(writer, path):
        original_write(writer, path)
        n_partitions = len(list(Path(urlparse(path).path).glob("delivery=*")))
        write_stats.append(
            (
                n_partitions,
                n_partitions
                < int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")),
            )
        )

    with patch.object(DataFrameWriter, "parquet", write_and_record_stats):
        delivery_counts = [
            len(list(tmp_path.iterdir()))
            for _ in deliver_by_day(log_df, [*map(day, range(1, 20))], str(tmp_path))
        ]
    assert write_stats == [(16, True), (4, True)] and delivery_counts == list(
        range(1, 21)
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path)), "delivery", "ds") == [
        (n, day(n)) for n in range(20)
    ]


@pytest.mark.parametrize("job_type", JOBS)
def test_batch_uses_small_partitions_and_restores_session_conf(spark, job_type):
    original_conf = list(map(spark.conf.get, PARTITION_SIZE_CONF_KEYS))
    batch_confs = []

    def capture_conf(job, batch_df, batch_id):
        batch_df.count()
        batch_confs.extend(
            list(map(session.conf.get, PARTITION_SIZE_CONF_KEYS))
            for session in (job.spark, batch_df.sparkSession)
        )

    with patch.object(job_type, "_process", capture_conf):
        replay(make_log_df(spark, [print_row("p", at(9))]), job_type)
    assert batch_confs == [[str(8 << 20), str(32 << 20)]] * 2
    assert list(map(spark.conf.get, PARTITION_SIZE_CONF_KEYS)) == original_conf
