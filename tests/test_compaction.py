"""Tests that compaction rewrites data files without changing any rows."""

from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from adtally.sources import tables
from adtally.sources.compaction import compact
from adtally.sources.tables import Table
from tests.rows import (
    DAY,
    at,
    list_data_files,
    day,
    fact_row,
    make_facts_df,
    print_row,
    find_rewritten_partitions,
    collect_tuples,
)


@pytest.fixture
def crowded(spark, warehouse):
    """Return a fact table with one day in a single file and another in two partitions of two files each."""
    duplicate_rows = [fact_row(), fact_row(), fact_row(site=""), fact_row(site=None)]
    for rows in ([*duplicate_rows, fact_row(day(1))], duplicate_rows):
        warehouse.facts.append(make_facts_df(spark, rows))
    return warehouse.facts


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(crowded):
    rows, files_before = collect_tuples(crowded.read()), list_data_files(crowded)
    compact(crowded)
    assert collect_tuples(crowded.read()) == rows and len(list_data_files(crowded)) == 3
    assert {
        partition[:13] for partition in find_rewritten_partitions(crowded, files_before)
    } == {"ds=2024-01-10"}
    files_before = list_data_files(crowded)
    compact(crowded)
    assert list_data_files(crowded) == files_before


def test_large_partition_is_compacted_to_target_file_size(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "noise BIGINT, part INT", ("part",))
    ids_df = spark.range(40_000, numPartitions=16)
    df = ids_df.selectExpr("xxhash64(id) AS noise", "IF(id % 100 = 0, NULL, 1) AS part")
    df.write.partitionBy("part").parquet(table.path)
    compact(table, target_bytes=100_000)
    assert sorted(
        Counter(Path(file).parent for file in list_data_files(table)).values()
    ) == [1, 4]
    assert (
        max(Path(table.path, file).stat().st_size for file in list_data_files(table))
        < 100_000
    )
    assert collect_tuples(table.read()) == collect_tuples(df)


def test_original_files_are_preserved_on_row_count_mismatch(crowded):
    files_before = list_data_files(crowded)
    original_written_to = tables.written_to
    with patch.object(
        tables, "written_to", lambda df, path: original_written_to(df.distinct(), path)
    ):
        with pytest.raises(OSError, match="differ in number"):
            compact(crowded)
    crowded.recover()
    assert list_data_files(crowded) == files_before


def test_rerun_recovers_partially_written_partition(crowded):
    rows = collect_tuples(crowded.read())
    original_overwrite = Table.overwrite_partitions

    def write_one_row_and_fail(self, df, deal):
        original_overwrite(self, df.limit(1), deal)
        raise InterruptedError

    with patch.object(
        Table, "overwrite_partitions", write_one_row_and_fail
    ), pytest.raises(InterruptedError):
        compact(crowded)
    assert crowded.read().count() < len(rows)
    compact(crowded)
    assert collect_tuples(crowded.read()) == rows and len(list_data_files(crowded)) == 3


def test_log_compaction_reports_before_and_after_stats_per_site(plan):
    prints = [print_row("p", at(hour), event_data="añ") for hour in (0, 5, 6, 23)]
    malformed_rows = [
        print_row("p", at(0), site=site, event_data=None, server_timestamp=None)
        for site in ("MLA", "", None)
    ]
    assert plan("compact_log_store", ad_log=[*prints, prints[0], *malformed_rows]) == [
        (DAY, None, 1, 1, 0, 1, 1),
        (DAY, "", 1, 1, 0, 1, 1),
        (DAY, "MLA", 6, 5, 15, 4, 1),
    ]
