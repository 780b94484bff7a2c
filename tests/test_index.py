"""Tests that index lookups return all matching rows while scanning few files."""

from collections import Counter
from functools import partial
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest

from adtally.functions.bloom import probe_bloom_filter, build_bloom_filter
from adtally.sources import files
from adtally.sources.index import KeyIndex
from tests.rows import collect_tuples

DAY_MS = 86_400_000


def entries(spark, id_range, key="string(id)"):
    """Build index entries with 1,000 IDs per day and, by default, a unique key per row."""
    return spark.range(id_range.start, id_range.stop, id_range.step, 2).selectExpr(
        f"{key} AS key",
        "date_from_unix_date(int(id DIV 1000)) AS ds",
        f"timestamp_millis(id * {DAY_MS // 1000}) AS ts",
    )


def get_scanned_partitions(df):
    return {Path(file).parent for file in df.inputFiles() if "/rows/" in file}


@pytest.fixture
def make_index(spark, tmp_path):
    return partial(
        KeyIndex,
        spark,
        str(tmp_path / "index"),
        "key STRING, ds DATE, ts TIMESTAMP",
        ("key",),
    )


@pytest.mark.parametrize("size", [0, 1, 50, 100_000])
def test_bloom_filter_accepts_inserted_hashes_and_rejects_a_million_others(size):
    inserted_hashes, absent_hashes = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 10**6), [size]
    )
    bloom = build_bloom_filter(inserted_hashes)
    assert np.array_equal(
        probe_bloom_filter(bloom, np.append(absent_hashes, inserted_hashes)),
        inserted_hashes,
    )


def test_lookup_scans_same_partitions_after_history_grows_tenfold(spark, make_index):
    index = make_index(slot_rows=500)
    expected_df = entries(spark, range(100, 2000, 1000))
    scanned_partitions = []
    for id_range in (range(2000), range(2000, 20_000)):
        index.append(entries(spark, id_range))
        matched_df = index.matching(
            expected_df.union(entries(spark, range(5000), key="'absent' || id"))
        )
        assert collect_tuples(matched_df) == collect_tuples(expected_df)
        scanned_partitions.append(get_scanned_partitions(matched_df))
    assert (
        scanned_partitions[0] == scanned_partitions[1]
        and len(scanned_partitions[0]) == 2
    )


def test_partition_count_scales_with_append_size_and_old_partitions_are_pruned(
    spark, make_index
):
    index = make_index(slot_rows=150)
    skewed_key_expr = "IF(id % 3 = 0, 'hot', string(nullif(id, 1001)))"
    index.append(entries(spark, range(10), skewed_key_expr))
    index.append(entries(spark, range(1000, 2000), skewed_key_expr))
    assert [
        len(list(segment.glob("rows/place=*")))
        for segment in sorted(Path(index.path).iterdir())
    ] == [1, 8]
    all_entries_df = entries(spark, range(2000), skewed_key_expr)
    assert index.matching(all_entries_df).count() == 10 + 999
    recent_df = index.matching(
        all_entries_df.filter("key = 'hot'"), since_ms=str(DAY_MS * 1995 // 1000)
    )
    assert (recent_df.count(), len(get_scanned_partitions(recent_df))) == (2, 1)


def test_small_appends_are_merged_and_interrupted_merge_loses_no_data(
    spark, make_index
):
    index = make_index(fan_in=2, max_appends=2)
    original_move = files.move
    all_entries_df = entries(spark, range(40))

    def fail_on_merge(spark, source, target):
        if target.endswith("-2"):
            raise InterruptedError
        original_move(spark, source, target)

    index.append(entries(spark, range(10)))
    with patch.object(files, "move", fail_on_merge), pytest.raises(InterruptedError):
        index.append(entries(spark, range(10, 20)))
    assert index.matching(all_entries_df).count() == 20
    for start_id in (20, 30):
        index.append(entries(spark, range(start_id, start_id + 10)))
    matched_df = index.matching(all_entries_df)
    assert collect_tuples(matched_df) == collect_tuples(all_entries_df)
    assert sorted(
        partition.parents[1].name for partition in get_scanned_partitions(matched_df)
    ) == ["0000000000-2", "0000000002-2"]
    assert [Path(folder).name for folder in index.superseded()] == [
        f"000000000{i}-1" for i in range(4)
    ]


def test_absent_key_is_probed_once_per_multi_day_segment(spark, make_index):
    index = make_index(slot_rows=4000, overview_days=4)
    original_build_probes = KeyIndex._questions
    probe_counts = Counter()

    def spy_build_probes(index, table, *args, **kwargs):
        probes_df = original_build_probes(index, table, *args, **kwargs)
        for segment, n_hashes in probes_df.selectExpr(
            "segment", "size(hashes)"
        ).collect():
            probe_counts[table, int(segment.partition("-")[0])] += n_hashes
        return probes_df

    for id_range in (range(20_000), range(20_000, 30_000), range(30_000, 31_000)):
        index.append(entries(spark, id_range))
    expected_df = entries(spark, range(20_500, 31_000, 5000))
    with patch.object(KeyIndex, "_questions", spy_build_probes):
        matched_df = index.matching(
            expected_df.union(entries(spark, range(9997), key="'absent' || id"))
        )
    assert (
        collect_tuples(matched_df) == collect_tuples(expected_df)
        and len(get_scanned_partitions(matched_df)) == 3
    )
    all_key_probe_counts = dict.fromkeys(
        [("overview", 0), ("overview", 1), ("summaries", 2)], 10_000
    )
    assert probe_counts == all_key_probe_counts | {("summaries", 1): 2 * 10}


def test_merge_builds_one_overview_for_separately_appended_days(spark, make_index):
    index = make_index(fan_in=2, overview_days=2)
    repeating_key_expr = "string(id % 700)"
    for start_id in (0, 1000):
        index.append(
            entries(spark, range(start_id, start_id + 1000), repeating_key_expr)
        )
    assert [folder.parent.name for folder in Path(index.path).glob("*/overview")] == [
        "0000000000-2"
    ]
    expected_df = entries(spark, range(5, 2000, 700), repeating_key_expr)
    assert collect_tuples(index.matching(expected_df)) == collect_tuples(expected_df)
    assert [
        index.matching(expected_df, since_ms=str(days * DAY_MS)).count()
        for days in (1, 2)
    ] == [1, 0]
    assert index.matching(entries(spark, range(3), "'absent'")).isEmpty()


def test_empty_index_returns_no_matches(spark, make_index):
    index = make_index()
    probes_df = entries(spark, range(3))
    assert not index.exists() and index.matching(probes_df).isEmpty()
    index.append(entries(spark, range(3), key="string(NULL)"))
    assert index.exists() and index.matching(probes_df).isEmpty()
