"""Tests that the Bloom-style prefilter reduces shuffled rows without changing results."""

from unittest.mock import patch

import pytest

from adtally.functions import frames
from adtally.operators.attribution import with_click_delay
from adtally.session import overridden
from adtally.sources import index
from tests.rows import collect_tuples
from tests.test_scale import get_shuffle_row_counts


@pytest.fixture
def prints(spark):
    """Return synthetic prints that include null print IDs, null user IDs and duplicate print IDs."""
    return spark.range(5000, numPartitions=2).selectExpr(
        "id",
        "'MLA' AS site",
        "string(IF(id % 7 = 0, NULL, id % 4000)) AS print_id",
        "string(nullif(id % 3, 0)) AS user_id",
        "timestamp_seconds(id) AS ts",
        "DATE '1970-01-01' AS ds",
    )


def test_stored_prints_without_clicks_are_not_shuffled(spark, prints):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            max(
                get_shuffle_row_counts(
                    with_click_delay(prints, prints.filter("id % 50 = 0"), stored=True)
                )
            )
            <= 100
        )


@pytest.mark.parametrize("n_words", [1, 1 << 18])
def test_prefilter_preserves_delays_even_when_saturated(prints, n_words):
    clicks_df = prints.filter("id % 50 = 0")
    with patch.object(frames, "_SIEVE_WORDS", n_words):
        assert collect_tuples(
            with_click_delay(prints, clicks_df, stored=True)
        ) == collect_tuples(with_click_delay(prints, clicks_df))


def test_large_index_lookup_shuffles_only_stored_keys(warehouse, prints):
    clicks_df = prints.filter("id % 50 = 0 AND print_id IS NOT NULL")
    warehouse.first_clicks.append(clicks_df)
    with patch.object(index, "_BROADCAST_KEYS", 10):
        matched_df = warehouse.first_clicks.matching(prints)
    assert (
        collect_tuples(matched_df) == collect_tuples(clicks_df, *matched_df.columns)
        and max(get_shuffle_row_counts(matched_df)) <= 100
    )
