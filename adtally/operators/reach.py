"""Approximate distinct counts over overlapping periods, computed by merging daily theta sketches.

A sketch retains only the smallest hashes. Its size is bounded, so a skewed campaign with a third of all
traffic shuffles no more data than any other. Small counts are exact and, unlike with HyperLogLog,
estimates do not depend on row order or duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import sums
from adtally.settings import SITES

# 2^13 hashes take 64 kB and give a standard error of 1.1%.
_LOG2_HASHES = 13


def estimate_campaign_reach(prints: DataFrame) -> DataFrame:
    """Count prints and estimate distinct users per campaign and day. Rows with a null ``ds`` cover all days."""
    campaign_key = ("site", "campaign_id")
    return (
        prints.filter("campaign_id IS NOT NULL")
        .groupBy(*campaign_key, "ds")
        .agg(
            F.expr("count(*) AS n_prints"),
            _build_theta_sketch("user_id").alias("users"),
        )
        .groupingSets([(*campaign_key, "ds"), campaign_key], *campaign_key, "ds")
        .agg(
            *sums("n_prints"), F.theta_sketch_estimate(_merged("users")).alias("reach")
        )
    )


def estimate_rolling_coverage(
    hourly: DataFrame, window_days: int = 7, sites: Sequence[str] = SITES
) -> DataFrame:
    """Sum prints and estimate active campaigns, line items and creatives over the ``window_days`` ending on each day."""
    id_column_by_metric = {
        "n_campaigns": "campaign_id",
        "n_line_items": "line_item_id",
        "n_creatives": "creative_id",
    }
    trailing_window = (
        Window.partitionBy("site")
        .orderBy(F.unix_date("ds"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        hourly.filter(F.col("site").isin(*sites) & (F.col("n_prints") > 0))
        .groupBy("site", "ds", *id_column_by_metric.values())
        .agg(*sums("n_prints"))
        .groupBy("site", "ds")
        .agg(
            *sums("n_prints"),
            *(
                _build_theta_sketch(column).alias(metric)
                for metric, column in id_column_by_metric.items()
            ),
        )
        .select(
            "site",
            "ds",
            F.sum("n_prints").over(trailing_window).alias("n_prints"),
            *(
                F.theta_sketch_estimate(_merged(metric).over(trailing_window)).alias(
                    metric
                )
                for metric in id_column_by_metric
            ),
        )
    )


def _build_theta_sketch(column: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG2_HASHES
    )


def _merged(sketch_column: str) -> Column:
    return F.theta_union_agg(sketch_column, _LOG2_HASHES)
