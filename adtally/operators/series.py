"""Time series, pivots and subtotal aggregations for line item performance charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range, lookup_join, sums
from adtally.schemas import COUNTS, CREATIVE_KEY, LINE_ITEM_KEY

_CTR = "try_divide(n_clicks, n_prints) AS ctr"


def build_ctr_series(hourly: DataFrame, start: date | None = None) -> DataFrame:
    """Aggregate prints, clicks and CTR (a fraction) per creative and day. The result supports predicate pushdown."""
    filtered = filter_date_range(hourly, start, None).filter("creative_id IS NOT NULL")
    return (
        filtered.groupBy(*CREATIVE_KEY, "ds")
        .agg(*sums("n_prints", "n_clicks"))
        .selectExpr("*", _CTR)
    )


def with_print_share(series: DataFrame) -> DataFrame:
    """Add ``print_share``, the creative's fraction of its line item's daily prints."""
    keys = (*LINE_ITEM_KEY, "ds")
    # Counting ctr makes both sides of the join read the same columns, so Spark can reuse a single scan.
    daily_totals = series.groupBy(*keys).agg(
        F.expr("count(ctr) AS n_rates"), F.expr("sum(n_prints) AS day_prints")
    )
    share = F.expr("IF(n_rates > 0, try_divide(n_prints, day_prints), NULL)")
    return (
        lookup_join(series, daily_totals, keys)
        .withColumn("print_share", share)
        .drop("n_rates", "day_prints")
    )


def with_cumulative_ctr(series: DataFrame) -> DataFrame:
    """Add each creative's cumulative prints, clicks and CTR, including the current day."""
    window = Window.partitionBy(*CREATIVE_KEY).orderBy("ds")
    running_totals = {
        "cum_prints": F.sum("n_prints").over(window),
        "cum_clicks": F.sum("n_clicks").over(window),
    }
    return series.withColumns(running_totals).withColumn(
        "cum_ctr", F.try_divide("cum_clicks", "cum_prints")
    )


def pivot_to_columns(series: DataFrame, line_item_id: int | None = None) -> DataFrame:
    """Pivot one line item's daily series into ``prints_<id>`` and ``ctr_<id>`` columns per creative.

    Counts are summed across sites and campaigns, and values are null on days a creative did not run. Defaults to the
    line item with the most prints, breaking ties by smallest id. Spark raises an error if the number of creatives
    exceeds ``spark.sql.pivotMaxValues``; :func:`pivot_to_arrays` has no such limit.
    """
    if line_item_id is None:
        totals = (
            series.filter("line_item_id IS NOT NULL")
            .groupBy("line_item_id")
            .agg(*sums("n_prints"))
        )
        top_line_item = totals.orderBy(F.desc("n_prints"), "line_item_id").first()
        line_item_id = top_line_item and top_line_item.line_item_id
    keys = ("line_item_id", "ds")
    prints = F.sum("n_prints")
    by_day = series.filter(F.col("line_item_id") == line_item_id).groupBy(*keys)
    wide = by_day.pivot("creative_id").agg(
        prints.alias("prints"), F.try_divide(F.sum("n_clicks"), prints).alias("ctr")
    )
    return wide.toDF(
        *keys,
        *("_".join(reversed(name.split("_"))) for name in wide.columns[len(keys) :]),
    )


def pivot_to_arrays(series: DataFrame) -> DataFrame:
    """Pivot all line items into ``prints`` and ``ctrs`` arrays aligned with ``creative_ids``.

    A creative with no row for a given day gets nulls, not zeros.
    """
    present_entries = F.expr(
        "collect_list(struct(creative_id, n_prints, ctr)) AS present"
    )
    daily = series.groupBy(*LINE_ITEM_KEY, "ds").agg(present_entries)
    line_item_creatives = (
        daily.selectExpr(*LINE_ITEM_KEY, "inline(present)")
        .groupBy(*LINE_ITEM_KEY)
        .agg(F.expr("collect_set(creative_id) AS roster"))
    )
    missing_entries = """transform(
        array_except(roster, present.creative_id),
        id -> struct(id AS creative_id, bigint(NULL) AS n_prints, double(NULL) AS ctr)
    )"""
    return (
        lookup_join(daily, line_item_creatives, LINE_ITEM_KEY)
        .withColumn("cells", F.expr(f"sort_array(present || {missing_entries})"))
        .selectExpr(
            *LINE_ITEM_KEY,
            "ds",
            "cells.creative_id AS creative_ids",
            "cells.n_prints AS prints",
            "cells.ctr AS ctrs",
        )
    )


def summarize_creatives(hourly: DataFrame) -> DataFrame:
    """Aggregate prints, clicks and CTR per creative, with a subtotal row per line item flagged by ``is_total``."""
    count_aggs = sums("n_prints", "n_clicks")
    creatives = (
        hourly.filter("creative_id IS NOT NULL").groupBy(*CREATIVE_KEY).agg(*count_aggs)
    )
    return (
        creatives.groupingSets([CREATIVE_KEY, LINE_ITEM_KEY], *CREATIVE_KEY)
        .agg(F.expr("grouping(creative_id) = 1 AS is_total"), *count_aggs)
        .selectExpr("*", _CTR)
    )


def weekly_strategy_performance(hourly: DataFrame) -> DataFrame:
    """Aggregate counts and rates per week, with weeks starting on Monday.

    The ``grain`` column gives the aggregation level: ``site_strategy``, ``site``, ``strategy`` or ``all``.
    """
    grain = "element_at(array('site_strategy', 'site', 'strategy', 'all'), 1 + 2 * grouping(site) + grouping(strategy))"
    dimensions = ("week_start", "site", "strategy")
    grouping_sets = [
        dimensions,
        ("week_start", "site"),
        ("week_start", "strategy"),
        ("week_start",),
    ]
    return (
        hourly.withColumn("week_start", F.trunc("ds", "week"))
        .groupBy(*dimensions, "campaign_id")
        .agg(*sums(*COUNTS))
        .groupingSets(grouping_sets, *dimensions)
        .agg(
            F.expr(f"{grain} AS grain"),
            F.expr("count(DISTINCT campaign_id) AS n_campaigns"),
            *sums(*COUNTS),
        )
        .select("week_start", "grain", "site", "strategy", "n_campaigns", *COUNTS)
        .selectExpr("*", _CTR, "try_divide(n_conversions, n_prints) AS cvr")
    )
