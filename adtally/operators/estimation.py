"""Estimate Beta parameters for the bidder, which samples each creative's rate from Beta(alpha, beta).

All estimates start from a uniform Beta(1, 1) prior, adding successes to alpha and failures to beta. A success
is a conversion in campaigns with the ``conversion`` strategy and a click in all others. Values are never
clamped, so that the output checks can detect the effects of invalid counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number
from adtally.functions.frames import sums
from adtally.schemas import COUNTS, CREATIVE_KEY, LINE_ITEM_KEY
from adtally.settings import CONVERSION_STRATEGY, DEFAULTS, Settings

# A creative keeps its click history when its line item moves to another campaign.
HISTORY_KEY = ("site", "line_item_id", "creative_id")
TRAILING_SUMS = (
    "window_rows",
    "window_prints",
    "window_clicks",
    "past_rows",
    "past_prints",
    "past_clicks",
)
POSTERIOR_COLUMNS = (*CREATIVE_KEY, "strategy", "basis", "alpha", "beta")

_IS_CONVERSION_STRATEGY = f"strategy <=> '{CONVERSION_STRATEGY}'"
SUCCESSES = f"IF({_IS_CONVERSION_STRATEGY}, n_conversions, n_clicks)"


def aggregate_creative_stats(
    hourly_facts: DataFrame, today: date, window_days: int = DEFAULTS.window_days
) -> DataFrame:
    """Aggregate hourly facts into the estimation inputs: lifetime totals and ``TRAILING_SUMS`` per creative.

    Each day in the window is its own period. All earlier days share one period, and today and later share
    another. The aggregation state per creative is therefore bounded and can be maintained in a streaming query.
    """
    day_before_window = today - timedelta(days=window_days + 1)
    period = F.least(F.greatest("ds", F.lit(day_before_window)), F.lit(today))
    periods = hourly_facts.filter("creative_id IS NOT NULL").withColumns(
        {"period": period, "first_hour": hour_number(), "last_hour": hour_number()}
    )
    # The final aggregation has to sort its input, so reduce the row count with a hash aggregation first.
    range_aggs = F.expr("min(first_hour) AS first_hour"), F.expr(
        "max(last_hour) AS last_hour"
    )
    periods = periods.groupBy(*CREATIVE_KEY, "strategy", "period").agg(
        *sums(*COUNTS), *range_aggs
    )
    is_past = f"period < DATE '{today}'"
    period_filters = {
        "past": is_past,
        "window": f"{is_past} AND period > DATE '{day_before_window}'",
    }
    metric_templates = {
        "rows": "bigint(size(collect_set(period) FILTER (WHERE {})))",
        "prints": "sum(IF({}, n_prints, 0))",
        "clicks": "sum(IF({}, n_clicks, 0))",
    }
    trailing_aggs = (
        F.expr(f"{template.format(condition)} AS {prefix}_{metric}")
        for prefix, condition in period_filters.items()
        for metric, template in metric_templates.items()
    )
    hours = F.expr("max(last_hour) - min(first_hour) + 1 AS hours")
    return periods.groupBy(*CREATIVE_KEY).agg(
        F.expr("max(strategy) AS strategy"), *sums(*COUNTS), hours, *trailing_aggs
    )


def compute_trailing_counts(
    hourly_facts: DataFrame, today: date, window_days: int = DEFAULTS.window_days
) -> DataFrame:
    """Sum prints and clicks over the ``window_days`` before today, or over all past days if the window has a gap."""
    history = hourly_facts.filter((F.col("ds") < today) & F.isnotnull("line_item_id"))
    stats = aggregate_creative_stats(history, today, window_days)
    return _with_click_basis(
        stats.groupBy(*HISTORY_KEY).agg(*sums(*TRAILING_SUMS)), window_days
    ).selectExpr(
        *HISTORY_KEY,
        "window_rows",
        "click_basis AS basis",
        "basis_prints AS n_prints",
        "basis_clicks AS n_clicks",
    )


def filter_eligible_creatives(
    totals: DataFrame, minimum_prints: int = DEFAULTS.minimum_prints
) -> DataFrame:
    """Keep the creatives with enough lifetime prints to get their own parameters."""
    return totals.filter(F.col("n_prints") >= minimum_prints)


def pool_histories(stats: DataFrame, *also_by: str) -> DataFrame:
    """Sum each creative's ``TRAILING_SUMS`` across all campaigns its line item has run in."""
    history_window = Window.partitionBy(*HISTORY_KEY, *also_by)
    return stats.withColumns(
        {column: F.sum(column).over(history_window) for column in TRAILING_SUMS}
    )


def with_posterior(
    pooled_stats: DataFrame, window_days: int = DEFAULTS.window_days
) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` and their ``basis`` to the output of :func:`pool_histories`.

    Conversions are rare, so the ``conversion`` basis uses the creative's lifetime totals. Clicks use the
    ``window`` basis and fall back to ``history``; a creative with neither has the basis ``none``.
    """
    basis_sql = f"""
        CASE WHEN {_IS_CONVERSION_STRATEGY} THEN 'conversion'
             WHEN past_rows > 0 AND line_item_id IS NOT NULL THEN click_basis
             ELSE 'none' END
    """
    trials = "CASE basis WHEN 'conversion' THEN n_prints WHEN 'none' THEN 0 ELSE basis_prints END"
    successes = "CASE basis WHEN 'conversion' THEN n_conversions WHEN 'none' THEN 0 ELSE basis_clicks END"
    return (
        _with_click_basis(pooled_stats, window_days)
        .selectExpr("*", f"{basis_sql} AS basis")
        .selectExpr(
            "*",
            f"double({successes}) + 1 AS alpha",
            f"double({trials} - {successes}) + 1 AS beta",
        )
    )


def compute_creative_estimates(
    hourly_facts: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute eligible creatives' parameters and the totals for :func:`compute_line_item_defaults` in one scan."""
    pooled_stats = pool_histories(
        aggregate_creative_stats(hourly_facts, today, settings.window_days)
    )
    return filter_eligible_creatives(
        with_posterior(pooled_stats, settings.window_days), settings.minimum_prints
    )


def creative_posteriors(
    hourly_facts: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the posterior Beta parameters of every eligible creative."""
    return compute_creative_estimates(hourly_facts, today, settings).select(
        *POSTERIOR_COLUMNS
    )


def aggregate_line_item_totals(
    totals: DataFrame,
    minimum_prints: int = DEFAULTS.minimum_prints,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Sum the counts of each line item's eligible creatives and take their maximum ``hours`` and ``strategy``."""
    return (
        filter_eligible_creatives(totals, minimum_prints)
        .filter("campaign_id IS NOT NULL AND line_item_id IS NOT NULL")
        .groupBy(*LINE_ITEM_KEY, *also_by)
        .agg(
            F.expr("max(strategy) AS strategy"),
            F.expr("count(*) AS n_creatives"),
            *sums(*COUNTS),
            F.expr("max(hours) AS hours"),
        )
    )


def compute_line_item_defaults(
    totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each line item's cold-start parameters for new creatives from hourly averages per eligible creative."""
    defaults = with_default(
        aggregate_line_item_totals(totals, settings.minimum_prints),
        float(settings.divider),
    )
    return defaults.withColumn("epsilon", F.lit(float(settings.epsilon)))


def with_default(line_items: DataFrame, divider: float | Column) -> DataFrame:
    """Add the default ``alpha`` and ``beta`` to the output of :func:`aggregate_line_item_totals`."""
    successes = F.expr(SUCCESSES)
    creative_hours = F.expr("n_creatives * hours") * divider
    failures = F.col("n_prints") - successes
    return line_items.withColumns(
        {"alpha": successes / creative_hours + 1, "beta": failures / creative_hours + 1}
    )


def _with_click_basis(pooled_stats: DataFrame, window_days: int) -> DataFrame:
    is_window_complete = f"window_rows >= {window_days}"
    return pooled_stats.selectExpr(
        "*",
        f"IF({is_window_complete}, 'window', 'history') AS click_basis",
        f"IF({is_window_complete}, window_prints, past_prints) AS basis_prints",
        f"IF({is_window_complete}, window_clicks, past_clicks) AS basis_clicks",
    )
