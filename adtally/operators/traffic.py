"""Log diagnostics: where events are filtered out before the fact table, and which user agents send them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join, sums
from adtally.operators.attribution import (
    is_clicked_within,
    with_click_delay,
    with_click_outcome,
)
from adtally.operators.events import parse_log, with_user_agent
from adtally.settings import DEFAULTS, PRINT_EVENT, PROGRAMMATIC_SOURCE, Settings
from adtally.sources.scratch import materialize

CLICK_WINDOWS = (60, 600, 3600, 21_600, 86_400, 259_200)

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def count_bot_traffic(
    log: DataFrame, bot_keywords: Sequence[str] = DEFAULTS.robot_words
) -> DataFrame:
    """Count log rows per day, site and ``verdict`` (``human``, ``bot`` or ``no_agent``), with bots split by keyword."""
    verdict = "CASE WHEN user_agent IS NULL THEN 'no_agent' WHEN robot_word IS NULL THEN 'human' ELSE 'bot' END"
    return (
        with_user_agent(log, bot_keywords)
        .groupBy(
            "ds", "site", F.expr(f"{verdict} AS verdict"), F.expr("robot_word AS token")
        )
        .agg(F.expr("count(*) AS n_rows"))
    )


def classify_logged_prints(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse every logged print and add its ``outcome``: the first filter it fails, or ``kept``."""
    outcome = F.when(
        ~F.coalesce(F.col("site").isin(*settings.sites), F.lit(False)), "unknown_site"
    ).otherwise(
        F.expr(f"""
            CASE WHEN ts IS NULL THEN 'bad_time'
                 WHEN user_agent IS NULL THEN 'no_agent'
                 WHEN robot_word IS NOT NULL THEN 'bot'
                 WHEN NOT has_payload THEN 'bad_payload'
                 WHEN NOT content_source <=> '{PROGRAMMATIC_SOURCE}' THEN 'other_source'
                 WHEN NOT valid <=> 'true' THEN 'not_valid'
                 ELSE 'kept' END
        """)
    )
    return parse_log(log.filter(F.col("event") == PRINT_EVENT), settings).withColumn(
        "outcome", outcome
    )


def build_print_funnel(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the row count and ``share`` of each :func:`classify_logged_prints` outcome per day and site."""
    outcomes = (
        classify_logged_prints(log, settings)
        .groupBy("ds", "site", "outcome")
        .agg(F.expr("count(*) AS n_rows"))
    )
    return outcomes.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("ds", "site")),
    )


def click_outcomes(
    clicks: DataFrame, prints: DataFrame, click_window: int = DEFAULTS.click_window
) -> DataFrame:
    """Count clicks and their distinct print ids per day, site and attribution outcome."""
    return (
        with_click_outcome(materialize(clicks, "clicks"), prints, click_window)
        .groupBy("ds", "site", "outcome")
        .agg(
            F.expr("count(*) AS n_clicks"),
            F.expr("count(DISTINCT print_id) AS n_print_ids"),
        )
    )


def click_window_sweep(
    prints: DataFrame, clicks: DataFrame, windows: Sequence[int] = CLICK_WINDOWS
) -> DataFrame:
    """Compute each campaign's CTR for several click windows, matching clicks only once. Prints are deduplicated."""
    by_window = (
        F.struct(
            F.lit(window).alias("click_window"),
            F.sum(is_clicked_within(window)).alias("n_clicks"),
        )
        for window in windows
    )
    return (
        with_click_delay(prints, clicks)
        .groupBy("site", "campaign_id", "id")
        .agg(F.expr("min(delay_ms) AS delay_ms"))
        .groupBy("site", "campaign_id")
        .agg(F.expr("count(*) AS n_prints"), F.array(*by_window).alias("by_window"))
        .selectExpr("*", "inline(by_window)")
        .selectExpr(
            "site",
            "campaign_id",
            "click_window",
            "n_prints",
            "n_clicks",
            "n_clicks / n_prints AS ctr",
        )
    )


def click_delay_quantiles(prints: DataFrame, clicks: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delay in seconds from a print to its first click, per site."""
    return (
        with_click_delay(prints, clicks, "inner")
        .filter("delay_ms IS NOT NULL")
        .groupBy("site", "id")
        .agg(F.expr("min(delay_ms) / 1000 AS delay"))
        .groupBy("site")
        .agg(
            F.expr("count(*) AS n_delays"),
            F.percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "site",
            "n_delays",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
        )
    )


def heavy_user_agents(prints: DataFrame, minimum_percent: int = 1) -> DataFrame:
    """Find the user agents that account for at least ``minimum_percent`` of a site's prints.

    ``prints`` must include ``user_agent``. Counts are exact, since the frequent agents are the ones
    that partial aggregation reduces most.
    """
    agent_counts = prints.groupBy("site", "user_agent").agg(
        F.expr("count(*) AS n_prints")
    )
    site_totals = (
        agent_counts.groupBy("site")
        .agg(*sums("n_prints"))
        .withColumnRenamed("n_prints", "site_prints")
    )
    return lookup_join(agent_counts, site_totals, ["site"]).filter(
        f"100 * n_prints >= {minimum_percent} * site_prints"
    )
