"""Build the hourly fact table: prints, clicked prints and orders per creative and local hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join, create_sites_df, sums
from adtally.functions.literals import not_null_predicate
from adtally.functions.payload import extract_scalar, with_parsed_json
from adtally.operators.attribution import attribute_clicks
from adtally.operators.events import (
    IS_COUNTED_CLICK,
    IS_COUNTED_PRINT,
    select_human_events,
)
from adtally.schemas import CREATIVE_KEY, HOUR_KEY, IDS
from adtally.settings import (
    CLICK_EVENT,
    DEFAULTS,
    PRINT_EVENT,
    PROGRAMMATIC_CAMPAIGN,
    Settings,
)


def campaign_strategies(campaigns: DataFrame) -> DataFrame:
    """Return one row per programmatic campaign with the ``strategy`` from its double-encoded JSON ``goal``.

    Campaigns are deduplicated by taking the maximum strategy, which prevents fan-out when joined to the facts.
    """
    programmatic = campaigns.filter(F.col("campaign_type") == PROGRAMMATIC_CAMPAIGN)
    encoded_goals = programmatic.selectExpr(
        "campaign_id", r"""IF(goal RLIKE r'^\s*"', goal, NULL) AS goal"""
    )
    decoded_goals = with_parsed_json(encoded_goals, "content", "goal", "STRING")
    goals = with_parsed_json(
        decoded_goals, "fields", "content", "STRUCT<strategy: STRING>"
    )
    return goals.groupBy("campaign_id").agg(
        F.max(extract_scalar("fields", "strategy", "content")).alias("strategy")
    )


def aggregate_hourly_clicks(
    prints: DataFrame,
    clicks: DataFrame,
    click_window: int = DEFAULTS.click_window,
    stored: bool = False,
) -> DataFrame:
    """Count prints and clicked prints per creative and hour. Clicks are attributed to the hour of their print."""
    return (
        attribute_clicks(prints, clicks, click_window, stored)
        .groupBy(*HOUR_KEY)
        .agg(F.expr("count(*) AS n_prints"), F.expr("sum(target) AS n_clicks"))
        .selectExpr(
            *HOUR_KEY, "CAST(NULL AS STRING) AS sample_type", "n_prints", "n_clicks"
        )
    )


def aggregate_hourly_conversions(conversions: DataFrame) -> DataFrame:
    """Count distinct orders per creative and hour. An order reported in two different hours counts in both."""
    return conversions.groupBy(*HOUR_KEY).agg(
        F.expr("count(DISTINCT order_id) AS n_conversions")
    )


def attach_conversions(counts: DataFrame, conversion_counts: DataFrame) -> DataFrame:
    """Left join ``n_conversions``. Orders with a null join key, or in an hour without prints, are dropped."""
    return counts.join(conversion_counts, list(HOUR_KEY), "left").fillna(
        {"n_conversions": 0}
    )


def attach_strategy(counts: DataFrame, strategies: DataFrame) -> DataFrame:
    """Add the campaign's ``strategy``, or null for unknown campaigns."""
    return lookup_join(
        counts, strategies.filter("campaign_id IS NOT NULL"), ["campaign_id"]
    )


def hourly_facts(
    prints: DataFrame,
    clicks: DataFrame,
    conversions: DataFrame,
    campaigns: DataFrame,
    click_window: int = DEFAULTS.click_window,
    stored: bool = False,
) -> DataFrame:
    """Build hourly fact rows from cleaned events. If they are ``stored``, they are read twice to avoid a shuffle."""
    counts = attach_conversions(
        aggregate_hourly_clicks(prints, clicks, click_window, stored),
        aggregate_hourly_conversions(conversions),
    )
    return attach_strategy(counts, campaign_strategies(campaigns))


def aggregate_daily_counts_fast(
    log: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count logged prints and clicks per creative and day in a single scan, without click attribution.

    Clicks are grouped by their own date and ids and are not deduplicated, so they can exceed the
    prints. Clicks with a null ad id are excluded.
    """
    has_ids = not_null_predicate(IDS)
    events = select_human_events(log, [PRINT_EVENT, CLICK_EVENT], settings, timed=False)
    return (
        events.groupBy("ds", *CREATIVE_KEY)
        .agg(
            F.expr(f"count_if({IS_COUNTED_PRINT}) AS n_prints"),
            F.expr(f"count_if({IS_COUNTED_CLICK} AND {has_ids}) AS n_clicks"),
        )
        .filter("n_prints > 0")
    )


def compute_site_activity(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count valid logged prints per site, ignoring timestamps. Sites with at least one print are ``active``."""
    prints = select_human_events(log, [PRINT_EVENT], settings, timed=False).filter(
        IS_COUNTED_PRINT
    )
    return (
        prints.selectExpr("site", "1 AS n_prints")
        .unionByName(
            create_sites_df(log.sparkSession, settings.sites), allowMissingColumns=True
        )
        .groupBy("site")
        .agg(*sums("n_prints"))
        .withColumn("active", F.expr("n_prints > 0"))
    )
