"""Which published parameters the bidder had in hand when each impression was served, and how well they predicted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import lookup_join, sums
from adtally.functions.literals import not_null_predicate
from adtally.operators.artifacts import explode_creative_entries
from adtally.operators.attribution import is_clicked_within, with_click_delay
from adtally.schemas import IDS
from adtally.settings import CONVERSION_STRATEGY, DEFAULTS
from adtally.sources.scratch import materialize

# A published artifact expires after a week.
ARTIFACT_LIFETIME_HOURS = 168

_HOUR_MICROS = HOUR_SECONDS * 1_000_000
_RELEASE_COLUMNS = ("site", "version", "published_at")


def with_active_release(
    prints: DataFrame, lines: DataFrame, lifetime_hours: int = ARTIFACT_LIFETIME_HOURS
) -> DataFrame:
    """Add the ``version`` and ``published_at`` of the site's latest release at ``ts``, null if none or expired.

    Each release is listed under the clock hours in which it was in force. That makes the as-of join
    an equi-join in which a print meets only the releases of its own hour.
    """
    superseded = F.lead("since").over(Window.partitionBy("site").orderBy("since"))
    hours_in_force = (
        lines.groupBy("site", "published_at")
        .agg(
            F.expr("max(version) AS version"),
            F.expr("unix_micros(published_at) AS since"),
        )
        .withColumn(
            "until", F.least(superseded, F.col("since") + lifetime_hours * _HOUR_MICROS)
        )
        .selectExpr(
            "* EXCEPT (site)",
            "site AS release_site",
            f"explode(sequence(floor(since / {_HOUR_MICROS}), floor(until / {_HOUR_MICROS}))) AS clock_hour",
        )
    )
    in_force = F.expr(f"""
        site = release_site AND floor(unix_micros(ts) / {_HOUR_MICROS}) = clock_hour
        AND unix_micros(ts) >= since AND unix_micros(ts) < until
    """)
    # Once written, the list has a known size. If that is small it is broadcast, and no print is shuffled.
    joined = prints.join(materialize(hours_in_force, "release-hours"), in_force, "left")
    return joined.select(*prints.columns, "version", "published_at")


def served_parameter_mix(prints: DataFrame, lines: DataFrame) -> DataFrame:
    """Prints per day, site and ``basis``: ``own``, ``default``, ``unlisted`` or ``no_artifact``.

    ``lines`` are the releases of the one artifact that the bidder loads.
    """
    line_item_key = (*_RELEASE_COLUMNS, "campaign_id", "line_item_id")
    creative_key = (*line_item_key, "creative_id")
    creatives = (
        explode_creative_entries(lines)
        .filter("campaign_id IS NOT NULL AND line_item_id IS NOT NULL")
        .groupBy(*creative_key)
        .agg(F.expr("count(default_alpha) AS n_defaults"))
    )
    line_items = creatives.groupBy(*line_item_key).agg(
        F.expr("sum(n_defaults) > 0 AS has_default")
    )
    served = (
        with_active_release(prints, lines)
        .groupBy("ds", *_RELEASE_COLUMNS, *IDS)
        .agg(F.expr("count(*) AS n_prints"))
    )
    basis = """
        CASE WHEN published_at IS NULL THEN 'no_artifact'
             WHEN n_defaults IS NOT NULL AND creative_id IS NOT NULL THEN 'own'
             WHEN has_default THEN 'default'
             ELSE 'unlisted' END AS basis
    """
    listed = lookup_join(
        lookup_join(served, creatives, creative_key), line_items, line_item_key
    )
    return listed.groupBy("ds", "site", F.expr(basis)).agg(*sums("n_prints"))


def release_calibration(
    prints: DataFrame,
    clicks: DataFrame,
    lines: DataFrame,
    strategies: DataFrame,
    click_window: int = DEFAULTS.click_window,
) -> DataFrame:
    """Per release, day and ``basis``, the clicks that its parameters predicted and those that followed.

    A print's prediction is the mean of its creative's Beta distribution, or of its line item's default if the creative
    is not listed. Prints without usable parameters are left out, and so are campaigns whose parameters predict orders.
    All prints of a creative share a prediction, so they are counted before they meet the parameters.
    """
    line_item_key = (*_RELEASE_COLUMNS, "campaign_id", "line_item_id")
    creative_key = (*line_item_key, "creative_id")
    listed = (
        explode_creative_entries(lines)
        .filter(not_null_predicate(line_item_key))
        .groupBy(*creative_key)
    )
    listed = materialize(
        listed.agg(
            _max_valid_parameters("").alias("own"),
            _max_valid_parameters("default_").alias("fallback"),
        ),
        "pairs",
    )
    creatives = listed.filter("creative_id IS NOT NULL").selectExpr(
        *creative_key, "own", "true AS is_listed"
    )
    line_items = listed.groupBy(*line_item_key).agg(F.expr("max(fallback) AS fallback"))

    decided = with_click_delay(prints.distinct(), clicks).withColumn(
        "n_clicks", is_clicked_within(click_window)
    )
    served = with_active_release(decided, lines).groupBy("ds", *creative_key)
    served = served.agg(F.expr("count(*) AS n_prints"), *sums("n_clicks"))
    for_orders = strategies.filter(F.col("strategy") == CONVERSION_STRATEGY)
    for_clicks = lookup_join(served, for_orders, ["campaign_id"], "left_anti")
    return (
        lookup_join(
            lookup_join(for_clicks, creatives, creative_key), line_items, line_item_key
        )
        .selectExpr(
            "*",
            "IF(is_listed, 'own', 'default') AS basis",
            "IF(is_listed, own, fallback) AS pair",
        )
        .filter("pair IS NOT NULL")
        .withColumn("p", F.expr("pair.a / (pair.a + pair.b)"))
        .groupBy(*_RELEASE_COLUMNS, "ds", "basis")
        .agg(
            *sums("n_prints", "n_clicks"),
            F.expr("sum(n_prints * p) AS expected_clicks"),
            F.expr(
                "sum(n_clicks * (1 - p) * (1 - p) + (n_prints - n_clicks) * p * p) / sum(n_prints) AS brier_score"
            ),
        )
    )


def _max_valid_parameters(prefix: str) -> Column:
    """The greatest alpha, then beta, among the pairs of a group whose values are both finite and positive."""
    a, b = f"{prefix}alpha", f"{prefix}beta"
    is_usable = f"{a} > 0 AND {b} > 0 AND greatest({a}, {b}) < double('Infinity')"
    return F.expr(f"max(IF({is_usable}, struct({a} AS a, {b} AS b), NULL))")
