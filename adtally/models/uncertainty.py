"""Summaries of the published posteriors: credible intervals, probability of being best, and leader traffic share."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.beta import (
    beta_quantiles,
    log_cdf_increments,
    log_odds_bounds,
    log_odds_stddev,
)
from adtally.functions.frames import filter_date_range, lookup_join, sums
from adtally.operators.rollups import drop_null_keys
from adtally.schemas import CREATIVE_KEY, LINE_ITEM_KEY
from adtally.settings import DEFAULTS
from adtally.sources.scratch import materialize

_MEAN_RATE = "alpha / (alpha + beta) AS mean_rate"


def compute_credible_intervals(posteriors: DataFrame, mass: float = 0.95) -> DataFrame:
    """Return each creative's mean rate and the equal-tailed interval containing ``mass`` of its Beta posterior."""
    if not 0 < mass <= 0.9999:
        raise ValueError("mass must lie above 0 and be at most 0.9999")
    return (
        _filter_valid_posteriors(posteriors)
        .withColumn("bounds", beta_quantiles(((1 - mass) / 2, (1 + mass) / 2)))
        .selectExpr(
            "* EXCEPT (bounds)",
            _MEAN_RATE,
            "bounds[0] AS low_rate",
            "bounds[1] AS high_rate",
        )
    )


def best_creative_probability(posteriors: DataFrame) -> DataFrame:
    """Compute ``p_best``, the probability that each creative has the highest rate in its line item.

    The CDF of the maximum rate is the product of the creatives' CDFs, so summing log-CDFs avoids
    pairwise comparisons. The probability that the maximum falls in a grid cell is allocated to the
    creatives in proportion to their log-CDF increments in that cell.

    The grid starts at the highest lower bound, below which the maximum has negligible probability. The bounds
    of every creative that could be best span that point, so a grid that is finest there resolves them all.
    """
    candidates = _filter_valid_posteriors(drop_null_keys(posteriors))
    lower, upper = log_odds_bounds()
    grids = candidates.groupBy(*LINE_ITEM_KEY).agg(
        F.count("*").alias("n_creatives"),
        F.max(lower).alias("low"),
        F.max(upper).alias("high"),
        F.min(log_odds_stddev()).alias("finest"),
    )
    with_grid = lookup_join(candidates, grids, LINE_ITEM_KEY)
    with_increments = with_grid.filter("n_creatives > 1").withColumn(
        "steps", log_cdf_increments("low", "high", "finest")
    )
    with_grid = materialize(
        with_increments.unionByName(
            with_grid.filter("n_creatives = 1"), allowMissingColumns=True
        ),
        "cdf-steps",
    )
    cell_desc_window = Window.partitionBy(*LINE_ITEM_KEY).orderBy(F.desc("cell"))
    weights = (
        with_grid.filter("n_creatives > 1")
        .select(*LINE_ITEM_KEY, F.posexplode("steps").alias("cell", "rise"))
        .groupBy(*LINE_ITEM_KEY, "cell")
        .agg(F.expr("sum(rise) AS rise"))
        .withColumn("rise_to_top", F.sum("rise").over(cell_desc_window))
        .withColumn(
            "weight",
            F.expr("exp(rise - rise_to_top) * IF(rise > 0, -expm1(-rise) / rise, 1)"),
        )
        .groupBy(*LINE_ITEM_KEY)
        .agg(F.expr("sort_array(collect_list(struct(cell, weight))).weight AS weights"))
    )
    p_best_sql = "aggregate(zip_with(steps, weights, (rise, weight) -> rise * weight), 0D, (sum, share) -> sum + share)"
    return lookup_join(with_grid, weights, LINE_ITEM_KEY).selectExpr(
        *candidates.columns,
        "n_creatives",
        f"IF(n_creatives = 1, 1, greatest(0, least(1, {p_best_sql}))) AS p_best",
    )


def leader_traffic_share(
    posteriors: DataFrame,
    hourly: DataFrame,
    today: date,
    window_days: int = DEFAULTS.window_days,
) -> DataFrame:
    """Return each multi-creative line item's top creative by mean rate and its share of prints in the window."""
    recent_hourly = filter_date_range(
        hourly, today - timedelta(days=window_days), today
    )
    recent_prints = recent_hourly.groupBy(*CREATIVE_KEY).agg(*sums("n_prints"))
    candidates = (
        _filter_valid_posteriors(drop_null_keys(posteriors))
        .selectExpr("*", _MEAN_RATE)
        .join(recent_prints, list(CREATIVE_KEY), "left")
    )
    line_items = candidates.groupBy(*LINE_ITEM_KEY).agg(
        F.expr("count(mean_rate) AS n_creatives"), *sums("n_prints")
    )
    # Spark applies the rank limit within each partition before it shuffles.
    rank_window = Window.partitionBy(*LINE_ITEM_KEY).orderBy(
        F.desc("mean_rate"), "creative_id"
    )
    top_two = (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter("place <= 2")
        .groupBy(*LINE_ITEM_KEY)
        .agg(
            F.expr("min_by(creative_id, place) AS leader_id"),
            F.expr("max(mean_rate) AS leader_mean"),
            F.expr("min(mean_rate) AS runner_up_mean"),
            F.expr("min_by(coalesce(n_prints, 0), place) AS leader_prints"),
        )
    )
    return (
        line_items.filter("n_creatives > 1")
        .join(top_two, list(LINE_ITEM_KEY))
        .withColumn("leader_share", F.try_divide("leader_prints", "n_prints"))
        .select(
            *LINE_ITEM_KEY,
            "n_creatives",
            "leader_id",
            "leader_mean",
            "runner_up_mean",
            "n_prints",
            "leader_share",
        )
    )


def _filter_valid_posteriors(posteriors: DataFrame) -> DataFrame:
    """Drop posteriors with ``alpha`` or ``beta`` below 1, which result from invalid counts."""
    return posteriors.filter("alpha >= 1 AND beta >= 1").select(
        *CREATIVE_KEY, "alpha", "beta"
    )
