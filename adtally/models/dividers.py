"""Tune the ``divider`` by backtesting how well each line item's default prior predicts its new creatives."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number
from adtally.functions.frames import lookup_join, sums
from adtally.functions.gamma import log_rising_factorial
from adtally.operators.estimation import (
    SUCCESSES,
    aggregate_line_item_totals,
    with_default,
)
from adtally.operators.rollups import drop_null_keys
from adtally.schemas import COUNTS, CREATIVE_KEY, LINE_ITEM_KEY
from adtally.settings import DEFAULTS
from adtally.sources.scratch import materialize

DIVIDERS = (0.5, 1.0, 2.0, 5.0, 10.0)


def divider_backtest(
    hourly: DataFrame,
    dividers: Sequence[float] = DIVIDERS,
    minimum_prints: int = DEFAULTS.minimum_prints,
) -> DataFrame:
    """Compute the beta-binomial log loss per print on creatives' launch days, by site and divider.

    Each launch is scored against its line item's default prior, computed from earlier days only. Launches with
    no such prior, with parameters below 1 or with invalid counts are skipped.
    """
    running_totals = materialize(
        _compute_running_totals(drop_null_keys(hourly)), "running-totals"
    )
    launches = running_totals.where("is_launch").select(
        *LINE_ITEM_KEY, F.col("ds").alias("launch_day"), *COUNTS
    )
    totals = aggregate_line_item_totals(
        _get_totals_at_launch(running_totals, launches),
        minimum_prints,
        also_by=["launch_day"],
    )
    totals = totals.withColumn(
        "divider", F.explode(F.lit([float(divider) for divider in dividers]))
    )
    defaults = with_default(totals, F.col("divider"))
    join_keys = (*LINE_ITEM_KEY, "launch_day")

    @F.pandas_udf("double")
    def compute_log_loss(
        alpha: pd.Series, beta: pd.Series, successes: pd.Series, trials: pd.Series
    ) -> pd.Series:
        a, b, k, n = (
            column.to_numpy(float) for column in (alpha, beta, successes, trials)
        )
        return pd.Series(
            log_rising_factorial(a + b, n)[0]
            - log_rising_factorial(a, k)[0]
            - log_rising_factorial(b, n - k)[0]
        )

    return (
        lookup_join(
            launches,
            defaults.select(*join_keys, "divider", "strategy", "alpha", "beta"),
            join_keys,
            "inner",
        )
        .withColumn("successes", F.expr(SUCCESSES))
        .where(
            "alpha >= 1 AND beta >= 1 AND n_prints > 0 AND successes BETWEEN 0 AND n_prints"
        )
        .withColumn("loss", compute_log_loss("alpha", "beta", "successes", "n_prints"))
        .groupBy("site", "divider")
        .agg(
            F.expr("count(*) AS n_scored"),
            *sums("n_prints"),
            F.expr("sum(loss) / sum(n_prints) AS log_loss"),
        )
    )


def _compute_running_totals(hourly: DataFrame) -> DataFrame:
    """Compute each creative's cumulative totals at the end of each active day, valid until ``next_day``."""
    creative_window = Window.partitionBy(*CREATIVE_KEY).orderBy("ds")
    hour_bounds = F.min(hour_number()).alias("first_hour"), F.max(hour_number()).alias(
        "last_hour"
    )
    daily = hourly.groupBy(*CREATIVE_KEY, "ds").agg(
        F.max("strategy").alias("strategy"), *sums(*COUNTS), *hour_bounds
    )
    return daily.select(
        *CREATIVE_KEY,
        "ds",
        (F.row_number().over(creative_window) == 1).alias("is_launch"),
        F.lead("ds").over(creative_window).alias("next_day"),
        F.max("strategy").over(creative_window).alias("strategy"),
        *(F.sum(column).over(creative_window).alias(column) for column in COUNTS),
        (
            F.max("last_hour").over(creative_window)
            - F.min("first_hour").over(creative_window)
            + 1
        ).alias("hours"),
    )


def _get_totals_at_launch(running_totals: DataFrame, launches: DataFrame) -> DataFrame:
    """Return each creative's totals as of the start of each ``launch_day`` in its line item.

    Collecting launch days into an array, bounded by the number of dates, avoids a pairwise join of creatives.
    """
    launch_days = launches.groupBy(*LINE_ITEM_KEY).agg(
        F.collect_set("launch_day").alias("launch_days")
    )
    days_in_range_sql = (
        "filter(launch_days, day -> day > ds AND day <= coalesce(next_day, day))"
    )
    return lookup_join(running_totals, launch_days, LINE_ITEM_KEY).withColumn(
        "launch_day", F.explode(F.expr(days_in_range_sql))
    )
