"""Historical analysis of the estimates: posterior history, backtesting and threshold sensitivity.

Window partitions hold one creative's days or hours, so their size is bounded by the date range regardless of traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number, hour_start
from adtally.functions.frames import lookup_join, sums
from adtally.operators.estimation import (
    filter_eligible_creatives,
    pool_histories,
    with_posterior,
)
from adtally.operators.rollups import creative_daily, drop_null_keys, plausible
from adtally.operators.series import build_ctr_series
from adtally.schemas import COUNTS, CREATIVE_KEY, LINE_ITEM_KEY
from adtally.settings import DEFAULTS, Settings

WINDOW_LENGTHS = (1, 3, 7, 14)
PRINT_THRESHOLDS = (100, 500, 2000, 10_000)


def compute_posterior_history(
    hourly: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each creative's point-in-time posterior parameters, ``as_of`` the morning after each day in the table.

    Running sums produce every date in a single pass instead of rerunning the estimation per day.
    """
    windows = {
        "past": _build_trailing_window(None, 0),
        "window": _build_trailing_window(settings.window_days - 1, 0),
    }
    running_totals = _fill_missing_days(creative_daily(hourly), hourly).select(
        F.date_add("ds", 1).alias("as_of"),
        *CREATIVE_KEY,
        F.max("strategy").over(windows["past"]).alias("strategy"),
        *(F.sum(column).over(windows["past"]).alias(column) for column in COUNTS),
        *(
            F.sum(f"n_{metric}").over(window).alias(f"{prefix}_{metric}")
            for prefix, window in windows.items()
            for metric in ("rows", "prints", "clicks")
        ),
    )
    estimates = with_posterior(
        pool_histories(running_totals, "as_of"), settings.window_days
    )
    eligible = filter_eligible_creatives(estimates, settings.minimum_prints)
    return eligible.select("as_of", *CREATIVE_KEY, "basis", "alpha", "beta")


def backtest_windows(
    hourly: DataFrame,
    window_lengths: Sequence[int] = WINDOW_LENGTHS,
    minimum_prints: int = DEFAULTS.minimum_prints,
) -> DataFrame:
    """Compute the per-print log loss of predicting each day's clicks from prior days, by site and window length."""

    def estimate_ctr(window: WindowSpec) -> Column:
        return (F.sum("n_clicks").over(window) + 1) / (
            F.sum("n_prints").over(window) + 2
        )

    def build_forecast(window_days: int) -> Column:
        window = _build_trailing_window(window_days, 1)
        use_fallback = F.count("*").over(window) < window_days
        ctr = F.when(use_fallback, estimate_ctr(history_window)).otherwise(
            estimate_ctr(window)
        )
        return F.struct(
            F.lit(window_days).alias("window_days"),
            use_fallback.alias("fell_back"),
            ctr.alias("p"),
        )

    history_window = _build_trailing_window(None, 1)
    return (
        plausible(build_ctr_series(hourly))
        .withColumns(
            {
                "seen": F.sum("n_prints").over(history_window),
                "forecasts": F.array(*map(build_forecast, window_lengths)),
            }
        )
        .filter(F.col("seen") >= minimum_prints)
        .selectExpr("site", "n_prints", "n_clicks", "inline(forecasts)")
        .groupBy("site", "window_days")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.expr("count_if(fell_back) AS n_fallbacks"),
            *sums("n_prints"),
            F.expr(
                "-sum(n_clicks * ln(p) + (n_prints - n_clicks) * log1p(-p)) / sum(n_prints) AS log_loss"
            ),
        )
    )


def detect_ctr_shifts(
    hourly: DataFrame,
    window_days: int = DEFAULTS.window_days,
    minimum_prints: int = 100,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Return creative days whose clicks are over ``z_threshold`` standard deviations from the trailing-window forecast.

    Uses the beta-binomial variance to account for uncertainty in the estimate itself.
    """
    window = _build_trailing_window(window_days, 1)
    variance = "n_prints * expected_ctr * (1 - expected_ctr) * (weight + n_prints) / (weight + 1)"
    return (
        plausible(build_ctr_series(hourly))
        .withColumns(
            {
                "window_rows": F.count("*").over(window),
                "alpha": F.sum("n_clicks").over(window) + 1.0,
                "weight": F.sum("n_prints").over(window) + 2.0,
            }
        )
        .filter(f"window_rows = {window_days} AND n_prints >= {minimum_prints}")
        .withColumn("expected_ctr", F.expr("alpha / weight"))
        .withColumn(
            "z_score",
            F.expr(f"(n_clicks - n_prints * expected_ctr) / sqrt({variance})"),
        )
        .filter(F.abs("z_score") > z_threshold)
        .select(*CREATIVE_KEY, "ds", "n_prints", "n_clicks", "expected_ctr", "z_score")
    )


def minimum_prints_sweep(
    hourly: DataFrame, thresholds: Sequence[int] = PRINT_THRESHOLDS
) -> DataFrame:
    """Report the creatives, line items and share of prints eligible for their own parameters, per site and threshold."""
    return (
        hourly.filter(
            "campaign_id IS NOT NULL AND line_item_id IS NOT NULL AND creative_id IS NOT NULL"
        )
        .groupBy(*CREATIVE_KEY)
        .agg(*sums("n_prints"))
        .withColumn("minimum_prints", F.explode(F.lit(list(thresholds))))
        .groupBy(*LINE_ITEM_KEY, "minimum_prints")
        .agg(
            F.expr("count(*) AS n_creatives"),
            F.expr("count_if(n_prints >= minimum_prints) AS n_eligible"),
            F.expr(
                "sum(IF(n_prints >= minimum_prints, n_prints, 0)) AS eligible_prints"
            ),
            *sums("n_prints"),
        )
        .groupBy("site", "minimum_prints")
        .agg(
            *sums("n_creatives", "n_eligible"),
            F.expr("count(*) AS n_line_items"),
            F.expr("count_if(n_eligible > 0) AS n_covered"),
            F.expr("try_divide(sum(eligible_prints), sum(n_prints)) AS print_share"),
        )
    )


def time_to_eligibility(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each creative's first active hour, the hour it reached ``minimum_prints`` (if any), and the hours taken."""
    cumulative_window = Window.partitionBy(*CREATIVE_KEY).orderBy("hour_number")
    return (
        drop_null_keys(hourly)
        .withColumn("hour_number", hour_number())
        .filter("hour_number IS NOT NULL AND n_prints > 0")
        .groupBy(*CREATIVE_KEY, "hour_number")
        .agg(*sums("n_prints"))
        .withColumn(
            "is_eligible",
            F.sum("n_prints").over(cumulative_window) >= settings.minimum_prints,
        )
        .groupBy(*CREATIVE_KEY)
        .agg(
            F.expr("min(hour_number) AS began"),
            F.expr("min(hour_number) FILTER (WHERE is_eligible) AS reached"),
            *sums("n_prints"),
        )
        .select(
            *CREATIVE_KEY,
            hour_start("began", settings.utc_offset_hours).alias("first_hour"),
            hour_start("reached", settings.utc_offset_hours).alias("eligible_hour"),
            F.expr("reached - began + 1 AS hours_needed"),
            "n_prints",
        )
    )


def delivery_gaps(hourly: DataFrame) -> DataFrame:
    """Find date gaps in each creative's history and count the gap days on which its line item ran other creatives.

    Dates are collected into arrays, bounded by the date range, to avoid a self-join between a line item's creatives.
    """
    creatives = (
        drop_null_keys(hourly)
        .select(*CREATIVE_KEY, "ds")
        .distinct()
        .groupBy(*CREATIVE_KEY)
        .agg(F.expr("sort_array(collect_list(ds)) AS days"))
    )
    line_items = (
        creatives.withColumn("ds", F.explode("days"))
        .groupBy(*LINE_ITEM_KEY)
        .agg(F.expr("collect_set(ds) AS line_item_days"))
    )
    gaps = (
        creatives.selectExpr("*", "posexplode(days) AS (position, ds)")
        .selectExpr(
            *CREATIVE_KEY,
            "get(days, position - 1) + 1 AS gap_start",
            "ds - 1 AS gap_end",
        )
        .filter("gap_start <= gap_end")
    )
    return lookup_join(gaps, line_items, LINE_ITEM_KEY).selectExpr(
        *gaps.columns,
        "datediff(gap_end, gap_start) + 1L AS n_days",
        "bigint(size(filter(line_item_days, day -> day BETWEEN gap_start AND gap_end))) AS n_sibling_days",
    )


def _build_trailing_window(start_days_ago: int | None, end_days_ago: int) -> WindowSpec:
    """Build a per-creative window from ``start_days_ago`` (unbounded if None) to ``end_days_ago``, relative to each row."""
    by_day = Window.partitionBy(*CREATIVE_KEY).orderBy(F.unix_date("ds"))
    return by_day.rangeBetween(
        Window.unboundedPreceding if start_days_ago is None else -start_days_ago,
        -end_days_ago,
    )


def _fill_missing_days(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    """Zero-fill each creative's ``daily`` rows for the dates in ``hourly``, from the creative's first day onward.

    The broadcast date spine has only one row per day.
    """
    date_spine = hourly.agg(F.expr("sort_array(collect_set(ds)) AS days")).selectExpr(
        "posexplode(days) AS (position, ds)", "size(days) AS n_days"
    )
    next_position = F.lead("position").over(
        Window.partitionBy(*CREATIVE_KEY).orderBy("ds")
    )
    return (
        daily.join(F.broadcast(date_spine), "ds")
        .withColumn(
            "positions", F.sequence("position", F.coalesce(next_position, "n_days") - 1)
        )
        .selectExpr(
            *CREATIVE_KEY,
            "strategy",
            *COUNTS,
            "posexplode(positions) AS (days_idle, position)",
        )
        .selectExpr(
            *CREATIVE_KEY,
            "strategy",
            "position",
            "IF(days_idle = 0, 1, 0) AS n_rows",
            *(f"IF(days_idle = 0, {column}, 0) AS {column}" for column in COUNTS),
        )
        .join(F.broadcast(date_spine), "position")
    )
