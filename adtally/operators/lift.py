"""CTR lift: the gain from the bidder's allocation of a line item's traffic over an even split.

The even-split baseline is the unweighted mean of the creatives' CTRs, ``avg_ctr_by_creative``. The
observed rate is the pooled CTR, ``ctr_by_line_item``. Both are percentages, and lift is the difference.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import filter_date_range, sums
from adtally.schemas import CREATIVE_KEY, LINE_ITEM_KEY

_COHORT_KEY = (*LINE_ITEM_KEY, "creative_ids")

# Differences beyond this many decimal places are treated as floating-point noise.
_DECIMALS = 9


@dataclass(frozen=True)
class LiftThresholds:
    """Minimum sample sizes required to report lift.

    Attributes:
        daily_prints: Minimum daily prints for a creative's CTR to be included.
        creatives: Minimum qualifying creatives per line item and day.
        days: Minimum calendar days that a set of creatives must span.
    """

    daily_prints: int = 100
    creatives: int = 2
    days: int = 3


DEFAULT_LIFT_THRESHOLDS = LiftThresholds()


def aggregate_creative_days(
    hourly: DataFrame,
    start: date | None = None,
    end: date | None = None,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Sum prints and clicks per creative and day for ``start <= ds < end``, keeping rows that meet the print threshold."""
    daily = (
        filter_date_range(hourly, start, end)
        .groupBy("ds", *CREATIVE_KEY)
        .agg(*sums("n_prints", "n_clicks"))
    )
    return daily.filter(F.col("n_prints") >= floors.daily_prints)


def aggregate_line_item_days(
    hourly: DataFrame,
    start: date | None = None,
    end: date | None = None,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Compute the baseline and pooled CTR for each day on which a line item had enough qualifying creatives."""
    return (
        aggregate_creative_days(hourly, start, end, floors)
        .groupBy("ds", *LINE_ITEM_KEY)
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(creative_id)), ',') AS creative_ids"
            ),
            F.expr("count(creative_id) AS n_creatives"),
            *sums("n_prints", "n_clicks"),
            F.expr("100 * avg(try_divide(n_clicks, n_prints)) AS avg_ctr_by_creative"),
            F.expr(
                "100 * try_divide(sum(n_clicks), sum(n_prints)) AS ctr_by_line_item"
            ),
        )
        .filter(F.col("n_creatives") >= floors.creatives)
    )


def build_creative_set_cohorts(
    line_item_days: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up :func:`aggregate_line_item_days` by creative set. Each day has equal weight in the average CTRs."""
    return line_item_days.groupBy(*_COHORT_KEY, *extra_keys).agg(
        F.expr("max(n_creatives) AS n_creatives"),
        F.expr("min(ds) AS min_ds"),
        F.expr("max(ds) AS max_ds"),
        F.expr("datediff(max(ds), min(ds)) + 1L AS n_days"),
        *sums("n_prints", "n_clicks"),
        F.expr("avg(avg_ctr_by_creative) AS avg_ctr_by_creative"),
        F.expr("avg(ctr_by_line_item) AS ctr_by_line_item"),
    )


def compute_ctr_lift(
    cohorts: DataFrame, floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS
) -> DataFrame:
    """Compute percentage-point lift, incremental clicks and relative lift for each cohort that spans enough days."""
    ctr_diff = "ctr_by_line_item - avg_ctr_by_creative"
    return (
        cohorts.filter(F.col("n_days") >= floors.days)
        .selectExpr(
            "*", f"IF(abs({ctr_diff}) <= 1e-{_DECIMALS}, 0, {ctr_diff}) AS lift"
        )
        .selectExpr(
            "*",
            "avg_ctr_by_creative * n_prints / 100 AS baseline_clicks",
            "lift * n_prints / 100 AS additional_clicks",
            "try_divide(lift, avg_ctr_by_creative) AS relative_increment",
        )
    )


def compute_lift_by_streak(
    line_item_days: DataFrame, floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS
) -> DataFrame:
    """Compute lift for each streak of consecutive days with the same creatives in :func:`aggregate_line_item_days`."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = F.unix_date("ds") - F.row_number().over(
        Window.partitionBy(*_COHORT_KEY).orderBy("ds")
    )
    streaks = compute_ctr_lift(
        build_creative_set_cohorts(
            line_item_days.withColumn("spell", streak_id), "spell"
        ),
        floors,
    )
    metrics = ("n_days", "n_prints", "n_clicks", "lift", "additional_clicks")
    return streaks.select(*LINE_ITEM_KEY, "min_ds", "max_ds", "creative_ids", *metrics)


def summarize_lift(report: DataFrame) -> DataFrame:
    """Return one row with the incremental clicks across all cohorts and their ratio to total baseline clicks."""
    totals = report.agg(
        F.expr("count(*) AS n_cohorts"),
        *sums("n_prints", "baseline_clicks", "additional_clicks"),
    )
    return totals.withColumn(
        "relative_increment", F.try_divide("additional_clicks", "baseline_clicks")
    )


def sort_by_lift(report: DataFrame) -> DataFrame:
    """Sort the report by relative lift in descending order, with nulls last."""
    return report.orderBy(*_get_lift_sort_order())


def lift_ranking(report: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` cohorts by relative lift, ranked in ``place``. Only those rows move to a single partition."""
    return (
        sort_by_lift(report)
        .limit(top_n)
        .withColumn(
            "place", F.row_number().over(Window.orderBy(*_get_lift_sort_order()))
        )
        .select(
            "place",
            *_COHORT_KEY,
            "n_days",
            "n_prints",
            "additional_clicks",
            "relative_increment",
        )
    )


def compute_coverage(
    hourly: DataFrame,
    start: date | None = None,
    floors: LiftThresholds = DEFAULT_LIFT_THRESHOLDS,
) -> DataFrame:
    """Count campaigns, line items and prints since ``start``, for ``all`` and lift-eligible ``multi_creative`` traffic."""

    def summarize_scope(df: DataFrame, scope: str) -> DataFrame:
        # Pre-aggregate, because distinct counts on two columns triple the input rows.
        line_items = df.groupBy("campaign_id", "line_item_id").agg(*sums("n_prints"))
        return line_items.agg(
            F.lit(scope).alias("scope"),
            F.expr("count(DISTINCT campaign_id) AS n_campaigns"),
            F.expr("count(DISTINCT line_item_id) AS n_line_items"),
            *sums("n_prints"),
        )

    multi_creative_days = aggregate_line_item_days(hourly, start, None, floors)
    return summarize_scope(filter_date_range(hourly, start, None), "all").unionByName(
        summarize_scope(multi_creative_days, "multi_creative")
    )


def _get_lift_sort_order() -> list[Column]:
    return [
        F.round("relative_increment", _DECIMALS).desc_nulls_last(),
        *map(F.asc_nulls_last, _COHORT_KEY),
    ]
