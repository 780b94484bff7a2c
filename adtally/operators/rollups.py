"""Per-creative rollups of the hourly facts. Duplicate rows are included, and null counts are treated as 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number
from adtally.functions.frames import sums
from adtally.functions.literals import not_null_predicate
from adtally.schemas import COUNTS, CREATIVE_KEY


def aggregate_creative_totals(hourly: DataFrame) -> DataFrame:
    """Return each creative's lifetime counts, maximum ``strategy``, and the ``hours`` from its first to its last hour.

    Also accepts the clicks-only table, in which case conversions and strategy are omitted.
    """
    return _roll_up(hourly, CREATIVE_KEY)


def creative_daily(hourly: DataFrame) -> DataFrame:
    """Return the same aggregates as :func:`aggregate_creative_totals` at daily grain."""
    return _roll_up(hourly, ("ds", *CREATIVE_KEY))


def plausible(
    counts: DataFrame, success_columns: Sequence[str] = ("n_clicks",)
) -> DataFrame:
    """Keep rows valid for rate estimation: non-null keys, positive prints, and successes between 0 and ``n_prints``."""
    range_predicates = (
        f"{column} BETWEEN 0 AND n_prints" for column in success_columns
    )
    return drop_null_keys(counts).filter(
        " AND ".join(["n_prints > 0", *range_predicates])
    )


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows where the site or any of the three ad ids is null."""
    return df.filter(not_null_predicate(CREATIVE_KEY))


def _roll_up(hourly: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = sums(*(column for column in COUNTS if column in hourly.columns))
    strategy_columns = [column for column in hourly.columns if column == "strategy"]
    # max() on a string column forces a sort aggregate, so reduce the input with a hash aggregate first.
    return (
        hourly.filter("creative_id IS NOT NULL")
        .withColumn("hour_number", hour_number())
        .groupBy(*keys, *strategy_columns)
        .agg(
            *sum_exprs,
            F.expr("min(hour_number) AS first_hour"),
            F.expr("max(hour_number) AS last_hour"),
        )
        .groupBy(*keys)
        .agg(
            *(F.max(column).alias(column) for column in strategy_columns),
            *sum_exprs,
            F.expr("max(last_hour) - min(first_hour) + 1 AS hours"),
        )
    )
