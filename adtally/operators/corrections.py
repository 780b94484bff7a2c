"""Corrections to stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.facts import attach_strategy
from adtally.schemas import COUNTS, FACT_COLUMNS, HOUR_KEY


def find_duplicate_hours(hourly_facts: DataFrame) -> DataFrame:
    """Return the keys that occur more than once, with their row count as ``n_copies``."""
    return (
        hourly_facts.groupBy(*HOUR_KEY)
        .agg(F.expr("count(*) AS n_copies"))
        .filter("n_copies > 1")
    )


def deduplicate_hours(hourly_facts: DataFrame) -> DataFrame:
    """Keep the row with the highest counts per key, since a later copy of an hour includes more of its events."""
    max_row = F.max(F.struct(*COUNTS, "strategy", "sample_type")).alias("fullest")
    return (
        hourly_facts.groupBy(*reversed(HOUR_KEY))
        .agg(max_row)
        .select(*HOUR_KEY, "fullest.*")
        .select(*FACT_COLUMNS)
    )


def with_current_strategy(hourly_facts: DataFrame, strategies: DataFrame) -> DataFrame:
    """Update each row to its campaign's current strategy, if known, and flag modified rows as ``changed``."""
    return attach_strategy(
        hourly_facts.withColumnRenamed("strategy", "stored"), strategies
    ).selectExpr(
        "* EXCEPT (stored, strategy)",
        "strategy IS NOT NULL AND NOT strategy <=> stored AS changed",
        "coalesce(strategy, stored) AS strategy",
    )
