"""Detect users and user agents that pass the bot keyword filter but show automated click patterns.

Four signals are counted: clicked prints, repeated clicks on one print, clicks before their print, and
clicks without a print. Each is compared with a multiple of the count expected from the site average, and the
excess is scored as a Poisson log-likelihood ratio. This keeps scores low both for a few anomalous clicks
and for a high-volume user agent that is only moderately above average.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join, sums
from adtally.operators.attribution import with_click_outcome
from adtally.operators.events import select_prints_and_clicks
from adtally.settings import DEFAULTS, Settings
from adtally.sources.scratch import materialize

# Maps each signal to the (numerator, denominator) count columns of its rate.
SIGNALS = {
    "click_rate": ("n_first_clicks", "n_prints"),
    "click_storm": ("n_repeat_clicks", "n_first_clicks"),
    "early_clicks": ("n_early_clicks", "n_clicks"),
    "clicks_without_print": ("n_orphan_clicks", "n_clicks"),
}

_COUNTS = (
    "n_prints",
    "n_clicks",
    "n_first_clicks",
    "n_repeat_clicks",
    "n_early_clicks",
    "n_orphan_clicks",
)
_POPULATION_KEY = ("site", "entity_type")
_ENTITY_KEY = (*_POPULATION_KEY, "entity")


def compute_suspect_scores(
    log: DataFrame,
    settings: Settings = DEFAULTS,
    tolerance: float = 3.0,
    threshold: float = 10.0,
) -> DataFrame:
    """Return the counts, ``score``, ``main_signal`` and ``suspect`` flag for each user and user agent per site.

    Only counts above ``tolerance`` times the site average contribute to the score. With the default ``threshold``,
    the false positive rate for entities within that tolerance is below 1 in 20,000.
    """
    counts = _count_by_entity(log, settings)
    baseline_rates = counts.groupBy(*_POPULATION_KEY).agg(
        *(
            F.expr(f"(sum({observed}) + 1) / (sum({exposure}) + 1) AS {signal}")
            for signal, (observed, exposure) in SIGNALS.items()
        )
    )
    signal_scores = []
    for signal, (observed, exposure) in SIGNALS.items():
        limit_sql = f"({tolerance} * {signal} * ({exposure} + 1))"
        log_ratio_sql = f"IF({observed} > {limit_sql}, {observed} * ln({observed} / {limit_sql}) - {observed} + {limit_sql}, 0)"
        signal_scores.append(
            F.expr(f"struct({log_ratio_sql} AS ratio, '{signal}' AS signal)")
        )
    return (
        lookup_join(counts, baseline_rates, _POPULATION_KEY)
        .withColumn("evidence", F.array(*signal_scores))
        .withColumn(
            "score",
            F.expr("aggregate(evidence.ratio, 0D, (sum, ratio) -> sum + ratio)"),
        )
        .selectExpr(
            *_ENTITY_KEY,
            *_COUNTS,
            "score",
            "IF(score > 0, array_max(evidence).signal, NULL) AS main_signal",
            f"score >= {threshold} AS suspect",
        )
    )


def _count_by_entity(log: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ``_COUNTS`` for each user and user agent, deduplicating redelivered or resent clicks."""
    click_key = ("id", "site", "print_id", "user_id", "user_agent")
    events = select_prints_and_clicks(log, settings, extra=["user_agent"]).select(
        "kind", *click_key, "ts"
    )
    events = materialize(events, "suspect-events")
    prints = events.filter("kind = 'print'")
    clicks = (
        events.filter("kind = 'click'").groupBy(*click_key).agg(F.expr("min(ts) AS ts"))
    )
    unpivot_sql = (
        "stack(2, 'user', user_id, 'agent', user_agent) AS (entity_type, entity)"
    )
    click_counts = (
        with_click_outcome(clicks, prints, settings.click_window)
        .selectExpr("*", unpivot_sql)
        .groupBy(*_ENTITY_KEY, "print_id")
        .agg(
            F.expr("count(*) AS n_clicks"),
            F.expr("count_if(is_early) AS n_early_clicks"),
            F.expr(
                "count_if(outcome IN ('other_site', 'no_print')) AS n_orphan_clicks"
            ),
        )
        .withColumn("n_first_clicks", F.expr("IF(print_id IS NULL, n_clicks, 1)"))
        .withColumn("n_repeat_clicks", F.expr("n_clicks - n_first_clicks"))
    )
    combined_counts = prints.selectExpr(
        "site", unpivot_sql, "1 AS n_prints"
    ).unionByName(click_counts, allowMissingColumns=True)
    return (
        combined_counts.filter("entity IS NOT NULL")
        .groupBy(*_ENTITY_KEY)
        .agg(*sums(*_COUNTS))
    )
