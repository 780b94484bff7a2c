"""Reconcile the legacy system's hourly counts against counts recomputed from the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import hour_of_day
from adtally.functions.frames import lookup_join, sums
from adtally.functions.literals import not_null_predicate
from adtally.operators.attribution import with_click_count
from adtally.operators.events import select_human_events
from adtally.schemas import IDS
from adtally.settings import CLICK_EVENT, DEFAULTS, PRINT_EVENT, Settings
from adtally.sources.scratch import materialize

LEGACY_KEY = ("cday", "chour", "content_source", *IDS)

_MATCH_COLUMNS = ("site", "print_id", "user_id", "ts")
_BOTH_COUNTS = ("n_prints", "n_clicks", "stored_n_prints", "stored_n_clicks")


def recount(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Recompute counts from the log using the legacy rules: all sources, no validity filter, and UTC hours.

    The legacy system counts joined rows, so a print with k matching clicks adds k clicks and k prints, or
    one print if k is 0. Prints whose id has no clicks are pre-aggregated, so only the few remaining
    prints go through exact click matching.
    """
    prints, clicks = (
        select_human_events(log, [event_type], settings)
        for event_type in (PRINT_EVENT, CLICK_EVENT)
    )
    clicks = materialize(
        clicks.filter("print_id IS NOT NULL").select(*_MATCH_COLUMNS), "recount-clicks"
    )
    clicked_ids = (
        clicks.select("site", "print_id")
        .distinct()
        .withColumn("was_clicked", F.lit(True))
    )
    print_counts = (
        lookup_join(prints, clicked_ids, ["site", "print_id"])
        .withColumns({"cday": F.col("ds"), "chour": hour_of_day("ts")})
        .groupBy(
            *LEGACY_KEY,
            *(
                F.expr(f"IF(was_clicked, {column}, NULL) AS {column}")
                for column in _MATCH_COLUMNS
            ),
        )
        .agg(F.expr("count(*) AS n_rows"))
    )
    print_counts = materialize(print_counts, "recount-prints")
    return (
        with_click_count(
            print_counts.filter("print_id IS NOT NULL"), clicks, settings.click_window
        )
        .unionByName(
            print_counts.filter("print_id IS NULL").withColumn("n_matches", F.lit(0))
        )
        .groupBy(*LEGACY_KEY)
        .agg(
            F.expr("sum(n_rows * greatest(n_matches, 1)) AS n_prints"),
            F.expr("sum(n_rows * n_matches) AS n_clicks"),
        )
    )


def reconcile(recomputed_counts: DataFrame, legacy: DataFrame) -> DataFrame:
    """Join both sides' counts and add a ``status``: ``equal``, ``different``, ``recount_only`` or ``stored_only``.

    Join keys containing a null never match, so they produce a separate row for each side they appear on.
    """
    legacy_counts = legacy.groupBy(*LEGACY_KEY).agg(
        F.expr("sum(n_prints) AS stored_n_prints"),
        F.expr("sum(n_clicks) AS stored_n_clicks"),
        F.expr("true AS is_stored"),
    )
    status_sql = """
        CASE WHEN is_stored IS NULL THEN 'recount_only'
             WHEN n_prints IS NULL THEN 'stored_only'
             WHEN n_prints = stored_n_prints AND n_clicks = stored_n_clicks THEN 'equal'
             ELSE 'different' END AS status
    """
    return recomputed_counts.join(legacy_counts, list(LEGACY_KEY), "full").selectExpr(
        *LEGACY_KEY, status_sql, *_BOTH_COUNTS
    )


def compare_ctr(reconciled: DataFrame) -> DataFrame:
    """Return each creative's recomputed and legacy CTR, using only the non-null hourly keys present on both sides."""
    return (
        reconciled.filter(not_null_predicate(_BOTH_COUNTS))
        .groupBy(*IDS)
        .agg(*sums(*_BOTH_COUNTS))
        .selectExpr(
            "*",
            "try_divide(n_clicks, n_prints) AS recount_ctr",
            "try_divide(stored_n_clicks, stored_n_prints) AS stored_ctr",
        )
    )
