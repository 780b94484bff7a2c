"""Incremental changes to published results, computed from the keys of late rows instead of recounting whole hours.

``entries`` are journal rows with three extra columns: ``is_new`` flags rows from the current batch, and
``closed_before`` and ``closed_now`` hold the last published hour before and after the batch, respectively.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import HOUR_SECONDS
from adtally.functions.frames import lookup_join, prefilter_by_keys, with_may_match
from adtally.operators.attribution import attribute_nearby_clicks
from adtally.schemas import CREATIVE_KEY
from adtally.sources.scratch import written_to
from adtally.streaming.journal import WINDOW_START, HourSpan

WAS_PUBLISHED = "NOT is_new AND epoch_hour <= closed_before"
IS_DUE = "(is_new OR epoch_hour > closed_before) AND epoch_hour <= closed_now"
IS_LATE = "is_new AND first_hour <= closed_before"

_PRINT_KEY = ("site", "print_id")


def get_attribution_spans(
    prints: list[HourSpan], clicks: list[HourSpan], click_window: int, max_early: int
) -> dict[str, list[HourSpan]]:
    """Return the hour spans, by kind, needed to attribute prints in ``prints`` or within range of ``clicks``."""
    hours_late = ceil((click_window + 1) / HOUR_SECONDS)
    hours_early = ceil(max_early / HOUR_SECONDS)
    print_spans = prints + [
        (first - hours_late, last + hours_early) for first, last in clicks
    ]
    return {
        "print": print_spans,
        "click": [
            (first - hours_early, last + hours_late) for first, last in print_spans
        ],
    }


def build_signed_attributions(
    entries: DataFrame, click_window: int, max_early: int, folder: str
) -> DataFrame:
    """Return due and reattributed prints with ``sign`` 1, and retractions of the latter's old rows with ``sign`` -1.

    A published print is reattributed if a late click matches its site and print id, or if it duplicates a late or
    reattributed print; duplicates may differ in print id and still count once. These prints are prefiltered from the
    journal without shuffling it, and materialized in the new ``folder``. A false positive gets the same attribution
    with both signs, so it cancels out.
    """
    prints = entries.filter("kind = 'print'")
    clicks = entries.filter("kind = 'click' AND print_id IS NOT NULL")
    affected_prints = prefilter_by_keys(
        prints.filter(WAS_PUBLISHED), clicks.filter(IS_LATE), _PRINT_KEY
    ).union(prints.filter(IS_LATE))
    existing_prints = with_may_match(
        prints.filter("NOT is_new"), affected_prints, ("ts", "id")
    )
    existing_prints = existing_prints.filter(
        f"IF({WAS_PUBLISHED}, may_match, {IS_DUE})"
    ).selectExpr(
        "* EXCEPT (may_match)",
        f"explode(IF({WAS_PUBLISHED}, array(1, -1), array(1))) AS sign",
    )
    new_prints = prints.filter(f"is_new AND {IS_DUE}").withColumn("sign", F.lit(1))
    signed_prints = written_to(existing_prints, f"{folder}/prints").union(new_prints)

    sign_expr = "explode(IF(is_new, array(1), array(1, -1))) AS sign"
    candidate_clicks = prefilter_by_keys(clicks, signed_prints, _PRINT_KEY).selectExpr(
        *_PRINT_KEY, "user_id", "ts", sign_expr
    )
    candidate_clicks = written_to(candidate_clicks, f"{folder}/clicks")
    return attribute_nearby_clicks(
        signed_prints,
        candidate_clicks,
        click_window,
        max_early,
        apart=["sign"],
        stored=True,
    )


def compute_attribution_changes(
    entries: DataFrame, click_window: int, max_early: int, folder: str
) -> DataFrame:
    """Return the net changes from :func:`build_signed_attributions`, with ``weight`` 1 to insert and -1 to retract."""
    attributions = build_signed_attributions(entries, click_window, max_early, folder)
    return (
        attributions.groupBy(*attributions.drop("sign").columns)
        .agg(F.sum("sign").alias("weight"))
        .filter("weight != 0")
    )


def aggregate_hourly_attributions(attributions: DataFrame) -> DataFrame:
    """Aggregate weighted attributions into ``n_prints`` and ``n_clicks`` per creative and hour."""
    grouped = attributions.groupBy(F.expr(WINDOW_START), *CREATIVE_KEY)
    return grouped.agg(
        F.expr("sum(weight) AS n_prints"), F.expr("sum(weight * target) AS n_clicks")
    )


def compute_conversion_changes(entries: DataFrame) -> DataFrame:
    """Return ``n_conversions`` per creative and hour: the distinct due orders not yet counted for that group."""
    orders = entries.filter("kind = 'conversion'")
    key_exprs = (WINDOW_START, *CREATIVE_KEY, "order_id")
    due_orders, published_orders = (
        orders.filter(predicate).selectExpr(*key_exprs).distinct()
        for predicate in (IS_DUE, WAS_PUBLISHED)
    )
    new_orders = lookup_join(
        due_orders, published_orders, due_orders.columns, "left_anti"
    )
    return new_orders.groupBy("window_start", *CREATIVE_KEY).agg(
        F.expr("count(order_id) AS n_conversions")
    )
