"""Conversion leakage and multi-touch attribution, which the hourly facts do not capture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join
from adtally.operators.events import with_touched_ad
from adtally.operators.rollups import drop_null_keys
from adtally.schemas import CREATIVE_KEY, HOUR_KEY


def conversion_leakage(conversions: DataFrame, prints: DataFrame) -> DataFrame:
    """Count the orders per creative that hourly aggregation double-counts across hours or drops in hours without prints."""
    served_hours = (
        drop_null_keys(prints)
        .select(*HOUR_KEY)
        .distinct()
        .withColumn("was_served", F.lit(True))
    )
    return (
        lookup_join(
            conversions.select(*HOUR_KEY, "order_id").distinct(), served_hours, HOUR_KEY
        )
        .groupBy(*CREATIVE_KEY)
        .agg(
            F.expr("count(DISTINCT order_id) AS n_orders"),
            F.expr("count(order_id) AS n_counted"),
            F.expr("count_if(order_id IS NOT NULL AND was_served) AS n_kept"),
        )
        .selectExpr(
            "* EXCEPT (n_kept)",
            "n_counted - n_orders AS n_repeated",
            "n_kept",
            "n_counted - n_kept AS n_lost",
        )
    )


def compute_touch_attribution(orders: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per creative from the output of ``select_order_events``.

    Orders are deduplicated by keeping the earliest event.
    """
    touchpoints = (
        orders.filter("order_id IS NOT NULL AND array_size(touches) > 0")
        .groupBy("site", "order_id")
        .agg(F.expr("min_by(touches, struct(ts, id, event_data)) AS touches"))
        .selectExpr(
            "site",
            "size(touches) AS length",
            "posexplode(touches) AS (position, touch)",
        )
    )
    return (
        with_touched_ad(touchpoints, F.col("touch"))
        .groupBy(*CREATIVE_KEY)
        .agg(
            F.expr("count(*) AS n_touches"),
            F.expr("count_if(position = 0) AS n_first"),
            F.expr("count_if(position = length - 1) AS n_last"),
            F.expr("sum(1 / length) AS even_credit"),
        )
    )
