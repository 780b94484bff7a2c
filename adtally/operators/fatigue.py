"""Creative fatigue: how a creative's CTR changes with repeated exposure to the same user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join, sums, with_running_sums
from adtally.functions.literals import not_null_predicate
from adtally.operators.attribution import is_clicked_within, with_click_delay
from adtally.settings import DEFAULTS
from adtally.sources.scratch import materialize, staged

_CREATIVE_KEY = ("site", "creative_id")
_VIEWER_KEY = (*_CREATIVE_KEY, "user_id")

# Maximum range of a window partition, in milliseconds per user or exposures per creative.
_BUCKET_SIZE = 1 << 20


def creative_fatigue(
    prints: DataFrame, clicks: DataFrame, click_window: int = DEFAULTS.click_window
) -> DataFrame:
    """Compute prints, clicks, ``ctr`` and CTR relative to the first exposure, per creative and ``exposure``.

    A user's first impression of a creative is exposure 1, and simultaneous impressions share a rank. Prints are
    deduplicated by ``id``. ``kept_prints`` and ``kept_clicks`` are the totals under a frequency cap at that exposure.
    """
    counts_by_timestamp = (
        with_click_delay(prints.filter(not_null_predicate(_VIEWER_KEY)), clicks)
        .groupBy(*_VIEWER_KEY, "id")
        .agg(
            F.expr("min(unix_millis(ts)) AS ms"),
            F.max(is_clicked_within(click_window)).alias("n_clicks"),
        )
        .groupBy(*_VIEWER_KEY, "ms")
        .agg(F.expr("count(*) AS n_prints"), *sums("n_clicks"))
    )
    with staged(counts_by_timestamp, "impressions") as staged_counts:
        running_counts = with_running_sums(
            staged_counts, _VIEWER_KEY, "ms", _BUCKET_SIZE, n_seen="n_prints"
        )
        by_exposure = running_counts.groupBy(
            *_CREATIVE_KEY, F.expr("n_seen - n_prints + 1 AS exposure")
        )
        exposure_counts = materialize(
            by_exposure.agg(*sums("n_prints", "n_clicks")), "exposures"
        )
    first_exposure = exposure_counts.filter("exposure = 1").selectExpr(
        *_CREATIVE_KEY, "n_clicks / n_prints AS first_ctr"
    )
    cumulative_counts = with_running_sums(
        exposure_counts,
        _CREATIVE_KEY,
        "exposure",
        _BUCKET_SIZE,
        kept_prints="n_prints",
        kept_clicks="n_clicks",
    )
    ctr_exprs = (
        "n_clicks / n_prints AS ctr",
        "try_divide(n_clicks / n_prints, first_ctr) AS relative_ctr",
    )
    return lookup_join(cumulative_counts, first_exposure, _CREATIVE_KEY).selectExpr(
        *exposure_counts.columns, *ctr_exprs, "kept_prints", "kept_clicks"
    )
