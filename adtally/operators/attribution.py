"""Attribute clicks to prints.

A click matches a print when their site and print id are equal and the click's user is either null or the
print's user. Prints are never joined to individual clicks. Clicks are pre-aggregated to one summary per
print id and user, and each print looks up two summaries: its own user's and the anonymous one. This avoids
join fan-out, so the cost stays linear during a click spike or when a broken tracker gives many prints one id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.frames import lookup_join, with_may_match
from adtally.schemas import CREATIVE_KEY, HOUR_KEY
from adtally.settings import DEFAULTS

_PRINT_KEY = ("site", "print_id")
_CLICK_JOIN_KEY = ("print_id", "site", "user_id")
_MINUTE_MS = 60_000


def get_delay_limit_ms(click_window: int) -> int:
    """Return the exclusive delay limit in ms. Delays are truncated to seconds, so 86400.9 s is within 86400."""
    return (click_window + 1) * 1000


def is_clicked_within(click_window: int) -> Column:
    """Return a column that is 1 if ``delay_ms`` (see :func:`with_click_delay`) is within the window, else 0."""
    return F.expr(f"IF(delay_ms < {get_delay_limit_ms(click_window)}, 1, 0)")


def with_click_delay(
    prints: DataFrame, clicks: DataFrame, how: str = "left", stored: bool = False
) -> DataFrame:
    """Add ``delay_ms``, the time from each print to its earliest click (negative if earlier, null if unclicked).

    With ``how="inner"``, prints whose id has no click are dropped. Set ``stored`` if both inputs are materialized and
    cheap to scan twice: prints are then pre-filtered, so only those that may have a click are shuffled for the join.
    """
    first_clicks = clicks.groupBy(*_CLICK_JOIN_KEY).agg(
        F.expr("min(unix_millis(ts)) AS summary")
    )
    return (
        _join_click_summaries(
            prints, first_clicks, how=how, sieve=clicks if stored else None
        )
        .withColumn("delay_ms", F.expr("least(own, anonymous) - unix_millis(ts)"))
        .drop("own", "anonymous")
    )


def attribute_clicks(
    prints: DataFrame,
    clicks: DataFrame,
    click_window: int = DEFAULTS.click_window,
    stored: bool = False,
) -> DataFrame:
    """Return one row per distinct print, with ``target`` 1 if it was clicked within ``click_window`` seconds.

    To allow for clock skew between servers, a click timestamped any time before its print also counts. See
    :func:`with_click_delay` for ``stored``.
    """
    delays = with_click_delay(prints, clicks, stored=stored)
    return delays.select(
        "id", *HOUR_KEY, is_clicked_within(click_window).alias("target")
    ).distinct()


def attribute_nearby_clicks(
    prints: DataFrame,
    clicks: DataFrame,
    click_window: int,
    max_early: int,
    apart: Sequence[str] = (),
    stored: bool = False,
) -> DataFrame:
    """Like :func:`attribute_clicks`, but per print timestamp and ignoring clicks over ``max_early`` seconds early.

    Time is split into buckets as long as the attribution interval. Each interval spans the end of one bucket
    and the start of the next, so only the former's last click and the latter's first click need checking.
    The ``apart`` columns are additional join keys: they must exist in both inputs and are kept in the output.
    """
    early_ms = max_early * 1000
    late_ms = get_delay_limit_ms(click_window)
    bucket_ms = early_ms + late_ms
    boundary_clicks = (
        clicks.selectExpr(
            *_CLICK_JOIN_KEY,
            *apart,
            "unix_millis(ts) AS ms",
            "explode(array(0, 1)) AS slots_back",
        )
        .groupBy(
            *_CLICK_JOIN_KEY,
            *apart,
            F.expr(f"floor(ms / {bucket_ms}) - slots_back AS slot"),
        )
        .agg(
            F.expr("max(ms) FILTER (WHERE slots_back = 0) AS last_ms"),
            F.expr("min(ms) FILTER (WHERE slots_back = 1) AS next_ms"),
        )
        .selectExpr(
            *_CLICK_JOIN_KEY, *apart, "slot", "struct(last_ms, next_ms) AS summary"
        )
    )
    bucketed_prints = prints.withColumn(
        "slot", F.expr(f"floor((unix_millis(ts) - {early_ms}) / {bucket_ms})")
    )
    is_clicked = f"""
        greatest(own.last_ms, anonymous.last_ms) >= unix_millis(ts) - {early_ms}
        OR least(own.next_ms, anonymous.next_ms) < unix_millis(ts) + {late_ms}
    """
    joined = _join_click_summaries(
        bucketed_prints,
        boundary_clicks,
        [*apart, "slot"],
        sieve=clicks if stored else None,
    )
    return joined.selectExpr(
        "id", "ts", *CREATIVE_KEY, f"IF({is_clicked}, 1, 0) AS target", *apart
    ).distinct()


def with_click_count(
    prints: DataFrame, clicks: DataFrame, click_window: int = DEFAULTS.click_window
) -> DataFrame:
    """Add ``n_matches``, the number of click rows that match each print. Scans ``prints`` more than once.

    Clicks and attribution deadlines are unioned into one timeline per print id and user, and the running
    click count is taken at each deadline. The count is computed within each minute and then across minutes,
    so a window partition has at most one row per millisecond of a minute, or one per minute of the log.
    """
    prints = prints.withColumn(
        "ms", F.expr(f"unix_millis(ts) + {get_delay_limit_ms(click_window) - 1}")
    )
    deadlines = prints.selectExpr(
        *_PRINT_KEY, "explode(array(user_id, NULL)) AS user_id", "ms", "0 AS n"
    )
    timeline = (
        clicks.selectExpr(*_CLICK_JOIN_KEY, "unix_millis(ts) AS ms", "1 AS n")
        .unionByName(deadlines)
        .filter("print_id IS NOT NULL")
        .groupBy(*_CLICK_JOIN_KEY, F.expr(f"floor(ms / {_MINUTE_MS}) AS minute"), "ms")
        .agg(F.expr("sum(n) AS n"))
    )
    minute_key = (*_CLICK_JOIN_KEY, "minute")
    cross_minute_window = Window.partitionBy(*_CLICK_JOIN_KEY).orderBy("minute")
    prior_counts = (
        timeline.groupBy(*minute_key)
        .agg(F.expr("sum(n) AS n"))
        .select(
            *minute_key,
            (F.sum("n").over(cross_minute_window) - F.col("n")).alias("n_earlier"),
        )
    )
    running_count = F.col("n_earlier") + F.sum("n").over(
        Window.partitionBy(*minute_key).orderBy("ms")
    )
    summaries = lookup_join(timeline, prior_counts, minute_key).select(
        *_CLICK_JOIN_KEY, "ms", running_count.alias("summary")
    )
    return (
        _join_click_summaries(prints, summaries, ["ms"])
        .withColumn("n_matches", F.expr("coalesce(own, 0) + coalesce(anonymous, 0)"))
        .drop("ms", "own", "anonymous")
    )


def with_click_outcome(
    clicks: DataFrame, prints: DataFrame, click_window: int = DEFAULTS.click_window
) -> DataFrame:
    """Add each click's ``outcome`` and an ``is_early`` flag, set if it precedes every print with its id and site.

    The outcome is the first match among ``attributed``, ``too_late``, ``other_user``,
    ``other_site`` and ``no_print``. Scans ``clicks`` twice so that only prints with a clicked id are aggregated.
    """
    range_aggs = F.expr("min(first_ms) AS first_ms"), F.expr("max(last_ms) AS last_ms")
    clicked_ids = clicks.filter("print_id IS NOT NULL").select("print_id").distinct()
    by_user = (
        lookup_join(prints, clicked_ids, ["print_id"], "left_semi")
        .selectExpr(
            *_CLICK_JOIN_KEY,
            "unix_millis(ts) AS first_ms",
            "unix_millis(ts) AS last_ms",
        )
        .groupBy(*_CLICK_JOIN_KEY)
        .agg(*range_aggs)
    )
    by_site = by_user.groupBy(*_PRINT_KEY).agg(*range_aggs)
    by_id = by_site.groupBy("print_id").agg(*range_aggs)
    for name, time_ranges in (
        ("same_user", by_user),
        ("same_site", by_site),
        ("same_id", by_id),
    ):
        join_keys = [key for key in _CLICK_JOIN_KEY if key in time_ranges.columns]
        clicks = lookup_join(
            clicks,
            time_ranges.selectExpr(*join_keys, f"array(first_ms, last_ms) AS {name}"),
            join_keys,
        )
    latest_print_ms = "array_max(IF(user_id IS NULL, same_site, same_user))"
    outcome_sql = f"""
        CASE WHEN unix_millis(ts) - {latest_print_ms} < {get_delay_limit_ms(click_window)} THEN 'attributed'
             WHEN {latest_print_ms} IS NOT NULL THEN 'too_late'
             WHEN same_site IS NOT NULL THEN 'other_user'
             WHEN same_id IS NOT NULL THEN 'other_site'
             ELSE 'no_print' END
    """
    is_early = "coalesce(unix_millis(ts) < array_min(same_site), false)"
    classified = clicks.withColumns(
        {"outcome": F.expr(outcome_sql), "is_early": F.expr(is_early)}
    )
    return classified.drop("same_user", "same_site", "same_id")


def _join_click_summaries(
    prints: DataFrame,
    summaries: DataFrame,
    extra_keys: Sequence[str] = (),
    how: str = "left",
    sieve: DataFrame | None = None,
) -> DataFrame:
    """Join the click ``summary`` for the print's user as ``own`` and the one for null users as ``anonymous``.

    All prints are shuffled once, by id. Only the few whose id has a click are then joined by user. Prints with a
    null id cannot match, so they are salted by timestamp to avoid skew. If clicks are passed as ``sieve``, they are
    used as a pre-filter: prints that cannot match, including those with a null id, skip the shuffle entirely.
    """
    join_keys = (*extra_keys, *_PRINT_KEY)
    summaries = summaries.filter("print_id IS NOT NULL")
    # A filter on user_id would be pushed down into a second scan; an aggregation reuses the first shuffle.
    by_id = summaries.groupBy(*join_keys).agg(
        F.expr("max(IF(user_id IS NULL, summary, NULL)) AS anonymous"),
        F.expr("max(summary) AS summary"),
    )
    if how == "inner":
        joined = lookup_join(
            prints.filter("print_id IS NOT NULL"), by_id.drop("summary"), join_keys, how
        )
        result = lookup_join(joined, summaries, ("user_id", *join_keys))
    elif sieve is not None:
        flagged = with_may_match(prints, sieve, _PRINT_KEY)
        is_candidate = F.expr("may_match AND print_id IS NOT NULL")
        joined = lookup_join(
            flagged.filter(is_candidate), by_id.drop("summary"), join_keys
        )
        result = lookup_join(joined, summaries, ("user_id", *join_keys))
        result = result.unionByName(
            flagged.filter(~is_candidate), allowMissingColumns=True
        ).drop("may_match")
    else:
        # xxhash64 ignores null arguments, so the salt matches on both sides whenever print_id is not null.
        prints = prints.withColumn(
            "spread", F.expr("xxhash64(print_id, IF(print_id IS NULL, ts, NULL))")
        )
        by_id = by_id.withColumn("spread", F.xxhash64("print_id"))
        # A sort-merge join lets both branches reuse the shuffled prints. With a broadcast, each would parse the log.
        joined = lookup_join(prints, by_id.hint("merge"), (*join_keys, "spread")).drop(
            "spread"
        )
        clicked = lookup_join(
            joined.filter("summary IS NOT NULL").drop("summary"),
            summaries,
            ("user_id", *join_keys),
        )
        result = joined.filter("summary IS NULL").unionByName(clicked)
    return result.withColumn("own", F.expr("IF(user_id IS NULL, NULL, summary)")).drop(
        "summary"
    )
