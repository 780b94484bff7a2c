"""Ingestion watermarks: the local hours, formatted like ``2024-03-01T11``, that have been ingested for each site.

Watermarks that are not valid hours are ignored. The broadcast tables have one row per configured site.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import (
    DAY_SECONDS,
    day_of_hour,
    format_hour_label,
    hour_number,
    hour_start,
    parse_hour_label,
)
from adtally.functions.frames import create_sites_df
from adtally.functions.literals import in_predicate
from adtally.settings import DEFAULTS, SITES, Settings


def get_latest_watermarks(watermarks: DataFrame) -> DataFrame:
    """Return each site's ``latest_mark``, or null if it has no valid watermark."""
    return _get_latest_by_site(watermarks, parse_hour_label("ds_hour")).select(
        "site", format_hour_label("latest").alias("latest_mark")
    )


def resolve_watermarks(
    watermarks: DataFrame, today: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's resume point: its latest watermark, ``mark``, and the first day to recompute, ``start_ds``.

    ``start_ds`` is one click window before the watermark date, so new clicks can be attributed to stored prints.
    A site without a watermark is a ``cold_start`` and begins at midnight, ``lookback_days`` before today.
    """
    cold_start_hour = parse_hour_label(
        f"'{today - timedelta(days=settings.lookback_days)}T00'"
    )
    reprocess_days = F.expr(
        f"IF(cold_start, 0, {ceil(settings.click_window / DAY_SECONDS)})"
    )
    site_watermarks = _filter_sites(watermarks, settings.sites).unionByName(
        create_sites_df(watermarks.sparkSession, settings.sites),
        allowMissingColumns=True,
    )
    return (
        _get_latest_by_site(site_watermarks, parse_hour_label("ds_hour"))
        .withColumns(
            {
                "cold_start": F.isnull("latest"),
                "resume": F.coalesce("latest", cold_start_hour),
            }
        )
        .select(
            "site",
            format_hour_label("resume").alias("mark"),
            "cold_start",
            hour_start("resume", settings.utc_offset_hours).alias("mark_ts"),
            F.date_sub(day_of_hour("resume"), reprocess_days).alias("start_ds"),
        )
    )


def get_stored_hours(hourly: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Return a watermark for each distinct site and valid hour in the fact table."""
    hours = (
        _filter_sites(hourly, sites)
        .select("site", hour_number().alias("number"))
        .filter("number IS NOT NULL")
        .distinct()
    )
    return hours.select("site", format_hour_label("number").alias("ds_hour"))


def get_latest_hours(hourly: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Return one watermark per site at its latest hour in the facts. Used to seed or rebuild the watermark table."""
    latest_hours = _get_latest_by_site(
        _filter_sites(hourly, sites), hour_number()
    ).filter("latest IS NOT NULL")
    return latest_hours.select("site", format_hour_label("latest").alias("ds_hour"))


def get_unrecorded_hours(
    watermarks: DataFrame, hourly: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return the new watermarks to record: each site's stored hours after its latest watermark."""
    return _filter_after_watermarks(
        get_stored_hours(hourly, sites), _filter_sites(watermarks, sites)
    )


def repair_marks(
    watermarks: DataFrame, hourly: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Align watermarks with the facts: valid ones up to the latest stored hour are ``kept``, newer hours are ``added``."""
    stored_hours = get_stored_hours(hourly, sites)
    valid_watermarks = (
        watermarks.filter(F.isnotnull(parse_hour_label("ds_hour")))
        .join(F.broadcast(get_latest_watermarks(stored_hours)), "site")
        .filter("ds_hour <= latest_mark")
        .select("site", "ds_hour")
        .distinct()
    )
    new_watermarks = _filter_after_watermarks(stored_hours, valid_watermarks)
    return valid_watermarks.withColumn("origin", F.lit("kept")).unionByName(
        new_watermarks.withColumn("origin", F.lit("added"))
    )


def exclude_open_hour(df: DataFrame, sites: Sequence[str] = SITES) -> DataFrame:
    """Drop the facts or events in the latest hour of each site in ``sites``, as that hour may be incomplete."""
    latest_hours = _get_latest_by_site(
        _filter_sites(df, sites), hour_number()
    ).withColumnRenamed("site", "latest_site")
    is_latest_hour = F.expr("site = latest_site") & (hour_number() == F.col("latest"))
    return df.join(F.broadcast(latest_hours), is_latest_hour, "left_anti")


def _filter_sites(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    return df.filter(in_predicate("site", sites))


def _get_latest_by_site(df: DataFrame, hour_column: Column) -> DataFrame:
    return df.groupBy("site").agg(F.max(hour_column).alias("latest"))


def _filter_after_watermarks(hours: DataFrame, watermarks: DataFrame) -> DataFrame:
    joined = hours.join(F.broadcast(get_latest_watermarks(watermarks)), "site", "left")
    return joined.filter("latest_mark IS NULL OR ds_hour > latest_mark").drop(
        "latest_mark"
    )
