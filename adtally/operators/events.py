"""Parse raw tracker rows into typed prints, clicks and conversions.

All transformations are stateless, so they work on both batch and streaming DataFrames. Filters on plain
columns are applied first to allow predicate pushdown, and each payload is parsed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import parse_event_time, local_hour
from adtally.functions.frames import with_column_evaluated_once
from adtally.functions.literals import literal, in_predicate
from adtally.functions.payload import (
    parse_integer_id,
    extract_scalar,
    with_parsed_json,
    mark_bracketed_strings,
)
from adtally.schemas import IDS
from adtally.settings import (
    CLICK_EVENT,
    CONVERSION_PATH,
    DEFAULTS,
    PRINT_EVENT,
    PROGRAMMATIC_SOURCE,
    Settings,
)

PRINT_COLUMNS = ("id", "ds", "hour", "site", "ts", "print_id", "user_id", *IDS)
CLICK_COLUMNS = ("id", "ds", "site", "ts", "print_id", "click_id", "user_id")
CONVERSION_COLUMNS = ("id", "ds", "hour", "site", "ts", "order_id", *IDS)

# SQL predicates on the output columns of `parse_log`.
HAS_TIMESTAMP = "ts IS NOT NULL"
IS_HUMAN = "user_agent IS NOT NULL AND robot_word IS NULL"
IS_COUNTED_CLICK = (
    f"event = '{CLICK_EVENT}' AND content_source = '{PROGRAMMATIC_SOURCE}'"
)
IS_COUNTED_PRINT = f"event = '{PRINT_EVENT}' AND content_source = '{PROGRAMMATIC_SOURCE}' AND valid = 'true'"

_TEXT_FIELDS = ("print_id", "click_id", "content_source", "valid", "placement")


def with_user_agent(
    log: DataFrame, bot_keywords: Sequence[str] = DEFAULTS.robot_words
) -> DataFrame:
    """Add ``user_agent`` and ``robot_word``, the first of ``bot_keywords`` found in the user agent.

    Substring searches are about four times faster here than a single regex alternation.
    """
    keywords = (literal(keyword.lower()) for keyword in bot_keywords)
    matches_sql = "".join(
        f"IF(contains(lower_agent, {keyword}), {keyword}, NULL), "
        for keyword in keywords
    )
    return with_column_evaluated_once(
        log, "lower_agent", F.expr("lower(device.user_agent)")
    ).selectExpr(
        "* EXCEPT (lower_agent)",
        "device.user_agent",
        f"coalesce({matches_sql}string(NULL)) AS robot_word",
    )


def drop_bots(
    log: DataFrame,
    bot_keywords: Sequence[str] = DEFAULTS.robot_words,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Drop rows with a null or bot user agent. ``keep`` lists the :func:`with_user_agent` columns to retain."""
    return (
        with_user_agent(log, bot_keywords).filter(IS_HUMAN).select(*log.columns, *keep)
    )


def with_event_time(
    log: DataFrame, utc_offset_hours: int = DEFAULTS.utc_offset_hours
) -> DataFrame:
    """Add the event timestamp ``ts`` and its local ``hour``. The partition date ``ds`` is unchanged."""
    timestamped = with_column_evaluated_once(
        log, "ts", parse_event_time("server_timestamp")
    )
    return timestamped.withColumn("hour", local_hour("ts", utc_offset_hours))


def with_payload(log: DataFrame) -> DataFrame:
    """Add ``user_id``, a ``has_payload`` flag, and the payload's string fields and three ad ids."""
    typed_columns = {
        "user_id": F.col("user.user_id"),
        "has_payload": F.isnotnull("payload"),
        **{
            field: extract_scalar("payload", field, "event_data")
            for field in _TEXT_FIELDS
        },
        **{field: parse_integer_id(f"payload.{field}") for field in IDS},
    }
    return (
        with_parsed_json(
            log, "payload", "event_data", _build_string_struct_ddl(*_TEXT_FIELDS, *IDS)
        )
        .withColumns(typed_columns)
        .drop("payload")
    )


def parse_log(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add typed user agent, event time, user and payload columns to every row. Unparseable values become null."""
    return with_payload(
        with_event_time(
            with_user_agent(log, settings.robot_words), settings.utc_offset_hours
        )
    )


def select_human_events(
    log: DataFrame,
    event_types: Sequence[str],
    settings: Settings = DEFAULTS,
    timed: bool = True,
) -> DataFrame:
    """Return parsed non-bot events of the given types for the configured sites.

    If ``timed`` is true, rows without a valid timestamp are dropped; otherwise timestamps are not parsed.
    """
    site_events = _filter_sites(log, settings).filter(
        in_predicate("event", event_types)
    )
    human_events = drop_bots(site_events, settings.robot_words, keep=["user_agent"])
    return with_payload(
        with_event_time(human_events, settings.utc_offset_hours).filter(HAS_TIMESTAMP)
        if timed
        else human_events
    )


def select_prints(
    log: DataFrame, settings: Settings = DEFAULTS, extra: Sequence[str] = ()
) -> DataFrame:
    """Return valid non-bot programmatic impressions, with any ``extra`` columns from :func:`parse_log`."""
    return (
        select_human_events(log, [PRINT_EVENT], settings)
        .filter(IS_COUNTED_PRINT)
        .selectExpr(*PRINT_COLUMNS, *extra)
    )


def select_clicks(
    log: DataFrame, settings: Settings = DEFAULTS, extra: Sequence[str] = ()
) -> DataFrame:
    """Return non-bot programmatic clicks, with any ``extra`` columns from :func:`parse_log`."""
    return (
        select_human_events(log, [CLICK_EVENT], settings)
        .filter(IS_COUNTED_CLICK)
        .selectExpr(*CLICK_COLUMNS, *extra)
    )


def select_order_events(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return raw order rows with ``ts``, ``hour``, ``order_id`` and ``touches``, the JSON of each ad touchpoint.

    Orders are reported server-side, so the user agent and source filters do not apply. Touchpoints are
    parsed as strings because one element with an unexpected schema would otherwise null the whole array.
    Only elements that are JSON objects start with a brace.
    """
    orders = _filter_sites(log, settings).filter(f"path = '{CONVERSION_PATH}'")
    timestamped = with_event_time(orders, settings.utc_offset_hours).filter(
        HAS_TIMESTAMP
    )
    validated = with_parsed_json(timestamped, "payload", "event_data", "STRUCT<>")
    marked_json = mark_bracketed_strings("event_data", "[")
    order_struct = F.from_json(
        marked_json, "conversion STRUCT<order_id: STRING>, events ARRAY<STRING>"
    )
    fields = {
        "order_id": extract_scalar("nested", "conversion.order_id", "event_data"),
        "touches": F.col("nested.events"),
    }
    parsed = with_column_evaluated_once(
        validated, "nested", F.when(F.isnotnull("payload"), order_struct)
    )
    return parsed.withColumns(fields).drop("payload", "nested")


def with_touched_ad(orders: DataFrame, touchpoint: Column) -> DataFrame:
    """Add the three ad ids parsed from ``touchpoint``, an element of an order's ``touches``."""
    entry = F.when(
        touchpoint.startswith("{"),
        F.from_json(touchpoint, f"event_data {_build_string_struct_ddl(*IDS)}"),
    )
    parsed = with_column_evaluated_once(orders, "entry", entry)
    return parsed.withColumns(
        {field: parse_integer_id(f"entry.event_data.{field}") for field in IDS}
    ).drop("entry")


def select_conversions(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return conversions, attributing each order to its first listed touchpoint."""
    return with_touched_ad(
        select_order_events(log, settings), F.get("touches", 0)
    ).selectExpr(*CONVERSION_COLUMNS)


def select_prints_and_clicks(
    log: DataFrame, settings: Settings = DEFAULTS, extra: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of :func:`select_prints` and :func:`select_clicks` in a single scan, labeled by ``kind``."""
    kind_sql = f"CASE event WHEN '{PRINT_EVENT}' THEN 'print' WHEN '{CLICK_EVENT}' THEN 'click' END AS kind"
    return (
        select_human_events(log, [PRINT_EVENT, CLICK_EVENT], settings)
        .filter(f"({IS_COUNTED_PRINT}) OR ({IS_COUNTED_CLICK})")
        .selectExpr(kind_sql, *PRINT_COLUMNS, *extra)
    )


def select_events(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Union the cleaned prints, clicks and conversions, labeled by ``kind``. An input row can match two kinds."""
    conversions = select_conversions(log, settings).withColumn(
        "kind", F.lit("conversion")
    )
    return select_prints_and_clicks(log, settings).unionByName(
        conversions, allowMissingColumns=True
    )


def _filter_sites(log: DataFrame, settings: Settings) -> DataFrame:
    return log.filter(in_predicate("site", settings.sites))


def _build_string_struct_ddl(*fields: str) -> str:
    # Ids arrive both quoted and unquoted, and only a string field accepts both.
    return f"STRUCT<{', '.join(f'{field}: STRING' for field in fields)}>"
