"""Event time and local hour expressions, independent of the session time zone.

An *hour number* counts local hours since 1970-01-01T00. It sorts and subtracts like the pair
(``ds``, ``hour``) or the label ``2024-03-01T11``, and as an integer it supports hash aggregation.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86_400

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"^{_DATE_PATTERN}T\d\d:\d\d:\d\d\.\d{{3}}[+-]\d{{4}}\z"
_HOUR_LABEL_PATTERN = rf"^{_DATE_PATTERN}T\d\d\z"
_HOURS_OF_DAY = ", ".join(f"'{hour:02d}'" for hour in range(24))


def parse_event_time(text: str) -> Column:
    """The instant written as in ``2024-03-05T13:07:09.123-0400``; null for any other form."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP) END"
    )


def hour_of_day(ts: str, utc_offset_hours: int = 0) -> Column:
    """Return the hour (0 to 23) of a timestamp at the given UTC offset."""
    return F.expr(
        f"pmod(unix_seconds({ts}) + {utc_offset_hours * HOUR_SECONDS}, {DAY_SECONDS}) DIV {HOUR_SECONDS}"
    )


def local_hour(ts: str, utc_offset_hours: int) -> Column:
    """Return the local hour in the fact table's zero-padded format, ``00`` to ``23``."""
    return F.lpad(hour_of_day(ts, utc_offset_hours).cast("string"), 2, "0")


def hour_number(ds: str = "ds", hour: str = "hour") -> Column:
    """Convert a date and hour to an hour number. Returns null unless the hour is exactly ``00`` to ``23``."""
    return F.expr(
        f"CASE WHEN {hour} IN ({_HOURS_OF_DAY}) THEN unix_date({ds}) * 24L + try_cast({hour} AS INT) END"
    )


def parse_hour_label(label: str) -> Column:
    """Parse a label such as ``2024-03-01T11`` into an hour number, or return null if it is invalid."""
    hour_num = hour_number(f"try_cast(left({label}, 10) AS DATE)", f"right({label}, 2)")
    return F.when(F.expr(f"{label} RLIKE r'{_HOUR_LABEL_PATTERN}'"), hour_num)


def day_of_hour(hour_num: str) -> Column:
    """Return the local date of an hour number."""
    return F.expr(f"date_from_unix_date(CAST(floor({hour_num} / 24) AS INT))")


def format_hour_label(hour_num: str) -> Column:
    """Format an hour number as a label such as ``2024-03-01T11``."""
    return F.concat(
        day_of_hour(hour_num).cast("string"),
        F.expr(f"'T' || lpad(string(pmod({hour_num}, 24)), 2, '0')"),
    )


def hour_start(hour_num: str, utc_offset_hours: int) -> Column:
    """Return the start timestamp of an hour number."""
    return F.expr(
        f"timestamp_seconds(({hour_num} - ({utc_offset_hours})) * {HOUR_SECONDS})"
    )
