"""Builders for small test inputs. All users, user agents, ads and orders are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally import schemas

LOCAL = timezone(timedelta(hours=-4))
DAY = date(2024, 1, 10)
AD = {"campaign_id": 1, "line_item_id": 11, "creative_id": 101}

_event_numbers = count()


def at(hour, minute=0, *, days=0, seconds=0):
    """Return a local datetime on ``DAY``, optionally offset by days and seconds."""
    return datetime(
        DAY.year, DAY.month, DAY.day, hour, minute, tzinfo=LOCAL
    ) + timedelta(days=days, seconds=seconds)


def day(offset):
    return DAY + timedelta(days=offset)


def format_timestamp(time):
    return f"{time:%Y-%m-%dT%H:%M:%S}.{time.microsecond // 1000:03d}{time:%z}"


def log_row(event, path, time, payload, *, user="7", agent="Browser/5.0", **columns):
    return {
        "id": f"event-{next(_event_numbers)}",
        "ds": time.date(),
        "site": "MLA",
        "event": event,
        "path": path,
        "server_timestamp": format_timestamp(time),
        "user": {"user_id": user},
        "device": {"user_agent": agent},
        "event_data": json.dumps(payload),
    } | columns


def print_row(print_id, time, fields=None, **columns):
    payload = {
        "print_id": print_id,
        "content_source": "DSP",
        "valid": True,
        **AD,
        **(fields or {}),
    }
    return log_row("display_prints", "/display/prints", time, payload, **columns)


def click_row(print_id, time, fields=None, **columns):
    payload = {"print_id": print_id, "content_source": "DSP", **AD, **(fields or {})}
    return log_row("display_clicks", "/display/clicks", time, payload, **columns)


def order_row(order_id, time, ads=(AD,), **columns):
    payload = {
        "conversion": {"order_id": order_id},
        "events": [{"event_data": ad} for ad in ads],
    }
    return log_row(
        "display_attribution", "/display/attribution/orders", time, payload, **columns
    )


def fact_row(ds=DAY, hour="10", n_prints=10, n_clicks=1, n_conversions=0, **columns):
    counts = {
        "n_prints": n_prints,
        "n_clicks": n_clicks,
        "n_conversions": n_conversions,
    }
    return {
        "ds": ds,
        "hour": hour,
        "site": "MLA",
        **AD,
        **counts,
        "strategy": "awareness",
    } | columns


def campaign_row(campaign_id=1, strategy="awareness", **columns):
    goal = json.dumps(json.dumps({"strategy": strategy}))
    return {
        "campaign_id": campaign_id,
        "campaign_type": "PROGRAMMATIC",
        "goal": goal,
    } | columns


def make_arrow_table(schema, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_log_df(spark, rows):
    return make_df(spark, schemas.AD_LOG, rows)


def make_facts_df(spark, rows):
    return make_df(spark, schemas.HOURLY_COUNTS, rows)


def make_campaigns_df(spark, rows=None):
    return make_df(spark, schemas.CAMPAIGNS, rows or [campaign_row()])


def make_ingest_marks_df(spark, site_watermarks):
    return make_df(
        spark,
        schemas.INGEST_MARKS,
        [{"site": site, "ds_hour": ds_hour} for site, ds_hour in site_watermarks],
    )


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_data_files(table):
    """Return the relative paths of a table's data files. Rewriting a partition changes its file names."""
    return {
        str(file.relative_to(table.path)) for file in Path(table.path).rglob("part-*")
    }


def find_rewritten_partitions(table, files_before):
    return sorted(
        {str(Path(file).parent) for file in list_data_files(table) ^ files_before}
    )
