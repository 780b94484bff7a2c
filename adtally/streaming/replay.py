"""Replay a stored table through a streaming job, to backfill its output or compare it with batch results."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame

from adtally.sources.deliveries import deliver_by_day
from adtally.sources.inputs import read_landing_stream
from adtally.sources.scratch import scratch_folder
from adtally.streaming.hours import HourlyJob
from adtally.streaming.job import StreamJob


def replay(
    table: DataFrame,
    job_class: type[StreamJob],
    deliveries: int | None = 3,
    **job_kwargs: object,
) -> StreamJob:
    """Replay ``table`` in ``ds`` order through a new ``job_class`` instance, and return the finished job.

    The table is split into ``deliveries`` chunks, or one per day if ``None``. The job stops after each chunk and
    resumes from its checkpoint for the next. The only tick it receives marks the end of the stream. By default it
    writes to the shared scratch folder.
    """
    spark = table.sparkSession
    job = job_class(
        spark=spark, **({"folder": scratch_folder(spark, "stream").path} | job_kwargs)
    )
    with scratch_folder(spark, "landing") as landing:
        stream = read_landing_stream(spark, landing, table.schema)
        for is_last in deliver_by_day(
            table, _compute_split_dates(table, deliveries), landing
        ):
            if is_last and isinstance(job, HourlyJob):
                job.close()
            job.run_available(stream)
    return job


def _compute_split_dates(table: DataFrame, deliveries: int | None) -> list[date]:
    """Return the start date of each delivery after the first, chosen to roughly balance row counts."""
    daily_counts = dict(sorted(table.groupBy("ds").count().collect()))
    if deliveries is None:
        return list(daily_counts)[1:]
    total = sum(daily_counts.values())
    start_dates: dict[int, date] = {}
    for day, cumulative_count in zip(daily_counts, accumulate(daily_counts.values())):
        start_dates.setdefault(
            int(deliveries * (cumulative_count - daily_counts[day] / 2) / total), day
        )
    return list(start_dates.values())[1:]
