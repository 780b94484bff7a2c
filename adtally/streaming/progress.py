"""Event-time progress tracking. Timestamps are epoch seconds, and hours are counted from the epoch.

A standard watermark follows the maximum timestamp, so a single row with clock skew would make all subsequent rows
late. Event time therefore advances based on what the majority of rows in two consecutive batches agree on.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from adtally.functions.clock import HOUR_SECONDS


@dataclass(frozen=True)
class Progress:
    """A job's event-time state after a batch.

    Attributes:
        newest: The latest timestamp in the last non-empty batch, excluding that batch's outliers.
        closed_until: The last closed hour. It never decreases.
        n_late: Cumulative count of rows that arrived after an hour they affect had closed.
    """

    newest: int | None = None
    closed_until: int = -1
    n_late: int = 0

    def after(
        self,
        row_counts: Mapping[int, int],
        ticks: Sequence[int],
        wait: int,
        max_jump: int,
    ) -> Progress:
        """Return the progress after a batch, given its row counts by timestamp. Hours close ``wait`` after they end."""
        newest, candidate_times = self.newest, list(ticks)
        if timestamps := sorted(row_counts):
            cumulative_counts = list(accumulate(map(row_counts.get, timestamps)))
            median = next(
                ts
                for ts, n_rows in zip(timestamps, cumulative_counts)
                if 2 * n_rows >= cumulative_counts[-1]
            )
            newest = max(ts for ts in timestamps if ts <= median + max_jump)
            baseline = median if self.newest is None else min(median, self.newest)
            # The first batch has no predecessor to compare with, so it advances time only if it spans more than `wait`.
            if self.newest is not None or newest - timestamps[0] > wait:
                candidate_times.append(
                    max(
                        ts
                        for ts in (baseline, *timestamps)
                        if ts <= baseline + max_jump
                    )
                )
        closed_hours = [(ts - wait) // HOUR_SECONDS - 1 for ts in candidate_times]
        return replace(
            self, newest=newest, closed_until=max([self.closed_until, *closed_hours])
        )
