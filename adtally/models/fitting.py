"""Distributed aggregation step for iteratively fitting models with a few parameters per site."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from adtally.functions.literals import in_predicate


def sum_statistics_by_site(
    df: DataFrame,
    statistics_fn: Callable[[pd.DataFrame, np.ndarray], np.ndarray],
    parameters: Mapping[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """For each site in ``parameters``, sum ``statistics_fn(batch, parameters[site])`` over batches of its rows.

    A site's rows stay distributed across tasks. Only the statistics vectors are shuffled and collected,
    and their length must not depend on the batch.
    """

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for site, site_rows in batch.groupby("site"):
                values = statistics_fn(site_rows, parameters[site])
                yield pd.DataFrame(
                    {"site": site, "position": np.arange(len(values)), "value": values}
                )

    totals = (
        df.where(in_predicate("site", parameters))
        .mapInPandas(compute_partial_sums, "site STRING, position BIGINT, value DOUBLE")
        .groupBy("site", "position")
        .sum("value")
    )
    stats_by_site: dict[str, list[float]] = {}
    for site, _, value in sorted(totals.collect()):
        stats_by_site.setdefault(site, []).append(value)
    return {site: np.array(values) for site, values in stats_by_site.items()}
