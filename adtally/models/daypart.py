"""Separate each creative's base click rate from hour-of-day effects.

Expected clicks are prints x ``base_ctr`` x ``hour_factor``, fitted by Poisson maximum likelihood. Given
the factors, each creative's optimal base rate is a simple ratio, which leaves 24 parameters per site. Spark
sums their gradient and Hessian over the creatives, and Newton's method converges in a few such passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.clock import hour_number
from adtally.functions.frames import sums
from adtally.models.fitting import sum_statistics_by_site
from adtally.operators.rollups import plausible
from adtally.schemas import CREATIVE_KEY
from adtally.session import register_pickle_by_value
from adtally.settings import SITES
from adtally.sources.scratch import materialize

register_pickle_by_value(__name__)

_HOURS = 24
_MAX_PASSES = 100
_MAX_STEP = 3.0

# The fit has converged when every hour's expected clicks match its observed clicks within these tolerances.
_RELATIVE_TOLERANCE = 1e-4
_ABSOLUTE_TOLERANCE = 5e-3


def compute_hour_adjusted_ctr(
    hourly: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """Return prints and clicks per creative and hour of day, with the fitted ``base_ctr`` and ``hour_factor``.

    A site's factors have a print-weighted mean of 1, so ``base_ctr`` is the expected rate at its hourly traffic mix.
    """
    valid_hourly = plausible(hourly).where(
        F.col("site").isin(*sites) & F.isnotnull(hour_number())
    )
    creatives = materialize(
        valid_hourly.groupBy(*CREATIVE_KEY, "hour")
        .agg(*sums("n_prints", "n_clicks"))
        .groupBy(*CREATIVE_KEY)
        .agg(
            _sum_by_hour("n_prints").alias("prints"),
            _sum_by_hour("n_clicks").alias("clicks"),
        ),
        "creative-hours",
    )
    factors = F.lit(None).cast("array<double>")
    for site, site_factors in _fit_factors(
        creatives.select("site", "prints", "clicks"), sites
    ).items():
        factors = F.when(F.col("site") == site, F.lit(site_factors)).otherwise(factors)
    sum_template = "aggregate({}, 0D, (sum, value) -> sum + value)"
    exposure_sql = sum_template.format(
        "zip_with(prints, factors, (n, factor) -> n * factor)"
    )
    return (
        creatives.withColumn("factors", factors)
        .selectExpr(
            "*",
            f"coalesce(try_divide({sum_template.format('clicks')}, {exposure_sql}), 0) AS base_ctr",
        )
        .selectExpr("*", "posexplode(prints) AS (position, n_prints)")
        .where("n_prints > 0")
        .selectExpr(
            *CREATIVE_KEY,
            "lpad(string(position), 2, '0') AS hour",
            "n_prints",
            "clicks[position] AS n_clicks",
            "base_ctr",
            "factors[position] AS hour_factor",
        )
    )


def _sum_by_hour(column: str) -> Column:
    return F.array(
        *(
            F.expr(f"sum(IF(hour = '{hour:02d}', {column}, 0))")
            for hour in range(_HOURS)
        )
    )


def _fit_factors(creatives: DataFrame, sites: Sequence[str]) -> dict[str, np.ndarray]:
    """Fit the hour factors with Newton's method in log space, halving any step that lowers the likelihood."""
    candidates = {site: np.ones(_HOURS) for site in sites}
    accepted: dict[str, tuple[np.ndarray, float]] = {}
    converged = {}
    for _ in range(_MAX_PASSES):
        stats_by_site = sum_statistics_by_site(
            creatives, _compute_fit_statistics, candidates
        )
        next_candidates = {}
        for site, stats in stats_by_site.items():
            factors = candidates[site]
            log_likelihood, (prints, clicks, expected, *cross_terms) = stats[0], stats[
                1:
            ].reshape(-1, _HOURS)
            if np.all(
                np.abs(clicks - expected)
                <= _RELATIVE_TOLERANCE * clicks + _ABSOLUTE_TOLERANCE
            ):
                converged[site] = factors * prints.sum() / (prints @ factors)
            elif site in accepted and log_likelihood < accepted[site][1] - 1e-12 * abs(
                log_likelihood
            ):
                next_candidates[site] = np.sqrt(factors * accepted[site][0])
            else:
                accepted[site] = factors, log_likelihood
                next_candidates[site] = factors * _compute_newton_multiplier(
                    clicks, expected, np.array(cross_terms)
                )
        if not next_candidates:
            return converged
        candidates = next_candidates
    raise ArithmeticError(f"the hour factors of {sorted(candidates)} did not converge")


def _compute_newton_multiplier(
    clicks: np.ndarray, expected: np.ndarray, cross_terms: np.ndarray
) -> np.ndarray:
    """Return the next multiplicative update of the factors. Hours without clicks are set to 0 first."""
    if np.any(expected[clicks == 0] > 0):
        return (clicks > 0).astype(float)
    # The likelihood is invariant to scaling all factors equally, so a small ridge term keeps the system nonsingular.
    step = np.linalg.solve(
        np.diag(expected * (1 + 1e-9) + 1e-12) - cross_terms, clicks - expected
    )
    return np.exp(step * _MAX_STEP / max(_MAX_STEP, np.abs(step).max()))


def _compute_fit_statistics(creatives: pd.DataFrame, factors: np.ndarray) -> np.ndarray:
    """Return one vector: the log-likelihood; prints, clicks and expected clicks per hour; and Hessian cross terms."""
    prints = np.stack(creatives["prints"])
    clicks = np.stack(creatives["clicks"])
    exposure = prints * factors
    shares = exposure / np.maximum(
        exposure.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    expected = shares * clicks.sum(axis=1, keepdims=True)
    log_likelihood = (clicks * np.log(np.where(clicks > 0, shares, 1))).sum()
    hourly_totals = (matrix.sum(axis=0) for matrix in (prints, clicks, expected))
    return np.concatenate(
        [[log_likelihood], *hourly_totals, (expected.T @ shares).ravel()]
    )
