"""Fit each site's Beta prior for click rates by maximizing the beta-binomial likelihood over its creatives.

The log-likelihood is a sum of three terms: one in a and the clicks, one in b and the non-clicks, and one in
a + b and the prints. The creatives are therefore first aggregated into three histograms per site. Each pass over
those evaluates a few dozen candidate points for all sites at once, and Newton's method proposes the next set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adtally.functions.frames import create_literal_df, sums
from adtally.functions.gamma import log_rising_factorial
from adtally.functions.literals import in_predicate
from adtally.models.fitting import sum_statistics_by_site
from adtally.operators.estimation import filter_eligible_creatives
from adtally.operators.rollups import plausible
from adtally.schemas import CREATIVE_KEY
from adtally.session import register_pickle_by_value
from adtally.settings import DEFAULTS, Settings
from adtally.sources.scratch import staged

register_pickle_by_value(__name__)

PARAMETER_RANGE = (0.01, 100_000.0)

# Coefficients of the parameters (a, b) in each term of the log-likelihood.
_LIKELIHOOD_TERMS = {"a": (1, 0), "b": (0, 1), "ab": (1, 1)}

_MAX_PASSES = 50
_MIN_GAIN_PER_CREATIVE = 1e-6
_STEP_SIZES = (1 / 64, 1 / 16, 1 / 4, 1 / 2, 1, 2, 4)
_MAX_STEP = 2.0
# Search directions in (ln a, ln b) tried in addition to the Newton direction: along each bound and at a constant mean.
_DIRECTIONS = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0]])


@dataclass(frozen=True)
class _LikelihoodEvaluation:
    """The log-likelihood at a point (a, b), with its gradient and Hessian in (ln a, ln b)."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_site_priors(hourly: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``prior_alpha``, ``prior_beta`` and ``log_likelihood`` for each site with multiple eligible creatives."""
    with staged(_build_histograms(hourly, settings), "histograms") as histograms:
        totals = histograms.groupBy("site").agg(
            F.expr("sum(weight) FILTER (WHERE part = 'a') AS n_creatives"),
            F.expr("sum(weight * n) FILTER (WHERE part = 'a') AS n_clicks"),
            F.expr("sum(weight * n) FILTER (WHERE part = 'b') AS n_misses"),
        )
        site_totals = {
            row.site: row for row in totals.where("n_creatives > 1").collect()
        }
        best = _maximize_likelihood(histograms, site_totals)
    return create_literal_df(
        hourly.sparkSession,
        "site STRING, n_creatives BIGINT, prior_alpha DOUBLE, prior_beta DOUBLE, log_likelihood DOUBLE",
        [
            (site, site_totals[site].n_creatives, *evaluation.point, evaluation.value)
            for site, evaluation in best.items()
        ],
    )


def _maximize_likelihood(
    histograms: DataFrame, site_totals: Mapping[str, Row]
) -> dict[str, _LikelihoodEvaluation]:
    """Iteratively select each site's best candidate point until the log-likelihood gain is within tolerance."""
    candidates = {
        site: _get_initial_candidates((row.n_clicks + 1) / (row.n_misses + 1))
        for site, row in site_totals.items()
    }
    best: dict[str, _LikelihoodEvaluation] = {}
    for _ in range(_MAX_PASSES):
        if not candidates:
            return best
        evaluations = _select_best_candidates(histograms, candidates)
        candidates = {
            site: _get_next_candidates(evaluation)
            for site, evaluation in evaluations.items()
            if site not in best
            or evaluation.value - best[site].value
            > _MIN_GAIN_PER_CREATIVE * site_totals[site].n_creatives
        }
        best |= evaluations
    raise ArithmeticError(f"the priors of {sorted(candidates)} did not converge")


def _build_histograms(hourly: DataFrame, settings: Settings) -> DataFrame:
    """Count creatives by site, likelihood term (``part``) and count ``n``. The subtracted term has negative weights."""
    site_hourly = hourly.where(in_predicate("site", settings.sites))
    totals = site_hourly.groupBy(*CREATIVE_KEY).agg(*sums("n_prints", "n_clicks"))
    unpivot_sql = "stack(3, 'a', n_clicks, 1, 'b', n_prints - n_clicks, 1, 'ab', n_prints, -1) AS (part, n, weight)"
    eligible_creatives = plausible(
        filter_eligible_creatives(totals, settings.minimum_prints)
    )
    return (
        eligible_creatives.selectExpr("site", unpivot_sql)
        .groupBy("site", "part", "n")
        .agg(*sums("weight"))
    )


def _get_initial_candidates(pooled_odds: float) -> np.ndarray:
    """Return a grid of log-spaced prior strengths around the pooled rate, in case the likelihood is multimodal."""
    odds = pooled_odds * np.array([0.5, 1.0, 2.0])
    means = np.stack([odds, np.ones_like(odds)], axis=1) / (1 + odds[:, None])
    return np.concatenate(
        [strength * means for strength in np.geomspace(0.1, PARAMETER_RANGE[1], 13)]
    )


def _get_next_candidates(evaluation: _LikelihoodEvaluation) -> np.ndarray:
    """Return the current point and candidates at several step sizes along each ascent direction."""
    eigenvalues, eigenvectors = np.linalg.eigh(evaluation.hessian)
    base_steps = [
        eigenvectors
        @ (eigenvectors.T @ evaluation.gradient / (np.abs(eigenvalues) + 1e-12))
    ]
    base_steps += [
        direction
        * (direction @ evaluation.gradient)
        / (abs(direction @ evaluation.hessian @ direction) + 1e-12)
        for direction in _DIRECTIONS
    ]
    base_steps = [
        step * _MAX_STEP / max(_MAX_STEP, np.abs(step).max()) for step in base_steps
    ]
    steps = np.array([size * step for step in base_steps for size in _STEP_SIZES])
    # Clipping one parameter would shift the mean off the likelihood's narrow ridge, so scale the whole step instead.
    min_step, max_step = (np.log(bound / evaluation.point) for bound in PARAMETER_RANGE)
    step_scales = np.divide(
        np.clip(steps, min_step, max_step),
        steps,
        out=np.ones_like(steps),
        where=steps != 0,
    )
    return np.vstack(
        [
            evaluation.point,
            evaluation.point * np.exp(steps * step_scales.min(axis=1, keepdims=True)),
        ]
    )


def _select_best_candidates(
    histograms: DataFrame, candidates: Mapping[str, np.ndarray]
) -> dict[str, _LikelihoodEvaluation]:
    """Evaluate all candidate points in one pass and return the best for each site."""
    points = {
        site: np.unique(np.clip(site_points, *PARAMETER_RANGE), axis=0)
        for site, site_points in candidates.items()
    }
    best = {}
    for site, totals in sum_statistics_by_site(
        histograms, _evaluate_log_likelihood, points
    ).items():
        stats = totals.reshape(len(points[site]), -1)
        best_index = stats[:, 0].argmax()
        value, gradient, hessian = np.split(stats[best_index], [1, 3])
        best[site] = _LikelihoodEvaluation(
            points[site][best_index],
            value.item(),
            gradient,
            hessian.reshape(2, 2) + np.diag(gradient),
        )
    return best


def _evaluate_log_likelihood(
    histograms: pd.DataFrame, points: np.ndarray
) -> np.ndarray:
    """Return seven values per point: the log-likelihood, its gradient, and its Hessian minus ``diag(gradient)``."""
    stats = np.zeros((len(points), 7))
    for part, bins in histograms.groupby("part"):
        masked_points = points * _LIKELIHOOD_TERMS[part]
        terms = log_rising_factorial(
            masked_points.sum(axis=1, keepdims=True), bins["n"].to_numpy(dtype=float)
        )
        value, slope, curvature = (
            (term @ bins["weight"].to_numpy())[:, None] for term in terms
        )
        outer_products = np.einsum("pi,pj->pij", masked_points, masked_points).reshape(
            -1, 4
        )
        stats += np.hstack([value, slope * masked_points, curvature * outer_products])
    return stats.ravel()
