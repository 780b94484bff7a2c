"""Vectorized UDFs for the Beta distribution, since Spark has no incomplete beta function.

On the log-odds scale, a Beta density with both parameters at least 1 is smooth and unimodal, with known
location and scale. A fixed-size grid around the mode integrates it equally well for Beta(1, 1) and for
parameters in the billions, at the same cost per row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of grid cells used to integrate one density.
_GRID_CELLS = 512

# Relative growth in width from one cell to the next, in the grid used to compare competing distributions.
_CELL_GROWTH_RATE = 0.025

# All but about 1e-9 of the mass lies within this many standard deviations of the mode, plus a margin
# for the exponential tail caused by a small parameter.
_BOUND_STDDEVS = 6
_TAIL_CUTOFF = 14

_CHUNK_ROWS = 256


def log_odds_stddev() -> Column:
    """Approximate the log-odds standard deviation of Beta(``alpha``, ``beta``) from the curvature at the mode."""
    return F.expr("sqrt(1 / alpha + 1 / beta)")


def log_odds_bounds() -> tuple[Column, Column]:
    """Return lower and upper log-odds bounds for Beta(``alpha``, ``beta``).

    About 1e-4 of the mass lies below the lower bound, and a negligible amount above the upper bound.
    """
    lower = F.expr("ln(alpha / beta) - 5 / alpha") - 4 * log_odds_stddev()
    return (
        lower,
        F.expr(f"ln(alpha / beta) + {_TAIL_CUTOFF} / beta")
        + _BOUND_STDDEVS * log_odds_stddev(),
    )


def beta_quantiles(levels: tuple[float, ...]) -> Column:
    """Return an array of Beta(``alpha``, ``beta``) quantiles at ``levels``, with relative error within 0.05%."""

    def compute_quantiles(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
        start, step, cdf = _tabulate_cdf(alpha, beta)
        target_logits = np.log(levels) - np.log1p(-np.array(levels))
        cell = np.stack(
            [(cdf < target).sum(axis=1) - 1 for target in target_logits], axis=1
        )
        cdf_left, cdf_right = (
            np.take_along_axis(cdf, edge, axis=1) for edge in (cell, cell + 1)
        )
        log_odds = start + step * (
            cell + (target_logits - cdf_left) / (cdf_right - cdf_left)
        )
        return 1 / (1 + np.exp(-log_odds))

    return _array_udf(compute_quantiles, "alpha", "beta")


def log_cdf_increments(lower_col: str, upper_col: str, min_scale_col: str) -> Column:
    """Return an array of the log-CDF increments of Beta(``alpha``, ``beta``) over each cell of a log-odds grid.

    The grid runs from ``lower_col`` to ``upper_col``. Cell widths start at a fraction of ``min_scale_col`` and
    grow in proportion to their distance from the lower bound. The first cell also covers the lower tail.
    """

    def compute_increments(*vectors: np.ndarray) -> list[np.ndarray]:
        alpha, beta, lower, upper, min_scale = vectors
        start, step, cdf = _tabulate_cdf(alpha, beta)
        n_cells = (
            np.ceil(np.log1p((upper - lower) / min_scale) / _CELL_GROWTH_RATE)
            .astype(int)
            .ravel()
        )
        grid = lower + min_scale * np.expm1(
            _CELL_GROWTH_RATE * np.arange(n_cells.max() + 1)
        )
        grid[:, 0] = -np.inf
        position = np.clip((grid - start) / step, 0, _GRID_CELLS)
        cell = np.minimum(position.astype(int), _GRID_CELLS - 1)
        cdf_left, cdf_right = (
            np.take_along_axis(cdf, edge, axis=1) for edge in (cell, cell + 1)
        )
        increments = np.diff(
            -np.logaddexp(0, -(cdf_left + (position - cell) * (cdf_right - cdf_left))),
            axis=1,
        )
        return [row[:length] for row, length in zip(increments, n_cells)]

    return _array_udf(
        compute_increments, "alpha", "beta", lower_col, upper_col, min_scale_col
    )


def _tabulate_cdf(
    alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each grid's start, step and CDF at the cell edges, all as log-odds. Inputs are column vectors."""
    spread = _BOUND_STDDEVS * np.sqrt(1 / alpha + 1 / beta)
    left_width = spread + _TAIL_CUTOFF / alpha
    step = (left_width + spread + _TAIL_CUTOFF / beta) / _GRID_CELLS
    # Measure offsets from the mode, oriented by the smaller parameter, to avoid catastrophic cancellation.
    offset = (step * (np.arange(-1, _GRID_CELLS + 1) + 0.5) - left_width) * np.where(
        alpha <= beta, 1, -1
    )
    min_param = np.minimum(alpha, beta)
    total = alpha + beta
    density = np.exp(
        min_param * offset - total * np.log1p(min_param / total * np.expm1(offset))
    )
    # Midpoint rule with a curvature correction.
    mass = np.pad(
        density[:, :-2] + 22 * density[:, 1:-1] + density[:, 2:],
        ((0, 0), (1, 1)),
        constant_values=1e-20,
    )
    mass_below = np.cumsum(mass, axis=1)[:, :-1]
    mass_above = np.cumsum(mass[:, ::-1], axis=1)[:, -2::-1]
    return np.log(alpha / beta) - left_width, step, np.log(mass_below / mass_above)


def _array_udf(func: Callable[..., Iterable[np.ndarray]], *columns: str) -> Column:
    """Apply ``func``, which maps column vectors to one array per row, as a pandas UDF.

    Rows are processed in chunks small enough to fit in the CPU cache.
    """

    def apply_in_chunks(*series: pd.Series) -> pd.Series:
        vectors = [values.to_numpy(dtype=float)[:, None] for values in series]
        chunks = (
            slice(start, start + _CHUNK_ROWS)
            for start in range(0, len(series[0]), _CHUNK_ROWS)
        )
        return pd.Series(
            [
                row
                for chunk in chunks
                for row in func(*(vector[chunk] for vector in vectors))
            ]
        )

    return F.pandas_udf(apply_in_chunks, "array<double>")(*columns)
