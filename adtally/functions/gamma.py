"""Log rising factorial for the beta-binomial likelihood, which neither Spark nor NumPy provides."""

from __future__ import annotations

import numpy as np
from numpy.polynomial.polynomial import polyval

from adtally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Argument shift that makes the log-gamma series accurate to about 1e-11.
_SHIFT = 8

# Coefficients of 1, 1/z, 1/z^2, ... in the asymptotic series of ln Gamma(z) and its first two derivatives.
_STIRLING_COEFFICIENTS = (
    (0, 1 / 12, 0, -1 / 360, 0, 1 / 1260, 0, -1 / 1680),
    (0, -1 / 2, -1 / 12, 0, 1 / 120, 0, -1 / 252),
    (0, 1, 1 / 2, 1 / 6, 0, -1 / 30),
)


def log_rising_factorial(
    x: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ln Gamma(x + n) - ln Gamma(x) and its first and second derivatives with respect to x, for x > 0.

    The first few factors are computed directly and Stirling's series approximates the rest. Evaluating the
    difference directly preserves precision when the log-gamma values are very large.
    """
    low, high = x + _SHIFT, x + n + _SHIFT
    value, first_deriv, second_deriv = (
        polyval(1 / high, coeffs) - polyval(1 / low, coeffs)
        for coeffs in _STIRLING_COEFFICIENTS
    )
    value += (low - 0.5) * np.log1p(n / low) + n * (np.log(high) - 1)
    first_deriv += np.log1p(n / low)
    for factor in (x + k for k in range(_SHIFT)):
        value -= np.log1p(n / factor)
        first_deriv += 1 / factor - 1 / (factor + n)
        second_deriv -= 1 / factor**2 - 1 / (factor + n) ** 2
    return value, first_deriv, second_deriv
