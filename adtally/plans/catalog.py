"""Plan discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.plans import (
    diagnostics,
    estimation,
    events,
    ingestion,
    modelling,
    publishing,
    quality,
    reports,
    streams,
)

_MODULES = (
    events,
    ingestion,
    estimation,
    publishing,
    quality,
    reports,
    diagnostics,
    modelling,
    streams,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
