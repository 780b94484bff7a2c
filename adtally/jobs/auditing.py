"""Jobs that run the data quality check suites and store the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from adtally.operators.suites import build_audit_rows, with_failed_checks
from adtally.settings import DEFAULTS, Settings
from adtally.sources.scratch import staged
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def record_audit(
    hourly_facts: DataFrame,
    posteriors: DataFrame,
    warehouse: Warehouse,
    today: date,
    settings: Settings = DEFAULTS,
    also_for: Sequence[str] = (),
) -> list[tuple[str, str]]:
    """Append the output of :func:`build_audit_rows` to the audit table and return the failed (site, suite) pairs."""
    with staged(
        build_audit_rows(hourly_facts, posteriors, today, settings, also_for), "audit"
    ) as results:
        warehouse.audit.append(results)
        failed = sorted(
            (row.site, row.process) for row in results.filter("NOT success").collect()
        )
    if failed:
        logger.warning(
            "Failed check suites: %s",
            ", ".join(f"{site} {process}" for site, process in failed),
        )
    return failed


def quarantine_bad_facts(
    hourly_facts: DataFrame, warehouse: Warehouse, settings: Settings = DEFAULTS
) -> None:
    """Split the facts into valid and quarantine tables. Each quarantined row lists its failed checks."""
    with staged(
        with_failed_checks(hourly_facts, settings), "quarantine"
    ) as checked_facts:
        warehouse.quarantine.write(checked_facts.filter("size(reasons) > 0"))
        warehouse.sound_facts.write(checked_facts.filter("size(reasons) = 0"))
