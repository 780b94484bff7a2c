"""Command-line interface: one subcommand per job, plus ``report`` for the named plans."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.functions.literals import in_predicate
from adtally.jobs import auditing, maintenance, publishing
from adtally.jobs.ingestion import IngestionJob, set_up_click_history
from adtally.jobs.revision import RevisionJob
from adtally.operators.estimation import creative_posteriors
from adtally.operators.lift import LiftThresholds
from adtally.operators.serving import ARTIFACT_LIFETIME_HOURS
from adtally.plans.catalog import get_all_plans
from adtally.session import build_session
from adtally.settings import PRODUCTION, Settings
from adtally.sources.compaction import TARGET_BYTES, compact
from adtally.sources.inputs import read_input, read_landing_stream, read_log
from adtally.sources.scratch import scratch_scope
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.attribution import Attribution, HourlyClicks
from adtally.streaming.cleaning import CleanEvents
from adtally.streaming.counts import CorrectedCounts
from adtally.streaming.hours import HourlyJob
from adtally.streaming.upserts import CreativePosteriors, FactUpserts
from adtally.streaming.windows import HourlyConversions, SiteHealth

logger = logging.getLogger(__name__)

_STREAM_JOBS = {
    "clean-events": CleanEvents,
    "attribution": Attribution,
    "hourly-clicks": HourlyClicks,
    "hourly-conversions": HourlyConversions,
    "corrected-counts": CorrectedCounts,
    "site-health": SiteHealth,
    "fact-upserts": FactUpserts,
    "creative-posteriors": CreativePosteriors,
}

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--data": {"help": "folder that holds the input tables"},
    "--warehouse": {"help": "folder that holds the jobs' own tables"},
    "--today": {**_DAY, "help": "the local date of the run"},
    "--start": {**_DAY, "help": "first day to read"},
    "--end": {**_DAY, "help": "first day not to read"},
    "--split": {
        **_DAY,
        "help": "first day that a model predicts instead of learning from",
    },
    "--version": {
        "help": "label of the published files (default: the next run number)"
    },
    "--strict": {"action": "store_true", "help": "publish nothing if a check fails"},
    "--replace": {
        "action": "store_true",
        "help": "replace an existing table, with all its sites and days",
    },
    "--target": {
        "default": PRODUCTION.artifact_name,
        "help": "name of the artifact to promote to",
    },
    "--earlier-clicks": {
        "action": "store_true",
        "help": "also look for clicks filed before the restart day",
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "the time of the run with its offset, as in 2024-03-10T00:00Z",
    },
    "--lifetime-hours": {
        "type": int,
        "default": ARTIFACT_LIFETIME_HOURS,
        "help": "how long a release stays usable",
    },
    "--table": {
        "choices": ("log", "facts", "events"),
        "default": "log",
        "help": "the table to compact",
    },
    "--target-mb": {
        "type": int,
        "default": TARGET_BYTES >> 20,
        "help": "the size of file to compact towards",
    },
    "--files": {
        "help": "folder with files at <name>/site=<site>/version=<version>/*.json"
    },
    "--plan": {
        "choices": get_all_plans(),
        "metavar": "NAME",
        "help": "one of the names that `list` prints",
    },
    "--out": {
        "help": "new folder to write the result to as Parquet (default: print its first rows)"
    },
    "--where": {
        "default": "true",
        "help": "SQL filter on the result, such as 'line_item_id = 8801'",
    },
    "--line-item-id": {
        "type": int,
        "help": "the line item to lay out (default: the one with the most prints)",
    },
    "--model-dir": {"help": "new folder to save a trained model to"},
    "--floors": {
        "type": int,
        "nargs": 3,
        "metavar": ("PRINTS", "CREATIVES", "DAYS"),
        "help": "the lift floors",
    },
    "--job": {"choices": _STREAM_JOBS},
    "--landing": {"help": "folder in which the stream's Parquet files arrive"},
    "--folder": {"help": "folder for the job's checkpoint and output"},
    "--files-per-batch": {"type": int, "help": "most files to read in one micro-batch"},
    "--lateness-hours": {
        "type": float,
        "help": "how long an hour waits before it is written (default: by job)",
    },
    "--max-jump-hours": {
        "type": float,
        "help": "how far ahead of the feed a row can be and still close hours",
    },
    "--close": {
        "action": "store_true",
        "help": "the feed has ended: write the hours that are still open",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every interval such as '5 minutes'",
    },
}


@dataclass(frozen=True)
class _CommandContext:
    """Parsed command-line options, with accessors for the inputs and tables they refer to."""

    spark: SparkSession
    options: argparse.Namespace
    settings: Settings

    def require(self, option: str) -> None:
        if getattr(self.options, option) is None:
            raise SystemExit(f"this job needs --{option}")

    def protect(self, table: Table) -> None:
        if table.exists() and not self.options.replace:
            raise SystemExit(
                f"{table.path} exists; give --replace to replace all of it"
            )

    @property
    def log(self) -> DataFrame:
        return read_log(self.spark, self.options.data)

    @property
    def campaigns(self) -> DataFrame:
        return read_input(self.spark, self.options.data, "campaigns")

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def filled_warehouse(self) -> Warehouse:
        if not self.warehouse.facts.exists():
            raise SystemExit(f"{self.options.warehouse} holds no facts")
        return self.warehouse

    @property
    def ingestion(self) -> IngestionJob:
        return IngestionJob(
            self.warehouse.facts, self.warehouse.marks, self.campaigns, self.settings
        )


def _publish(run: _CommandContext) -> None:
    """Ingest and validate the data, then estimate and publish the bidder parameters."""
    kwargs = {
        name: getattr(run.options, name)
        for name in ("version", "strict", "earlier_clicks")
    }
    publishing.publish_parameters(
        run.log, run.campaigns, run.warehouse, run.options.today, run.settings, **kwargs
    )


def _import_artifacts(run: _CommandContext) -> None:
    """Import external parameter files and record the corrupt ones."""
    publishing.import_folder(run.options.files, run.warehouse).groupBy(
        "status"
    ).count().show()


def _promote(run: _CommandContext) -> None:
    """Copy each site's latest release in this environment to the target artifact."""
    store = run.warehouse.artifacts
    source = run.settings.artifact_name
    lines = store.lines(source).filter(in_predicate("site", run.settings.sites))
    promotions = publishing.promote(lines, store, source, run.options.target)
    if promotions.isEmpty():
        raise SystemExit(f"{store.root} holds no release of {source} for these sites")
    promotions.show(len(run.settings.sites), truncate=False)


def _roll_back(run: _CommandContext) -> None:
    """Republish this environment's latest releases, restoring invalid campaigns to their last valid state."""
    store = run.warehouse.artifacts
    lines = store.lines(run.settings.artifact_name).filter(
        in_predicate("site", run.settings.sites)
    )
    actions = publishing.roll_back(
        lines, store, run.settings, run.options.lifetime_hours
    )
    actions.groupBy("version").pivot(
        "action", ["kept", "restored", "dropped"]
    ).count().show(truncate=False)


def _expire_releases(run: _CommandContext) -> None:
    """Delete expired releases from the artifact lines table."""
    maintenance.expire_releases(
        run.warehouse.artifact_lines, run.options.now, run.options.lifetime_hours
    )


def _index_artifacts(run: _CommandContext) -> None:
    """Load this environment's published files into the artifact lines table used by release reports."""
    run.warehouse.artifact_lines.overwrite_partitions(
        run.warehouse.artifacts.lines(run.settings.artifact_name)
    )


def _backfill(run: _CommandContext) -> None:
    """Rebuild the hourly facts and watermarks from the log."""
    run.protect(run.warehouse.facts)
    run.ingestion.backfill(run.log, run.options.start)


def _backfill_clicks(run: _CommandContext) -> None:
    """Backfill the clicks-only history."""
    run.protect(run.warehouse.click_facts)
    set_up_click_history(
        run.log, run.warehouse, run.options.today, run.options.start, run.settings
    )


def _ingest(run: _CommandContext) -> None:
    """Recompute the hourly facts from each site's watermark onward."""
    run.ingestion.increment(run.log, run.options.today, run.options.earlier_clicks)


def _ingest_incremental(run: _CommandContext) -> None:
    """Ingest new log files and recompute the facts for only the affected days."""
    RevisionJob(run.warehouse, run.campaigns, run.settings).catch_up(
        f"{run.options.data}/ad_log.parquet"
    )


def _store_log(run: _CommandContext) -> None:
    """Copy the log into the warehouse, overwriting the day and site partitions present in the input."""
    run.warehouse.log.overwrite_partitions(
        read_input(run.spark, run.options.data, "ad_log")
    )


def _compact(run: _CommandContext) -> None:
    """Compact small files in the log, facts or events table."""
    compact(getattr(run.warehouse, run.options.table), run.options.target_mb << 20)


def _audit(run: _CommandContext) -> None:
    """Run the input and output data quality checks and append the results to the audit table."""
    hourly_facts = run.filled_warehouse.facts.read()
    today = run.options.today
    auditing.record_audit(
        hourly_facts,
        creative_posteriors(hourly_facts, today, run.settings),
        run.warehouse,
        today,
        run.settings,
    )


def _quarantine(run: _CommandContext) -> None:
    """Copy the facts into separate tables of valid and quarantined rows."""
    auditing.quarantine_bad_facts(
        run.filled_warehouse.facts.read(), run.warehouse, run.settings
    )


def _deduplicate_hours(run: _CommandContext) -> None:
    """Deduplicate the hourly facts."""
    maintenance.deduplicate_hourly_facts(run.filled_warehouse)


def _repair_watermarks(run: _CommandContext) -> None:
    """Reconcile the watermarks with the facts and drop those of unconfigured sites."""
    run.warehouse.facts.recover()
    maintenance.repair_marks(
        run.filled_warehouse, run.warehouse.facts.read(), run.settings.sites
    )


def _rewind(run: _CommandContext) -> None:
    """Delete each site's latest hour of facts and its latest watermark."""
    maintenance.rewind_open_hour(run.filled_warehouse, run.settings.sites)


def _restate_strategy(run: _CommandContext) -> None:
    """Update the stored facts with each campaign's current strategy."""
    maintenance.restate_strategy(run.filled_warehouse, run.campaigns)


def _stream(run: _CommandContext) -> None:
    """Run a streaming job, either once over the available files or continuously."""
    options = run.options
    job_class = _STREAM_JOBS[run.options.job]
    schema, kwargs = schemas.AD_LOG, {}
    if issubclass(job_class, HourlyJob):
        limits = {
            "lateness": options.lateness_hours,
            "max_jump": options.max_jump_hours,
        }
        kwargs = {
            name: timedelta(hours=hours)
            for name, hours in limits.items()
            if hours is not None
        }
    elif options.close:
        raise SystemExit(f"{options.job} has no open hours that --close could write")
    elif job_class is FactUpserts:
        run.require("data")
        kwargs = {"campaigns": run.campaigns}
    elif job_class is CreativePosteriors:
        run.require("today")
        schema = schemas.HOURLY_COUNTS
        kwargs = {"today": options.today}
    job = job_class(
        spark=run.spark, folder=options.folder, settings=run.settings, **kwargs
    )
    stream = read_landing_stream(
        run.spark, options.landing, schema, options.files_per_batch
    )
    if options.every:
        job.start(stream, processingTime=options.every)
        run.spark.streams.awaitAnyTermination()
        return
    job.run_available(stream)
    if options.close:
        job.close()
        job.run_available(stream)


def _report(run: _CommandContext) -> None:
    """Run a named plan."""
    options = run.options
    plan = get_all_plans()[run.options.plan]
    plan_params = inspect.signature(plan).parameters
    option_names = (
        "today",
        "start",
        "end",
        "split",
        "model_dir",
        "floors",
        "line_item_id",
    )
    provided = {
        name: getattr(options, name)
        for name in option_names
        if getattr(options, name) is not None
    }
    kwargs = {
        name: LiftThresholds(*value) if name == "floors" else value
        for name, value in provided.items()
    }
    if run.settings != Settings():
        kwargs["settings"] = run.settings
    if unsupported := sorted(kwargs.keys() - plan_params.keys()):
        raise SystemExit(f"{options.plan} does not depend on: {', '.join(unsupported)}")
    result = plan(run.spark, options.data, **kwargs).filter(options.where)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=60)


# Command name -> (handler, required flags, optional flags).
_COMMANDS: dict[str, tuple[Callable[[_CommandContext], None], str, str]] = {
    "publish": (
        _publish,
        "--data --warehouse --today",
        "--version --strict --earlier-clicks",
    ),
    "promote": (_promote, "--warehouse", "--target"),
    "roll-back": (_roll_back, "--warehouse", "--lifetime-hours"),
    "expire-releases": (_expire_releases, "--warehouse --now", "--lifetime-hours"),
    "import-artifacts": (_import_artifacts, "--files --warehouse", ""),
    "index-artifacts": (_index_artifacts, "--warehouse", ""),
    "backfill": (_backfill, "--data --warehouse", "--start --replace"),
    "backfill-clicks": (
        _backfill_clicks,
        "--data --warehouse --today",
        "--start --replace",
    ),
    "ingest": (_ingest, "--data --warehouse --today", "--earlier-clicks"),
    "catch-up": (_ingest_incremental, "--data --warehouse", ""),
    "store-log": (_store_log, "--data --warehouse", ""),
    "compact": (_compact, "--warehouse", "--table --target-mb"),
    "audit": (_audit, "--warehouse --today", ""),
    "quarantine": (_quarantine, "--warehouse", ""),
    "repair-hours": (_deduplicate_hours, "--warehouse", ""),
    "repair-marks": (_repair_watermarks, "--warehouse", ""),
    "rewind": (_rewind, "--warehouse", ""),
    "restate-strategy": (_restate_strategy, "--data --warehouse", ""),
    "stream": (
        _stream,
        "--job --landing --folder",
        "--data --today --files-per-batch --lateness-hours --max-jump-hours --every --close",
    ),
    "report": (
        _report,
        "--plan --data",
        "--out --where --today --start --end --split --model-dir --floors --line-item-id",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler can detect the failure and retry."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, plan in get_all_plans().items():
            print(f"{name:28} {inspect.getdoc(plan).splitlines()[0]}")
        return
    try:
        settings = _build_settings(options)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    start_time = time.monotonic()
    handler = _COMMANDS[options.command][0]
    with scratch_scope():
        handler(
            _CommandContext(
                spark or build_session(f"adtally {options.command}"), options, settings
            )
        )
    logger.info("%s finished in %.1f s", options.command, time.monotonic() - start_time)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adtally", description="Analytics for display-ad creatives on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the named plans.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag in [*required.split(), *optional.split()]:
            subparser.add_argument(
                flag, required=flag in required.split(), **_OPTIONS[flag]
            )
        _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("settings")
    for field in fields(Settings):
        flag = f"--{field.name.replace('_', '-')}"
        kwargs = (
            {"nargs": "+"}
            if isinstance(field.default, tuple)
            else {"type": type(field.default)}
        )
        group.add_argument(
            flag, default=field.default, help="default: %(default)s", **kwargs
        )


def _build_settings(options: argparse.Namespace) -> Settings:
    values = {field.name: getattr(options, field.name) for field in fields(Settings)}
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
    )
