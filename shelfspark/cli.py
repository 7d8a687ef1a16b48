"""Command-line interface: ``shelfspark list``, ``run JOB SOURCE``, ``check SOURCE`` and ``failures SOURCE``."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.numbers import OK, SEVERITY_NAMES
from shelfspark.monitoring.status import filter_current_alerts
from shelfspark.plans import analytics, extracts, feeds, monitoring, reports, streams
from shelfspark.plans.settings import Settings
from shelfspark.session import build_session
from shelfspark.storage.scratch import (
    CHECKPOINT_SETTING,
    materialise,
    get_shared_folder,
    temporary_scratch,
)
from shelfspark.storage.versions import find_latest_version

logger = logging.getLogger(__name__)

# Exit code for usage errors and failed jobs. Python and argparse default to 1 and 2, which a monitoring system
# would interpret as a warning and a critical alert respectively.
EXIT_FAILURE = 3
DEFAULT_OUTPUT_DIR_NAME = "shelfspark-output"

Job = Callable[[SparkSession, str, Settings], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (feeds, reports, extracts, analytics, monitoring, streams)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


class _Parser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.exit(EXIT_FAILURE, f"{self.format_usage()}{self.prog}: error: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:34}{job.__doc__}")
        return 0
    if args.job not in JOBS:
        parser.error(f"there is no job {args.job!r}; see 'shelfspark list'")
    try:
        settings = _load_settings(args.settings, args.set)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfspark").setLevel(logging.INFO)
    try:
        return _run(args, settings)
    except Exception:
        logger.exception("%s failed", args.job)
        return EXIT_FAILURE


def _run(args: argparse.Namespace, settings: Settings) -> int:
    spark = build_session(f"shelfspark {args.job}")
    settings = replace(settings, output=settings.output or _default_output_path(spark))
    if args.command == "failures":
        settings = replace(settings, failures_at=settings.failures_at or settings.now)
    logger.info("output folder: %s", settings.output)
    with temporary_scratch(spark):
        result = JOBS[args.job](
            spark, _resolve_source_path(spark, args.source), settings
        )
        if args.command == "check":
            return _print_checks(result)
        if args.command == "failures":
            return _print_failures(result)
        result = result.filter(args.where)
        if args.save and args.exit_with_severity:
            result = materialise(result, "result")
        if args.save:
            result.write.format(args.format).options(header=True, escape='"').save(
                args.save
            )
        elif not args.exit_with_severity:
            result.show(args.rows, truncate=60)
        return (
            _print_status(args.job, filter_current_alerts(result, settings.now))
            if args.exit_with_severity
            else 0
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = _Parser(
        prog="shelfspark", description="Feeds, reports and monitoring for libraries."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run a job")
    run.add_argument("job")
    check = commands.add_parser(
        "check", help="print a status line per check, and exit with the worst severity"
    )
    check.set_defaults(job=monitoring.monitoring_status_run.__name__)
    failures = commands.add_parser(
        "failures",
        help="print what has failed by name, and exit with the worst severity",
    )
    failures.set_defaults(job=monitoring.failure_report_run.__name__)
    for command in (run, check, failures):
        command.add_argument(
            "source", help="folder of the input tables, or of their snapshots"
        )
        command.add_argument(
            "--settings", type=Path, metavar="FILE", help="TOML file of settings"
        )
        command.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="override one setting",
        )
    run.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="keep only the result rows that meet it",
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    run.add_argument(
        "--format",
        choices=("parquet", "csv", "json"),
        default="parquet",
        help="format for --save",
    )
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    run.add_argument(
        "--exit-with-severity",
        action="store_true",
        help="print and exit with the current severity",
    )
    return parser


def _load_settings(file: Path | None, overrides: Sequence[str]) -> Settings:
    """Build the default settings for the run time ``now``, then apply the settings file and CLI overrides in order."""
    values = tomllib.loads(file.read_text(encoding="utf-8")) if file else {}
    for override in overrides:
        name, separator, value = override.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, not {override!r}")
        values[name] = value
    return Settings.at(Settings.at(datetime.now()).updated(values).now).updated(values)


def _resolve_source_path(spark: SparkSession, source: str) -> str:
    """Return the latest complete snapshot if ``source`` is a folder of snapshots, otherwise ``source`` itself."""
    return (
        source
        if source.startswith("jdbc:")
        else find_latest_version(spark, source) or source
    )


def _default_output_path(spark: SparkSession) -> str:
    """Return a path stable across runs, under the shared folder or, in local mode without one, the working directory."""
    if spark.sparkContext.master.startswith("local") and not spark.conf.get(
        CHECKPOINT_SETTING, None
    ):
        return str(Path(DEFAULT_OUTPUT_DIR_NAME).resolve())
    return f"{get_shared_folder(spark)}/{DEFAULT_OUTPUT_DIR_NAME}"


def _print_checks(checks: DataFrame) -> int:
    results = sorted(
        checks.collect(),
        key=lambda check: (check.checked_at, -check.severity, check.check_name),
    )
    print(*(check.status_line for check in results), sep="\n")
    return max(check.severity for check in results)


def _print_failures(report: DataFrame) -> int:
    max_severity = OK
    for failure in report.orderBy(F.desc("severity"), "status_line").toLocalIterator():
        # Monitoring systems expect one result per line, and names may contain line breaks.
        print(*failure.status_line.splitlines())
        max_severity = max(max_severity, failure.severity)
    if max_severity == OK:
        print(f"{SEVERITY_NAMES[OK]} nothing has failed")
    return max_severity


def _print_status(job: str, df: DataFrame) -> int:
    severity = "severity" if "severity" in df.columns else OK
    max_severity, n_alerts = df.selectExpr(
        f"coalesce(max({severity}), {OK})", f"count_if({severity} > {OK})"
    ).first()
    print(f"{SEVERITY_NAMES[max_severity]} {job}: {n_alerts} current alerts")
    return max_severity
