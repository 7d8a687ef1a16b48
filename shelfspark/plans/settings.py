"""Site configuration shared by all jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from types import NoneType, UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from shelfspark.feeds.daily_export import FEEDS
from shelfspark.feeds.stock import NOTE_KEYWORD
from shelfspark.functions.dates import Period
from shelfspark.functions.numbers import AlertThresholds
from shelfspark.monitoring.alerts import (
    DISCONNECT_LIMITS,
    NULL_RESPONSE_LIMITS,
    NULL_RESPONSE_MINUTES,
)
from shelfspark.monitoring.background_jobs import BACKLOG_LIMITS
from shelfspark.monitoring.collector import MESSAGES
from shelfspark.monitoring.status import CHECKS
from shelfspark.operators.copies import DEFAULT_EXCLUDED_MODIFIERS
from shelfspark.sources.schemas import LIBRARY_TABLES
from shelfspark.storage.scratch import new_scratch_path

MISSING_STATUS, DAMAGED_STATUS = 4, 14


@dataclass(frozen=True, kw_only=True)
class Settings:
    """Job parameters. A list filter set to ``None`` matches all values."""

    # Root directory for output files, caches and stream checkpoints. If unset, each run uses a new scratch path.
    output: str | None = None
    # When the table snapshot was taken from the live system.
    snapshot_time: datetime
    # The run timestamp, which determines whether a time window is open or closed.
    now: datetime

    # JDBC credentials and the number of parallel connections per table.
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    database_connections: int = 8

    # The baseline snapshot for change detection (defaults to the one before the source) and the tables to compare.
    earlier_snapshot: str | None = None
    compared_tables: tuple[str, ...] = tuple(LIBRARY_TABLES)

    # Feeds and exports. The weekly export also writes separate files for each of ``further_organisations``.
    organisation: str = ""
    further_organisations: tuple[str, ...] = ()
    run_date: date
    feeds: tuple[str, ...] = FEEDS
    excluded_modifiers: tuple[str, ...] = DEFAULT_EXCLUDED_MODIFIERS
    single_files: bool = False
    # Whether item feeds persist monthly usage aggregates under ``output`` instead of aggregating all loans every run.
    stored_usage: bool = False
    weekly_run_time: datetime
    library_code: str = ""
    # If set, the stock feeds use the org unit with this ID instead of ``organisation``.
    organisation_id: int | None = None
    stock_date: date
    note_keyword: str = NOTE_KEYWORD
    backfill: Period

    # Reports. Most use ``days``; monthly reports use ``months``.
    days: Period
    months: Period
    year_to_date: Period
    desk_period: Period | None = None
    libraries: tuple[int, ...] | None = None
    locations: tuple[int, ...] | None = None
    modifiers: tuple[str, ...] | None = None
    item_types: tuple[str, ...] | None = None
    patron_groups: tuple[int, ...] | None = None
    categories: tuple[str, ...] | None = None
    noncat_types: tuple[int, ...] | None = None
    statuses: tuple[int, ...] = (MISSING_STATUS, DAMAGED_STATUS)
    labels: tuple[str, str] = ("000", "ZZZ")
    least_ratio: float = 1.0
    holds_per_copy: int = 2
    newest_count: int = 10
    most_lent_count: int = 100

    # Analyses and forecasts. A forecast trains on data before its cut-off date and predicts from that date onwards.
    idle_since: date
    queue_since: date
    demand_cut_off: date
    outcome_cut_off: date

    # Monitoring. If ``log_root`` is set, log lines are read from its hourly text files instead of from the table.
    log_root: str | None = None
    # The date range of log files read by batch jobs. Defaults to all dates.
    log_days: Period | None = None
    # Number of days during which a day's files may still change. Streams list older directories only occasionally.
    open_log_days: int | None = None
    search: str = ""
    include_errors: bool = False
    follow_processes: bool = False
    follow_sessions: bool = True
    follow_traces: bool = True
    first_expected_hour: datetime
    last_expected_hour: datetime
    job_days: Period | None = None
    # The status checks to run and their evaluation times, which default to ``now``.
    checks: tuple[str, ...] = tuple(CHECKS)
    check_times: tuple[datetime, ...] | None = None
    # Limits the failure report to the hour and day in progress at this timestamp. Defaults to all periods.
    failures_at: datetime | None = None
    # The services included in the census and the statistics logs. Defaults to the active services.
    services: tuple[str, ...] | None = None
    stats_kinds: tuple[str, ...] = tuple(MESSAGES)
    disconnect_limits: AlertThresholds = DISCONNECT_LIMITS
    null_response_minutes: int = NULL_RESPONSE_MINUTES
    null_response_limits: AlertThresholds = NULL_RESPONSE_LIMITS
    backlog_limits: AlertThresholds = BACKLOG_LIMITS

    @classmethod
    def at(cls, now: datetime) -> Settings:
        """Build settings for a scheduled run: today's feeds, year-to-date reports and logs since yesterday."""
        today = now.date()
        yesterday = today - timedelta(days=1)
        year_ago = today - timedelta(days=365)
        year_to_date = Period.between(date(yesterday.year, 1, 1), yesterday)
        return cls(
            snapshot_time=datetime(today.year, today.month, today.day),
            now=now,
            run_date=today,
            stored_usage=True,
            weekly_run_time=now,
            stock_date=today,
            backfill=Period.between(today - timedelta(days=7), today),
            days=year_to_date,
            months=year_to_date,
            year_to_date=year_to_date,
            idle_since=year_ago,
            queue_since=year_ago,
            demand_cut_off=today,
            outcome_cut_off=today - timedelta(days=90),
            log_days=Period.between(yesterday, today),
            open_log_days=7,
            job_days=Period.between(yesterday, today),
            first_expected_hour=now - timedelta(hours=24),
            last_expected_hour=now,
        )

    def updated(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides from a configuration file or the command line applied."""
        field_types = get_type_hints(Settings)
        parsed_overrides = {}
        for name, value in overrides.items():
            if name not in field_types:
                raise ValueError(f"there is no setting {name!r}")
            try:
                parsed_overrides[name] = _parse_value(value, field_types[name])
            except (TypeError, ValueError) as error:
                raise ValueError(f"bad value {value!r} for {name}: {error}") from error
        return replace(self, **parsed_overrides)

    def folder(self, spark: SparkSession, job: str) -> str:
        """Return the job's output directory, or a new scratch path if ``output`` is unset."""
        return f"{self.output}/{job}" if self.output else new_scratch_path(spark, job)

    def usage_folder(self, spark: SparkSession) -> str | None:
        """Return the directory for monthly usage aggregates, or ``None`` if ``stored_usage`` is disabled."""
        return self.folder(spark, "usage") if self.stored_usage else None


def _parse_value(value: Any, target_type: Any) -> Any:
    """Parse a setting value as ``target_type``. Lists may be given as comma-separated strings."""
    if isinstance(target_type, UnionType):
        (target_type,) = set(get_args(target_type)) - {NoneType}
    if target_type is AlertThresholds:
        return AlertThresholds(*_parse_value(value, tuple[int, int]))
    if get_origin(target_type) is tuple:
        items = value.split(",") if isinstance(value, str) else value
        item_types = get_args(target_type)
        if ... not in item_types and len(items) != len(item_types):
            raise ValueError(f"expected {len(item_types)} items")
        return tuple(_parse_value(item, item_types[0]) for item in items)
    parsers = {
        Period: Period.parse,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        bool: _parse_bool,
    }
    return parsers.get(target_type, target_type)(str(value))


def _parse_bool(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


# Example settings, used as the default for every job: the CONS consortium, with a snapshot taken on 17 June 2024.
EXAMPLE_SETTINGS = Settings(
    snapshot_time=datetime(2024, 6, 17),
    now=datetime(2024, 6, 17),
    organisation="CONS",
    run_date=date(2024, 6, 15),
    weekly_run_time=datetime(2024, 6, 17, 0, 30),
    library_code="LIBRARYCODE",
    stock_date=date(2024, 6, 20),
    # The second range reprocesses the most recent days, as a site would to pick up late-arriving loans.
    backfill=Period.parse("2024-04-01..2024-06-17,2024-06-10..2024-06-17"),
    days=Period.parse("2022-01-01..2024-06-14"),
    months=Period.parse("2022-01..2024-06"),
    year_to_date=Period.parse("2024-01-01..2024-06-14"),
    idle_since=date(2023, 6, 15),
    queue_since=date(2022, 1, 1),
    demand_cut_off=date(2024, 3, 1),
    outcome_cut_off=date(2024, 1, 1),
    search="payment declined",
    first_expected_hour=datetime(2024, 6, 13, 0),
    last_expected_hour=datetime(2024, 6, 14, 23),
    check_times=(
        datetime(2024, 6, 13, 4, 30),
        datetime(2024, 6, 14, 0, 5),
        datetime(2024, 6, 14, 10, 20),
        datetime(2024, 6, 14, 14, 22, 30),
        datetime(2024, 9, 1, 12),
    ),
)
