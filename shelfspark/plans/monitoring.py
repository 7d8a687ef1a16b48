"""Jobs that monitor server logs, host metrics and background jobs."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.dates import Period
from shelfspark.monitoring import (
    alerts,
    anomalies,
    background_jobs,
    collector,
    cpu,
    failures,
    hosts,
    sessions,
    status,
)
from shelfspark.monitoring.logs import SERVER_FAMILIES
from shelfspark.monitoring.trace import trace_lines
from shelfspark.operators.tables import filter_by_values
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.sources.catalog import Catalog, read_catalog
from shelfspark.sources.log_files import filter_by_log_day, read_log_files
from shelfspark.storage.versions import new_version


def trace_related_lines(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return application log lines matching the search text, and all later lines from the same sessions and traces."""
    return trace_lines(
        _read_log_lines(spark, source, settings, "trace", numbered=True),
        settings.search,
        include_errors=settings.include_errors,
        follow_processes=settings.follow_processes,
        follow_sessions=settings.follow_sessions,
        follow_traces=settings.follow_traces,
    ).drop("log_path")


def trace_error_processes(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return errors, search matches and all later lines from the same processes, per application log file."""
    lines = _read_log_lines(spark, source, settings, "trace", numbered=True)
    return trace_lines(
        lines,
        settings.search,
        include_errors=True,
        follow_processes=True,
        per_file=True,
    )


def log_sessions(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Summarise application log lines, requests and errors per user session."""
    return sessions.log_sessions(
        _read_log_lines(spark, source, settings, "trace", numbered=True)
    )


def monitoring_status_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return one status line per check, covering only the current hour, window or day."""
    check_times = settings.check_times or [settings.now]
    limits = status.CheckLimits(
        settings.disconnect_limits,
        settings.null_response_limits,
        settings.null_response_minutes,
        settings.backlog_limits,
    )
    catalog = _load_catalog_for_spans(
        spark,
        source,
        settings,
        [(limits.earliest_line(time), time) for time in check_times],
    )
    return status.check_status(catalog, check_times, settings.checks, limits)


def failure_report_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return a status line with host and service per failed job definition, lost process and saturated worker pool."""
    if report_time := settings.failures_at:
        return failures.failure_report(
            _load_catalog_for_spans(
                spark, source, settings, [(report_time, report_time)]
            ),
            report_time,
        )
    return failures.failure_report(
        _load_fleet_catalog(spark, source, settings, ["stats"])
    )


def stats_collector_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write fleet metrics as hourly statistics logs under a new log root, and return the log lines."""
    with new_version(spark, settings.folder(spark, "stats_logs")) as log_root:
        catalog = read_catalog(spark, source)
        return collector.write_stats_logs(
            catalog, f"{log_root}/collector", settings.stats_kinds, settings.services
        )


def disconnect_alerts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count network disconnects per hour, with a severity level and the most affected host."""
    return alerts.disconnect_alerts(
        _read_log_lines(spark, source, settings, "system"), settings.disconnect_limits
    )


def null_response_bursts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count null gateway responses over a sliding window, with a severity level for each minute."""
    lines = _read_log_lines(spark, source, settings, "gateway")
    return alerts.null_response_bursts(
        lines, settings.null_response_minutes, settings.null_response_limits
    )


def top_error_host(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each hour's top host by disconnect count and top host by null response count."""
    return alerts.top_error_host(
        _read_log_lines(spark, source, settings, "system", "gateway")
    )


def lost_process_alerts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return all reports of a missing listener, master or controller process."""
    return alerts.lost_process_alerts(
        _read_log_lines(spark, source, settings, "stats", numbered=True)
    )


def worker_saturation(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return all reports of worker pool utilisation at or above 75%."""
    return alerts.worker_saturation(
        _read_log_lines(spark, source, settings, "stats", numbered=True)
    )


def service_health(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Derive an hourly health status from lost processes, saturated worker pools and gaps in the logs."""
    lines = _read_log_lines(spark, source, settings, "stats")
    return alerts.service_health(
        lines, settings.first_expected_hour, settings.last_expected_hour
    )


def failed_job_definitions(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List failed background job definitions per day."""
    return background_jobs.failed_job_definitions(
        read_catalog(spark, source), settings.job_days
    )


def pending_job_backlog(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count pending background jobs and assign a severity level."""
    return background_jobs.pending_job_backlog(
        read_catalog(spark, source), settings.backlog_limits
    )


def cpu_utilisation(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute CPU utilisation percentages between consecutive samples for each host."""
    return cpu.cpu_utilisation(read_catalog(spark, source).host_samples)


def hourly_cpu_utilisation(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute CPU utilisation percentages per host and hour."""
    return cpu.hourly_cpu_utilisation(read_catalog(spark, source).host_samples)


def memory_utilisation(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return free, buffered, cached and available memory for each sample."""
    return hosts.memory_utilisation(read_catalog(spark, source).host_samples)


def service_census(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count listeners and workers per service in each process list, with the service's configured maximum."""
    return hosts.service_census(read_catalog(spark, source), settings.services)


def fleet_hourly_health(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the minimum memory level and logged errors per host and hour."""
    return hosts.fleet_hourly_health(_load_fleet_catalog(spark, source, settings))


def host_anomaly_scores(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute hourly anomaly scores against each host's own baseline, and identify which metrics deviate."""
    return anomalies.host_anomaly_scores(_load_fleet_catalog(spark, source, settings))


def _read_log_lines(
    spark: SparkSession,
    source: str,
    settings: Settings,
    *families: str,
    numbered: bool = False,
) -> DataFrame:
    if settings.log_root:
        return read_log_files(
            spark, settings.log_root, families, settings.log_days, numbered=numbered
        )
    return filter_by_log_day(
        filter_by_values(read_catalog(spark, source).log_lines, family=families),
        settings.log_days,
    )


def _load_fleet_catalog(
    spark: SparkSession,
    source: str,
    settings: Settings,
    families: Sequence[str] = SERVER_FAMILIES,
) -> Catalog:
    return read_catalog(spark, source).with_tables(
        log_lines=_read_log_lines(spark, source, settings, *families)
    )


def _load_catalog_for_spans(
    spark: SparkSession,
    source: str,
    settings: Settings,
    spans: list[tuple[datetime, datetime]],
) -> Catalog:
    """Load the catalog, reading log lines from the files that cover the time spans if a log root is set."""
    catalog = read_catalog(spark, source)
    if not settings.log_root:
        return catalog
    # Late-arriving lines land in a later file than their timestamp suggests, so also read the next day's files.
    log_days = Period(
        tuple((start.date(), end.date() + timedelta(days=1)) for start, end in spans)
    )
    lines = read_log_files(
        spark, settings.log_root, SERVER_FAMILIES, log_days, numbered=False
    )
    return catalog.with_tables(log_lines=lines)
