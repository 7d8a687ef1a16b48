"""Incremental jobs that process input added since their last run and return their persisted results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.numbers import OK
from shelfspark.monitoring.logs import SERVER_FAMILIES
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.sources.catalog import read_catalog, read_table_stream
from shelfspark.streaming import logs
from shelfspark.streaming.collector import LiveCollector
from shelfspark.streaming.cpu import CpuUtilisation
from shelfspark.streaming.jobs import IncrementalAggregationJob, position_path
from shelfspark.streaming.loans import loan_activity
from shelfspark.streaming.paging import Pager
from shelfspark.streaming.tail import LogTail


def new_log_alerts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Ingest lines appended to the log files since the last run and return their alerts."""
    log_root = settings.log_root or source
    output_dir = settings.folder(spark, "log_tail")
    return (
        LogTail(spark, log_root, output_dir, open_days=settings.open_log_days)
        .run()
        .filter(f"severity > {OK}")
    )


def new_sample_alerts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Append samples added since the last run to the statistics logs and return their alerts."""
    log_root = settings.log_root or settings.folder(spark, "live_logs")
    output_dir = settings.folder(spark, "stats_tail")
    LiveCollector(spark, log_root).run(
        read_catalog(spark, source), settings.stats_kinds, settings.services
    )
    return (
        LogTail(spark, log_root, output_dir, ["stats"], settings.open_log_days)
        .run()
        .filter(f"severity > {OK}")
    )


def log_ingest(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Parse server log lines into timestamp, host and message, and write them partitioned by day."""
    with _open_log_stream(spark, source, settings, "log_archive", *SERVER_FAMILIES) as (
        lines,
        output_dir,
    ):
        archived_logs = logs.LogArchive(lines, output_dir).catch_up()
    return archived_logs.select("seq", "family", "ts", "host", "message", "well_formed")


def disconnect_alerts_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Update hourly network disconnect counts and their severity."""
    with _open_log_stream(spark, source, settings, "disconnects", "system") as (
        lines,
        output_dir,
    ):
        return logs.disconnect_alerts(
            lines, output_dir, settings.disconnect_limits
        ).catch_up()


def null_response_bursts_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Update the count and severity of gateway null-response bursts for each minute."""
    with _open_log_stream(spark, source, settings, "null_responses", "gateway") as (
        lines,
        output_dir,
    ):
        return _build_null_response_totals(lines, output_dir, settings).catch_up()


def disconnect_pages_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Emit one pager alert for each hour that breaches the disconnect threshold, as soon as that hour ends."""
    with _open_log_stream(spark, source, settings, "disconnect_pager", "system") as (
        lines,
        output_dir,
    ):
        aggregation_job = logs.disconnect_alerts(
            lines, output_dir, settings.disconnect_limits
        )
        return Pager(aggregation_job, output_dir, timedelta(hours=1)).catch_up(
            settings.now
        )


def null_response_pages_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Emit one pager alert for each minute of a null-response burst, as soon as that minute ends."""
    with _open_log_stream(
        spark, source, settings, "null_response_pager", "gateway"
    ) as (lines, output_dir):
        return Pager(
            _build_null_response_totals(lines, output_dir, settings),
            output_dir,
            timedelta(minutes=1),
        ).catch_up(settings.now)


def lost_process_alerts_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write a critical alert whenever a host reports that a required process is missing."""
    with _open_log_stream(spark, source, settings, "lost_processes", "stats") as (
        lines,
        output_dir,
    ):
        return logs.lost_process_alerts(lines, output_dir).catch_up()


def worker_saturation_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write an alert whenever a worker pool's utilisation is at least 75%."""
    with _open_log_stream(spark, source, settings, "worker_saturation", "stats") as (
        lines,
        output_dir,
    ):
        return logs.worker_saturation(lines, output_dir).catch_up()


def service_health_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Update the hourly service status, with a warning for hours that have no data."""
    with _open_log_stream(spark, source, settings, "service_health", "stats") as (
        lines,
        output_dir,
    ):
        return logs.ServiceHealth(
            lines, output_dir, settings.first_expected_hour, settings.last_expected_hour
        ).catch_up()


def cpu_utilisation_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Update hourly CPU utilisation per host, handling out-of-order samples."""
    samples = read_table_stream(spark, source, "host_samples")
    return CpuUtilisation(samples, settings.folder(spark, "cpu_hours")).catch_up()


def loan_activity_stream(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Update daily checkout, renewal and check-in counts per branch and circulation modifier."""
    loans = read_table_stream(spark, source, "circulations")
    return loan_activity(
        loans, read_catalog(spark, source), settings.folder(spark, "loan_activity")
    ).catch_up()


def _build_null_response_totals(
    lines: DataFrame, output_dir: str, settings: Settings
) -> IncrementalAggregationJob:
    return logs.null_response_bursts(
        lines, output_dir, settings.null_response_minutes, settings.null_response_limits
    )


@contextmanager
def _open_log_stream(
    spark: SparkSession, source: str, settings: Settings, job: str, *families: str
) -> Iterator[tuple[DataFrame, str]]:
    """Yield the job's input stream of log lines and its output directory."""
    output_dir = settings.folder(spark, job)
    if not settings.log_root:
        yield read_table_stream(spark, source, "log_lines"), output_dir
        return
    tail = LogTail(
        spark, settings.log_root, f"{output_dir}/tail", families, settings.open_log_days
    )
    with tail.delivery(position_path(output_dir)) as lines:
        yield lines, output_dir
