"""Streaming jobs over server log lines, read from the ``log_lines`` table or by tailing the hourly text files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numbers import AlertThresholds
from shelfspark.monitoring import alerts
from shelfspark.monitoring.logs import parse_lines, filter_server_lines
from shelfspark.storage import files
from shelfspark.streaming.jobs import AppendJob, IncrementalAggregationJob


class LogArchive(AppendJob):
    """Parses server log lines into timestamp, host and message and stores them by day, quarantining malformed lines.

    Well-formed and malformed lines are the top-level partitions of one table, so each batch is parsed and written once.
    """

    def __init__(self, lines: DataFrame, folder: str):
        super().__init__(
            filter_server_lines(lines),
            folder,
            self._archived,
            partition_by=("well_formed", "day"),
        )

    def well_formed(self) -> DataFrame:
        """Return the successfully parsed lines. Filters on ``day`` use partition pruning."""
        return (
            self.result()
            .filter("well_formed")
            .select("seq", "family", "day", "ts", "host", "message")
        )

    def malformed(self) -> DataFrame:
        """Return the raw lines that failed to parse."""
        return (
            self.result()
            .filter("NOT well_formed")
            .select("seq", "family", "log_path", "line")
        )

    @staticmethod
    def _archived(lines: DataFrame) -> DataFrame:
        return parse_lines(lines).selectExpr(
            "* EXCEPT (line)",
            "if(ts IS NULL, line, NULL) AS line",
            "ts IS NOT NULL AS well_formed",
            "date(ts) AS day",
        )


class ServiceHealth(IncrementalAggregationJob):
    """Maintains an hourly status from the statistics log, with a warning for expected hours that have no data.

    Hours are expected from the earliest one passed to any run, so gaps between runs are recorded too.
    """

    def __init__(
        self, lines: DataFrame, folder: str, first_hour: datetime, last_hour: datetime
    ):
        super().__init__(
            lines.filter("family = 'stats'"),
            folder,
            reduce=alerts.count_service_lines,
            counts=alerts.SERVICE_COUNTS,
            finish=alerts.grade_service_health,
            time="hour_start",
        )
        self._hours = (first_hour, last_hour)
        self._watched_path = f"{folder}/watched"

    def catch_up(self) -> DataFrame:
        # No batch arrives while the collector is down, so missing hours are written outside of batch processing.
        missing_hours_df = self._expected().join(
            super().catch_up(), "hour_start", "left_anti"
        )
        missing_status_df = alerts.grade_service_health(missing_hours_df).selectExpr(
            "*", self._period
        )
        missing_status_df.write.mode("append").partitionBy("period").parquet(
            self.result_path
        )
        return self.result()

    def _refresh(
        self, partials: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        expected_df = (
            self._expected()
            .selectExpr("*", self._period)
            .filter(F.col("period").isin(periods))
        )
        super()._refresh(
            partials.unionByName(expected_df.drop("period")), periods, batch_id
        )

    def _expected(self) -> DataFrame:
        """Return zero counts for all monitored hours, persisting the range's bounds as the names of empty marker files."""
        existing_markers = files.list_folder(self.spark, self._watched_path)
        first, *_, last = sorted(
            [*existing_markers, *(f"{hour:%Y%m%dT%H}" for hour in self._hours)]
        )
        for marker in {first, last}.difference(existing_markers):
            files.create_text_file(self.spark, f"{self._watched_path}/{marker}", "")
        return alerts.build_hour_spine(
            self.spark, datetime.fromisoformat(first), datetime.fromisoformat(last)
        )


def disconnect_alerts(
    lines: DataFrame, folder: str, limits: AlertThresholds = alerts.DISCONNECT_LIMITS
) -> IncrementalAggregationJob:
    """Create a job that maintains the hourly count and severity of network disconnects."""
    return IncrementalAggregationJob(
        lines.filter("family = 'system'"),
        folder,
        reduce=alerts.count_disconnects,
        counts=["matches"],
        finish=lambda counts: alerts.grade_disconnects(counts, limits),
        time="hour_start",
    )


def null_response_bursts(
    lines: DataFrame,
    folder: str,
    minutes: int = alerts.NULL_RESPONSE_MINUTES,
    limits: AlertThresholds = alerts.NULL_RESPONSE_LIMITS,
) -> IncrementalAggregationJob:
    """Create a job that maintains the count and severity of empty gateway responses in a window sliding every minute."""
    return IncrementalAggregationJob(
        lines.filter("family = 'gateway'"),
        folder,
        reduce=lambda batch_df: alerts.count_null_responses(batch_df, minutes),
        counts=["matches"],
        finish=lambda counts: alerts.grade_null_responses(counts, limits),
        time="minute_start",
    )


def lost_process_alerts(lines: DataFrame, folder: str) -> AppendJob:
    """Create a job that appends a critical alert whenever a host reports that a required process is missing."""
    return AppendJob(
        lines.filter("family = 'stats'"), folder, alerts.lost_process_alerts
    )


def worker_saturation(lines: DataFrame, folder: str) -> AppendJob:
    """Create a job that appends an alert whenever a service's worker pool is nearly exhausted."""
    return AppendJob(lines.filter("family = 'stats'"), folder, alerts.worker_saturation)
