"""Alerts from the server logs.

Periodic alerts are computed in two stages. A ``count_`` function aggregates lines into additive partial counts, and the
matching ``grade_`` function merges any number of them and assigns a severity. Batch jobs chain the two; streaming jobs
store the counts of each micro-batch and grade the hours that changed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.dates import timestamp_literal
from shelfspark.functions.numbers import CRITICAL, OK, WARNING, AlertThresholds
from shelfspark.monitoring.logs import (
    DISCONNECT,
    LOST_PROCESS,
    LOST_ROLE,
    NULL_RESPONSE,
    parse_lines_with_hour,
    parse_lines,
    with_worker_load,
)
from shelfspark.operators.tables import summarise

DISCONNECT_LIMITS = AlertThresholds(warning=12, critical=20)
NULL_RESPONSE_LIMITS = AlertThresholds(warning=10, critical=20)
NULL_RESPONSE_MINUTES = 15
SERVICE_COUNTS = ("line_count", "lost_lines", "saturated_lines", "full_lines")

# Worker pool utilisation thresholds: warning at 75% and critical at 90%.
_POOL_BUSY = "used * 4 >= maximum * 3"
_POOL_FULL = "used * 10 >= maximum * 9"
POOL_SEVERITY = (
    f"CASE WHEN {_POOL_FULL} THEN {CRITICAL} WHEN {_POOL_BUSY} THEN {WARNING} END"
)
POOL_PERCENT = "(used * 100 + maximum - 1) div maximum"
# The host with the most matches; ties go to the name that sorts last.
TOP_HOST_SQL = "max(struct(matches, host))"


def count_disconnects(lines: DataFrame) -> DataFrame:
    """Count network disconnects per hour and host. An hour's other system lines yield a null-host row with count 0."""
    system_lines = parse_lines_with_hour(lines.filter("family = 'system'"))
    disconnect_hosts = system_lines.selectExpr(
        "hour_start", f"if({DISCONNECT}, host, NULL) AS host"
    )
    return summarise(disconnect_hosts, "hour_start", "host", matches="count(host)")


def grade_disconnects(
    counts: DataFrame, thresholds: AlertThresholds = DISCONNECT_LIMITS
) -> DataFrame:
    """Assign each hour a severity from its disconnect count, and report the top host if it is not OK."""
    host_counts = summarise(counts, "hour_start", "host", matches="sum(matches)")
    hourly_counts = summarise(
        host_counts, "hour_start", total="sum(matches)", worst=TOP_HOST_SQL
    )
    return hourly_counts.withColumn(
        "severity", thresholds.reached_by("total")
    ).selectExpr(
        "hour_start",
        "total AS matches",
        "severity",
        f"if(severity > {OK}, worst.host, NULL) AS top_host",
        f"if(severity > {OK}, worst.matches, NULL) AS top_host_matches",
    )


def disconnect_alerts(
    lines: DataFrame, thresholds: AlertThresholds = DISCONNECT_LIMITS
) -> DataFrame:
    """Return the disconnect count, severity and top host for each hour of the system log."""
    return grade_disconnects(count_disconnects(lines), thresholds)


def count_null_responses(
    lines: DataFrame, lookback_minutes: int = NULL_RESPONSE_MINUTES
) -> DataFrame:
    """Return partial null response counts per sliding window: a minute plus the preceding ``lookback_minutes``.

    Lines are pre-aggregated by minute, so only the counts are exploded across the overlapping windows.
    """
    if lookback_minutes < 0:
        raise ValueError("the period cannot be negative")
    failures = parse_lines_with_hour(lines.filter(NULL_RESPONSE)).selectExpr(
        "date_trunc('minute', ts) AS minute"
    )
    windows_expr = f"explode(sequence(minute, minute + INTERVAL {lookback_minutes:d} MINUTES, INTERVAL 1 MINUTE)) AS minute_start"
    return summarise(failures, "minute", matches="count(*)").selectExpr(
        windows_expr, "matches"
    )


def grade_null_responses(
    counts: DataFrame, thresholds: AlertThresholds = NULL_RESPONSE_LIMITS
) -> DataFrame:
    """Assign each minute a severity from the number of null responses in its window."""
    window_counts = summarise(counts, "minute_start", matches="sum(matches)")
    return window_counts.withColumn("severity", thresholds.reached_by("matches"))


def null_response_bursts(
    lines: DataFrame,
    lookback_minutes: int = NULL_RESPONSE_MINUTES,
    thresholds: AlertThresholds = NULL_RESPONSE_LIMITS,
) -> DataFrame:
    """Return the count and severity for each minute whose sliding window contains null gateway responses."""
    return grade_null_responses(
        count_null_responses(lines, lookback_minutes), thresholds
    )


def top_error_host(lines: DataFrame) -> DataFrame:
    """Return, for each hour, the host with the most disconnects and the host with the most null responses."""
    errors = parse_lines_with_hour(
        lines.filter(f"{DISCONNECT} OR {NULL_RESPONSE}")
    ).selectExpr(
        "if(family = 'system', 'disconnect', 'null_response') AS problem",
        "hour_start",
        "host",
    )
    host_counts = summarise(errors, *errors.columns, matches="count(*)")
    return summarise(host_counts, "problem", "hour_start", worst=TOP_HOST_SQL).select(
        "problem", "hour_start", "worst.host", "worst.matches"
    )


def lost_process_alerts(lines: DataFrame) -> DataFrame:
    """Return a critical alert for each essential process that a stats line reports lost, even if the line is malformed."""
    roles_sql = ", ".join(
        f"if({predicate}, '{role}', NULL)" for role, predicate in LOST_ROLE.items()
    )
    return parse_lines(lines.filter(LOST_PROCESS)).selectExpr(
        "seq",
        f"explode(array_compact(array({roles_sql}))) AS role",
        "ts",
        "host",
        f"{CRITICAL} AS severity",
        "line",
    )


def worker_saturation(lines: DataFrame) -> DataFrame:
    """Return an alert for each stats line that shows a service's worker pool at 75% utilisation or more."""
    pools = with_worker_load(lines.filter("family = 'stats'"))
    return parse_lines(pools.filter(_POOL_BUSY)).selectExpr(
        "seq",
        "ts",
        "host",
        "used",
        "maximum",
        f"{POOL_PERCENT} AS percent",
        f"{POOL_SEVERITY} AS severity",
        "line",
    )


def with_line_severity(lines: DataFrame) -> DataFrame:
    """Add each line's highest ``severity`` across the lost process and worker pool checks."""
    severity_expr = f"CASE WHEN {LOST_PROCESS} OR {_POOL_FULL} THEN {CRITICAL} WHEN {_POOL_BUSY} THEN {WARNING} ELSE {OK} END"
    return with_worker_load(lines).selectExpr(
        "* EXCEPT (used, maximum)", f"{severity_expr} AS severity"
    )


def count_service_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`count_service_reports` to the stats log, grouped by hour."""
    return count_service_reports(
        parse_lines_with_hour(lines.filter("family = 'stats'")), "hour_start"
    )


def count_service_reports(stats_df: DataFrame, per: str) -> DataFrame:
    """Count stats lines grouped by ``per``: the total, and those reporting a lost process or a busy or full pool."""
    return summarise(
        with_worker_load(stats_df),
        per,
        line_count="count(*)",
        lost_lines=f"count_if({LOST_PROCESS})",
        saturated_lines=f"count_if({_POOL_BUSY})",
        full_lines=f"count_if({_POOL_FULL})",
    )


def build_hour_spine(
    spark: SparkSession, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Build a row of zero counts for each expected hour, so that hours without stats lines are also graded."""
    start = first_hour.replace(minute=0, second=0, microsecond=0)
    hours = spark.range((last_hour - start) // timedelta(hours=1) + 1, numPartitions=1)
    zero_counts = (f"0L AS {name}" for name in SERVICE_COUNTS)
    return hours.selectExpr(
        f"timestamp({timestamp_literal(start)} + id * INTERVAL 1 HOUR) AS hour_start",
        *zero_counts,
    )


def grade_service_health(counts: DataFrame, per: str = "hour_start") -> DataFrame:
    """Assign each hour its highest line severity. An hour without lines is a warning: the collector may be down."""
    return summarise(
        counts,
        per,
        line_count="sum(line_count)",
        lost_lines="sum(lost_lines)",
        saturated_lines="sum(saturated_lines)",
        severity=f"""CASE WHEN sum(lost_lines + full_lines) > 0 THEN {CRITICAL}
            WHEN sum(saturated_lines) > 0 OR sum(line_count) = 0 THEN {WARNING} ELSE {OK} END""",
    )


def service_health(
    lines: DataFrame, first_hour: datetime, last_hour: datetime
) -> DataFrame:
    """Return a health status for each expected hour, and for any other hour that has stats lines."""
    hour_spine = build_hour_spine(lines.sparkSession, first_hour, last_hour)
    return grade_service_health(count_service_lines(lines).unionByName(hour_spine))
