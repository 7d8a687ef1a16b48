"""Point-in-time health checks. Each check evaluates only its current hour, window or day."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import Period, timestamp_literal
from shelfspark.functions.numbers import (
    CRITICAL,
    OK,
    SEVERITY_NAMES,
    WARNING,
    AlertThresholds,
)
from shelfspark.monitoring import alerts
from shelfspark.monitoring.background_jobs import (
    BACKLOG_LIMITS,
    failed_jobs,
    pending_job_backlog,
)
from shelfspark.monitoring.failures import PROBLEM_TEXT, service_problems
from shelfspark.monitoring.logs import (
    DISCONNECT,
    NULL_RESPONSE,
    parse_lines,
    time_range_predicate,
)
from shelfspark.operators.tables import summarise, union_all
from shelfspark.sources.catalog import Catalog

# Maps each check name to the metric description shown in its status line.
CHECKS = {
    "disconnects": "lost connections this hour",
    "null_responses": "empty responses in the last minutes",
    "services": "reports of lost processes and busy pools this hour",
    "failed_jobs": "job definitions with failures today",
    "pending_jobs": "jobs pending",
}
# Maximum number of service problems listed in a status line. The failure report has the full list.
MAX_LISTED_PROBLEMS = 3


@dataclass(frozen=True)
class CheckLimits:
    """Warning and critical thresholds for the threshold-based checks."""

    disconnects: AlertThresholds = alerts.DISCONNECT_LIMITS
    null_responses: AlertThresholds = alerts.NULL_RESPONSE_LIMITS
    null_response_minutes: int = alerts.NULL_RESPONSE_MINUTES
    pending_jobs: AlertThresholds = BACKLOG_LIMITS

    def earliest_line(self, time: datetime) -> datetime:
        """Return the earliest log timestamp that can affect a check at ``time``."""
        minute = time.replace(second=0, microsecond=0)
        return min(
            minute.replace(minute=0),
            minute - timedelta(minutes=self.null_response_minutes),
        )


def check_status(
    catalog: Catalog,
    times: Sequence[datetime] | None = None,
    checks: Collection[str] = tuple(CHECKS),
    limits: CheckLimits = CheckLimits(),
) -> DataFrame:
    """Return one row per check and time (default: now) with its count, severity, top host and status line.

    Data dated after the check time is ignored, and only lines inside the check windows are parsed.
    """
    if isinstance(checks, str) or not checks or not set(checks) <= set(CHECKS):
        raise ValueError(
            f"choose one or more of the checks {', '.join(CHECKS)}, not {checks!r}"
        )
    times = sorted(set(times or [datetime.now()]))
    times_sql = (
        f"array({', '.join(f'timestamp({timestamp_literal(time)})' for time in times)})"
    )
    lines = _lines_in_check_windows(catalog.log_lines, times, times_sql, limits)
    check_builders = {
        "disconnects": lambda: _check_disconnects(lines, limits),
        "null_responses": lambda: _check_null_responses(lines, limits),
        "services": lambda: _check_services(lines),
        "failed_jobs": lambda: _check_failed_jobs(catalog, times, times_sql),
        "pending_jobs": lambda: pending_job_backlog(
            catalog, limits.pending_jobs
        ).selectExpr(
            f"explode({times_sql}) AS checked_at", "pending AS observed", "severity"
        ),
    }
    selected_checks = [check for check in CHECKS if check in checks]
    findings = union_all(
        _as_findings(check_builders[check](), check) for check in selected_checks
    )
    stack_args = ", ".join(f"'{check}', '{CHECKS[check]}'" for check in selected_checks)
    check_grid = catalog.spark.sql(
        f"SELECT explode({times_sql}) AS checked_at"
    ).selectExpr(
        "*", f"stack({len(selected_checks)}, {stack_args}) AS (check_name, counted)"
    )
    results = check_grid.join(
        findings, ["checked_at", "check_name"], "left"
    ).selectExpr("*", "check_name = 'services' AND observed IS NULL AS silent")
    severity = f"coalesce(severity, if(silent, {WARNING}, {OK}))"
    return results.fillna(0, ["observed"]).selectExpr(
        "checked_at",
        "check_name",
        "observed",
        f"{severity} AS severity",
        "top_host",
        f"""concat_ws('; ',
            concat_ws(' ', array{SEVERITY_NAMES}[{severity}], check_name || ':', string(observed), counted),
            if(silent, 'no statistics have arrived', NULL),
            'most from ' || top_host,
            named
        ) AS status_line""",
    )


def filter_current_alerts(history: DataFrame, now: datetime) -> DataFrame:
    """Filter an alert job's output to the current rows, so that past incidents do not keep alerting.

    Keeps alerts raised at ``now``, rows for the current minute, hour or day, or individual lines from the last hour.
    If there is no time column, all rows are kept.
    """
    now_sql = f"timestamp({timestamp_literal(now)})"
    conditions = {
        "raised_at": f"= {now_sql}",
        "minute_start": f"= date_trunc('minute', {now_sql})",
        "hour_start": f"= date_trunc('hour', {now_sql})",
        "day": f"= date({now_sql})",
        "period_start": f"= date_trunc(if(problem = 'failed_job', 'day', 'hour'), {now_sql})",
        "ts": f"BETWEEN {now_sql} - INTERVAL 1 HOUR AND {now_sql}",
    }
    predicates = (
        f"{column} {condition}"
        for column, condition in conditions.items()
        if column in history.columns
    )
    return history.filter(next(predicates, "true"))


def _as_findings(result: DataFrame, check: str) -> DataFrame:
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in ("top_host", "named")
        if name not in result.columns
    }
    return result.withColumns({"check_name": F.lit(check), **missing_columns})


def _lines_in_check_windows(
    lines: DataFrame, times: Sequence[datetime], times_sql: str, limits: CheckLimits
) -> DataFrame:
    """Return the well-formed lines in the check windows, once per ``checked_at`` at or after the line's timestamp."""
    in_window = lines.filter(
        " OR ".join(
            time_range_predicate(limits.earliest_line(time), time) for time in times
        )
    )
    exploded = parse_lines(in_window).selectExpr(
        "*", f"explode(filter({times_sql}, time -> ts <= time)) AS checked_at"
    )
    return exploded.selectExpr("*", "ts >= date_trunc('hour', checked_at) AS this_hour")


def _check_disconnects(lines: DataFrame, limits: CheckLimits) -> DataFrame:
    result = _grade_with_top_host(
        lines.filter(DISCONNECT), "this_hour", limits.disconnects
    )
    return result.withColumn("top_host", F.expr(f"if(severity > {OK}, top_host, NULL)"))


def _check_null_responses(lines: DataFrame, limits: CheckLimits) -> DataFrame:
    is_recent = f"ts >= date_trunc('minute', checked_at) - INTERVAL {limits.null_response_minutes:d} MINUTES"
    return _grade_with_top_host(
        lines.filter(NULL_RESPONSE), is_recent, limits.null_responses
    )


def _grade_with_top_host(
    errors: DataFrame, predicate: str, thresholds: AlertThresholds
) -> DataFrame:
    """Count errors matching ``predicate``, assign a severity and find the host with the most errors this hour."""
    host_counts = summarise(
        errors,
        "checked_at",
        "host",
        observed=f"count_if({predicate})",
        matches="count_if(this_hour)",
    )
    top_host_sql = f"if(max(matches) > 0, {alerts.TOP_HOST_SQL}.host, NULL)"
    totals = summarise(
        host_counts, "checked_at", observed="sum(observed)", top_host=top_host_sql
    )
    return totals.withColumn("severity", thresholds.reached_by("observed"))


def _check_services(lines: DataFrame) -> DataFrame:
    stats_lines = lines.filter("family = 'stats' AND this_hour")
    health = alerts.grade_service_health(
        alerts.count_service_reports(stats_lines, "checked_at"), "checked_at"
    )
    problems = service_problems(stats_lines).selectExpr("*", f"{PROBLEM_TEXT} AS text")
    ranked = summarise(
        problems, "checked_at", "text", worst="max(severity)", reports="count(*)"
    ).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY checked_at ORDER BY worst DESC, reports DESC, text) AS place",
    )
    texts_sql = "array_join(sort_array(collect_list(struct(place, text))).text, ', ')"
    top_problems = summarise(
        ranked.filter(f"place <= {MAX_LISTED_PROBLEMS}"),
        "checked_at",
        named=f"'worst: ' || {texts_sql}",
    )
    return health.join(top_problems, "checked_at", "left").selectExpr(
        "checked_at", "lost_lines + saturated_lines AS observed", "severity", "named"
    )


def _check_failed_jobs(
    catalog: Catalog, times: Sequence[datetime], times_sql: str
) -> DataFrame:
    days = Period(tuple((time.date(), time.date()) for time in times))
    checked_at_sql = f"explode(filter({times_sql}, time -> timestamp(event_time) BETWEEN date(time) AND time)) AS checked_at"
    definitions = (
        failed_jobs(catalog)
        .filter(days.covers("event_time"))
        .selectExpr("id", "name", checked_at_sql)
        .distinct()
    )
    names_sql = (
        "array_join(sort_array(collect_list(coalesce(name, 'no. ' || id))), ', ')"
    )
    return summarise(
        definitions,
        "checked_at",
        observed="count(*)",
        severity=str(CRITICAL),
        named=names_sql,
    )
