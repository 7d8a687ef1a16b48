"""Failure report for operators, listing each failed job definition, lost process and saturated worker pool by name."""

from datetime import datetime

from pyspark.sql import DataFrame

from shelfspark.functions.dates import timestamp_literal
from shelfspark.functions.numbers import CRITICAL, SEVERITY_NAMES, WARNING
from shelfspark.monitoring.alerts import POOL_PERCENT, POOL_SEVERITY
from shelfspark.monitoring.background_jobs import failed_jobs
from shelfspark.monitoring.logs import (
    LOST_ROLE,
    parse_lines_with_hour,
    time_range_predicate,
    with_worker_load,
)
from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog

# Problem type for an hour without stats lines, which suggests that the collector is down.
NO_STATISTICS = "no_statistics"
# Human-readable problem description, such as "lost_listener circ on app1".
PROBLEM_TEXT = "concat_ws(' ', problem, subject, 'on ' || host)"

_SERVICE_NAME_SQL = r"get(regexp_extract_all(line, r'SERVICE \(([^)]*)\)'), 0)"


def failure_report(catalog: Catalog, as_of: datetime | None = None) -> DataFrame:
    """Return one row per period, problem, host and subject, with its report count, highest severity and a status line.

    The period is the day for a failed job and the clock hour for a service. The subject is the job definition or the
    service. ``as_of`` limits the report to that day and hour, up to that time, and warns if the hour has no stats lines.
    """
    stats_df = catalog.log_lines.filter("family = 'stats'")
    jobs_df = failed_jobs(catalog)
    if as_of is not None:
        hour_start = as_of.replace(minute=0, second=0, microsecond=0)
        stats_df = stats_df.filter(time_range_predicate(hour_start, as_of))
        jobs_df = jobs_df.filter(
            f"event_time BETWEEN {timestamp_literal(as_of.date())} AND {timestamp_literal(as_of)}"
        )
    lines = parse_lines_with_hour(stats_df).withColumnRenamed(
        "hour_start", "period_start"
    )
    job_reports = jobs_df.selectExpr(
        "timestamp(date(event_time)) AS period_start",
        "timestamp(event_time) AS ts",
        "'failed_job' AS problem",
        "name AS subject",
        f"{CRITICAL} AS severity",
    )
    problems = summarise(
        service_problems(lines).unionByName(job_reports, allowMissingColumns=True),
        *("period_start", "problem", "host", "subject"),
        report_count="count(*)",
        first_ts="min(ts)",
        last_ts="max(ts)",
        severity="max(severity)",
        peak_percent="max(percent)",
    )
    if as_of is not None:
        problems = problems.unionByName(
            _detect_missing_statistics(lines, hour_start), allowMissingColumns=True
        )
    return problems.selectExpr(
        "*",
        f"""concat_ws('; ',
            concat_ws(' ', array{SEVERITY_NAMES}[severity], {PROBLEM_TEXT}),
            'up to ' || peak_percent || '% in use',
            report_count || if(report_count = 1, ' report', ' reports'),
            'last at ' || date_format(last_ts, 'HH:mm:ss')
        ) AS status_line""",
    )


def service_problems(stats_df: DataFrame) -> DataFrame:
    """Unpivot stats lines into one row per reported ``problem``, with ``severity``, ``percent`` and ``subject``."""
    lost_process_exprs = (
        f"'lost_{role}', if({predicate}, {CRITICAL}, NULL), bigint(NULL)"
        for role, predicate in LOST_ROLE.items()
    )
    problem_exprs = [
        *lost_process_exprs,
        f"'full_pool', {POOL_SEVERITY}, {POOL_PERCENT}",
    ]
    stack_expr = f"stack({len(problem_exprs)}, {', '.join(problem_exprs)}) AS (problem, severity, percent)"
    problems = (
        with_worker_load(stats_df)
        .selectExpr("*", stack_expr)
        .filter("severity IS NOT NULL")
    )
    return problems.selectExpr(
        "* EXCEPT (used, maximum)", f"{_SERVICE_NAME_SQL} AS subject"
    )


def _detect_missing_statistics(lines: DataFrame, hour_start: datetime) -> DataFrame:
    return lines.selectExpr(
        f"timestamp({timestamp_literal(hour_start)}) AS period_start",
        f"'{NO_STATISTICS}' AS problem",
        "count(*) AS report_count",
        f"{WARNING} AS severity",
    ).filter("report_count = 0")
