"""Monitoring for the background job queue, which sends notices and runs other scheduled work."""

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.functions.numbers import CRITICAL, OK, AlertThresholds
from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog

BACKLOG_LIMITS = AlertThresholds(warning=900_000, critical=1_000_000)
FAILED_JOB = "state = 'error' OR error_output IS NOT NULL"


def failed_jobs(catalog: Catalog) -> DataFrame:
    """Return the ``event_time`` and definition ``id`` and ``name`` of failed jobs with a time and a known definition."""
    failures = catalog.action_events.filter(
        f"kind = 'job' AND event_time IS NOT NULL AND ({FAILED_JOB})"
    )
    definitions = catalog.codes("job_definition").select("id", "name")
    return failures.selectExpr("type_id AS id", "event_time").join(definitions, "id")


def failed_job_definitions(catalog: Catalog, period: Period | None = None) -> DataFrame:
    """Return the job definitions with failures for each day on which jobs were queued. Any failure is critical."""
    events = catalog.action_events.filter("kind = 'job' AND event_time IS NOT NULL")
    if period is not None:
        events = events.filter(period.covers("event_time"))
    failures = events.selectExpr(
        "date(event_time) AS day", f"if({FAILED_JOB}, type_id, NULL) AS failed"
    ).distinct()
    definitions = catalog.codes("job_definition").selectExpr(
        "id AS failed", "id", "name"
    )
    return summarise(
        failures.join(definitions, "failed", "left"),
        "day",
        failed_count="count(id)",
        failed_names="array_join(sort_array(collect_list(name)), ',')",
        severity=f"if(count(id) > 0, {CRITICAL}, {OK})",
    )


def pending_job_backlog(
    catalog: Catalog, thresholds: AlertThresholds = BACKLOG_LIMITS
) -> DataFrame:
    """Return a single row with the number of pending job events and its severity."""
    backlog_df = catalog.action_events.filter(
        "kind = 'job' AND state = 'pending'"
    ).selectExpr("count(*) AS pending")
    return backlog_df.withColumn("severity", thresholds.exceeded_by("pending"))
