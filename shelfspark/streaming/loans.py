"""Daily lending metrics, updated incrementally as loans arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.copies import all_copies
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.sizes import is_broadcastable
from shelfspark.streaming.jobs import MONTH_FORMAT, IncrementalAggregationJob

_GROUP_KEYS = ("day", "circ_lib", "circ_modifier")
_EVENT_COLUMNS = ("checkouts", "renewals", "checkins")


def count_loan_activity(loans: DataFrame, catalog: Catalog) -> DataFrame:
    """Count checkouts, renewals and check-ins in ``circulations`` rows by day, lending library and loan class.

    Loans are pre-aggregated per copy. If they are small enough to broadcast, a semi join filters the copies during the
    scan, so a small batch never shuffles the full copies table.
    """
    live_loans_df = loans.filter("NOT aged").withColumnRenamed("target_copy", "copy_id")
    copies_df = all_copies(catalog).select("copy_id", "circ_modifier")
    if not live_loans_df.isStreaming and is_broadcastable(live_loans_df):
        copies_df = copies_df.join(
            F.broadcast(live_loans_df.select("copy_id")), "copy_id", "left_semi"
        )
    events_df = live_loans_df.selectExpr(
        "*",
        """stack(2,
            date(xact_start), if(parent_circ IS NULL, 'checkouts', 'renewals'),
            date(checkin_time), 'checkins'
        ) AS (day, event)""",
    )
    count_exprs = {event: f"count_if(event = '{event}')" for event in _EVENT_COLUMNS}
    per_copy_df = summarise(
        events_df.filter("day IS NOT NULL"), "copy_id", "day", "circ_lib", **count_exprs
    )
    return _sum_event_counts(lookup_join(per_copy_df, copies_df, "copy_id"))


def loan_activity(
    loans: DataFrame, catalog: Catalog, folder: str
) -> IncrementalAggregationJob:
    """Create a job that maintains :func:`count_loan_activity` for a stream, updating past days when loans arrive late."""
    return IncrementalAggregationJob(
        loans.filter("NOT aged").select(
            "aged",
            "target_copy",
            "circ_lib",
            "parent_circ",
            "xact_start",
            "checkin_time",
        ),
        folder,
        reduce=lambda batch_df: count_loan_activity(batch_df, catalog),
        counts=_EVENT_COLUMNS,
        finish=_sum_event_counts,
        time="day",
        grain=MONTH_FORMAT,
    )


def _sum_event_counts(counts: DataFrame) -> DataFrame:
    return summarise(
        counts, *_GROUP_KEYS, **{event: f"sum({event})" for event in _EVENT_COLUMNS}
    )
