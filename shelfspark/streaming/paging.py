"""Pager alerts, raised from stored aggregates once their window has closed.

The aggregates include all late data, and windows close on wall-clock time rather than event time. A page therefore
depends neither on how lines are batched nor on more lines arriving after the incident.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from shelfspark.functions.dates import timestamp_literal
from shelfspark.functions.numbers import OK
from shelfspark.operators.tables import summarise
from shelfspark.streaming.jobs import IncrementalAggregationJob, read_table_or_empty


class Pager:
    """Appends a page to ``<folder>/pages`` for each ``window`` of ``totals`` whose severity is above ``OK``.

    Each window is paged once, and again only if late data escalates it from warning to critical.
    """

    def __init__(
        self, totals: IncrementalAggregationJob, folder: str, window: timedelta
    ):
        self._totals = totals
        self._window = window
        self._path = f"{folder}/pages"

    def catch_up(self, now: datetime) -> DataFrame:
        """Aggregate the new input, raise the pages that are due at ``now``, and return :meth:`result`."""
        time_col = self._totals.time
        closed_windows_df = self._totals.catch_up().filter(
            f"{time_col} <= {timestamp_literal(now - self._window)}"
        )
        joined_df = closed_windows_df.join(
            summarise(self.pages(), time_col, paged="max(severity)"), time_col, "left"
        )
        new_pages_df = joined_df.filter(f"severity > coalesce(paged, {OK})").drop(
            "paged"
        )
        new_pages_df.selectExpr(
            "*", f"timestamp({timestamp_literal(now)}) AS raised_at"
        ).write.mode("append").parquet(self._path)
        return self.result()

    def pages(self) -> DataFrame:
        """Return every page as originally sent, with its ``raised_at`` timestamp."""
        schema = (
            self._totals.result().selectExpr("*", "timestamp(NULL) AS raised_at").schema
        )
        return read_table_or_empty(self._totals.spark, self._path, schema)

    def result(self) -> DataFrame:
        """Return one row per paged window, with its current aggregates and the time of its latest page."""
        time_col = self._totals.time
        return self._totals.result().join(
            summarise(self.pages(), time_col, raised_at="max(raised_at)"), time_col
        )
