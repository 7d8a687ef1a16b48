"""Storage layout of a snapshot's largest tables, designed so that queries over short date ranges scan little data.

Spark prunes files by partition and skips row groups by date and string statistics, but not by wall-clock timestamps.
Loans therefore get two derived date columns. The declared columns are stored unchanged for other readers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import Period

# Empty marker file indicating that a directory's loans have the derived date columns.
LAYOUT_MARKER_FILE = "_LOANS_BY_MONTH"
# Maps each loan timestamp column to its derived date column and truncation unit.
LOAN_DATES = {
    "checkin_time": ("checkin_day", "day"),
    "xact_start": ("start_month", "month"),
}
LOAN_DATE_COLUMNS = [column for column, _ in LOAN_DATES.values()]


def with_loan_dates(loans: DataFrame) -> DataFrame:
    """Add the derived date columns unless they are already present, as in loans read from a snapshot."""
    date_cols = {
        date_col: F.date_trunc(unit, time_col).cast("date")
        for time_col, (date_col, unit) in LOAN_DATES.items()
    }
    return (
        loans
        if date_cols.keys() <= set(loans.columns)
        else loans.withColumns(date_cols)
    )


def write_with_layout(table_name: str, df: DataFrame, path: str) -> None:
    """Write a table as Parquet in its snapshot layout.

    Loans are partitioned by start month and sorted live first, then by check-in day. Events are clustered by kind.
    """
    if table_name == "circulations":
        rebalanced_df = with_loan_dates(df).hint("rebalance", "start_month", "aged")
        rebalanced_df.sortWithinPartitions(
            "start_month", "aged", "checkin_day"
        ).write.partitionBy("start_month").parquet(path)
    elif table_name == "action_events":
        df.hint("rebalance", "kind").sortWithinPartitions("kind").write.parquet(path)
    else:
        df.write.parquet(path)


def build_pruning_filter(period: Period, time_col: str) -> Column:
    """Build a predicate on the derived date column that matches every loan whose ``time_col`` is in the period."""
    date_col, unit = LOAN_DATES[time_col]
    date_ranges = (
        f"date(date_trunc('{unit}', DATE '{start}')) AND DATE '{end}'"
        for start, end in period.ranges
    )
    return F.expr(" OR ".join(f"{date_col} BETWEEN {bounds}" for bounds in date_ranges))
