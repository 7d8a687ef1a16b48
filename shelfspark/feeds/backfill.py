"""Backfill of missed daily runs of the transactions feed."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds.daily import transactions_by_run_date
from shelfspark.functions.dates import Period, parse_run_date
from shelfspark.operators.copies import DEFAULT_EXCLUDED_MODIFIERS
from shelfspark.operators.scope import require_org_scope
from shelfspark.operators.tables import summarise
from shelfspark.sinks.partitions import overwrite_partition_range
from shelfspark.sinks.run_log import RunLog
from shelfspark.sources.catalog import Catalog
from shelfspark.storage import files
from shelfspark.storage.versions import new_version

# Run dates per batch. Each batch scans the loans once, and an interruption loses at most one batch of work.
DATES_PER_STEP = 92

STORED_SCHEMA = """
    copy_id bigint, barcode string, biblio_id bigint, transaction_type string, transaction_date date,
    transaction_branch string, due_date date, run_date date"""


def backfill_transactions(
    catalog: Catalog,
    organisation: str,
    first_run: str | date,
    last_run: str | date,
    output: str,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> None:
    """Write the transactions feed for a range of run dates, overwriting only those dates' partitions.

    If the previous attempt at the same range was interrupted, only its unfinished dates are processed.
    Each organisation needs a separate ``output`` path.
    """
    spark = catalog.spark
    first = parse_run_date(first_run)
    last = parse_run_date(last_run)
    dates = Period.between(first, last).days()
    scope = require_org_scope(catalog, organisation, ignore_case=True)
    with (
        RunLog(
            spark,
            f"{output}/run_log",
            f"transactions backfill {organisation} {first}..{last}",
        ) as log,
        new_version(
            spark, f"{output}/progress/unit-{scope.root}-{first}-{last}", resume=True
        ) as progress_dir,
    ):
        for offset in range(0, len(dates), DATES_PER_STEP):
            batch_dates = dates[offset : offset + DATES_PER_STEP]
            batch_id = f"{batch_dates[0]}..{batch_dates[-1]}"
            if not files.exists(spark, f"{progress_dir}/{batch_id}"):
                df = transactions_by_run_date(
                    catalog, scope, batch_dates[0], batch_dates[-1], excluded_modifiers
                )
                overwrite_partition_range(
                    df, f"{output}/transactions", "run_date", batch_dates
                )
                files.create_text_file(spark, f"{progress_dir}/{batch_id}", "")
                log.append("wrote", batch_id)


def read_transactions(spark: SparkSession, output: str) -> DataFrame:
    """Read all backfilled transactions, including the ``run_date`` partition column."""
    return spark.read.schema(STORED_SCHEMA).parquet(f"{output}/transactions")


def transaction_totals(transactions: DataFrame) -> DataFrame:
    """Count events and distinct copies per run date, event type and branch, to sanity-check a backfill."""
    keys = ("run_date", "transaction_type", "transaction_branch")
    return summarise(
        transactions,
        *keys,
        event_count="count(*)",
        copy_count="count(DISTINCT copy_id)",
    )
