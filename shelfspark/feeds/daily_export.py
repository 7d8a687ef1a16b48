"""Orchestration of the daily and all-time collection exports to CSV."""

from collections.abc import Callable, Collection
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfspark.feeds import daily
from shelfspark.feeds.title_cache import read_title_cache, refresh_title_cache
from shelfspark.feeds.usage_summaries import current_totals
from shelfspark.functions.dates import parse_run_date
from shelfspark.operators.copies import DEFAULT_EXCLUDED_MODIFIERS
from shelfspark.operators.scope import require_org_scope
from shelfspark.operators.tables import union_all
from shelfspark.session import run_concurrently
from shelfspark.sinks.csv_feed import CsvDialect, write_csv_feed, write_listed_csv_feed
from shelfspark.sinks.run_log import RunLog
from shelfspark.sinks.text_files import validate_output_path
from shelfspark.sources.catalog import Catalog
from shelfspark.sources.changes import ChangeSet

FEEDS = ("Items", "Circs", "Holds", "Metarecords", "Orders", "Bibs")
DAILY_CSV = CsvDialect(tidy_ends=True)


class ExportOptimizations(NamedTuple):
    """Optional inputs for incremental processing. They do not affect the exported files."""

    # Location of the monthly usage summaries, so only changed months are re-aggregated.
    usage_folder: str | None = None
    # The change set that produced this snapshot, so only affected titles are reprocessed.
    changes: ChangeSet | None = None


def export_daily(
    catalog: Catalog,
    organisation: str,
    run_date: str | date,
    output: str,
    *,
    feeds: Collection[str] = FEEDS,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    snapshot_time: datetime | None = None,
    single_files: bool = False,
    shortcuts: ExportOptimizations = ExportOptimizations(),
) -> DataFrame:
    """Write a run date's feeds to ``output`` (e.g. ``Items_20240615.csv``), overwriting that date's files.

    Each feed is a folder of part files unless ``single_files`` is set. The title cache and run log are stored alongside.
    ``snapshot_time`` is when the tables were copied from the live system, so titles edited after it are re-extracted
    on the next run; it defaults to the start of the run date.

    Returns the records of the written files, as ``(file_name, is_header, line)``.
    """
    day = parse_run_date(run_date)
    as_of = snapshot_time or datetime(day.year, day.month, day.day)
    return _export_feeds(
        catalog,
        organisation,
        day,
        output,
        feeds,
        excluded_modifiers,
        as_of,
        single_files,
        shortcuts,
    )


def export_all_time(
    catalog: Catalog,
    organisation: str,
    snapshot_time: datetime,
    output: str,
    *,
    feeds: Collection[str] = FEEDS,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    single_files: bool = False,
    shortcuts: ExportOptimizations = ExportOptimizations(),
) -> DataFrame:
    """Write the all-time feeds (e.g. ``Items_all_time.csv``) used as the initial load for a new consumer.

    Returns one row per written file with its record count and size, excluding the header.
    """
    options = feeds, excluded_modifiers, snapshot_time, single_files, shortcuts
    return _export_feeds(catalog, organisation, None, output, *options)


def _export_feeds(
    catalog: Catalog,
    organisation: str,
    run_date: date | None,
    output: str,
    feeds: Collection[str],
    excluded_modifiers: Collection[str],
    snapshot_time: datetime,
    single_files: bool,
    shortcuts: ExportOptimizations,
) -> DataFrame:
    spark = catalog.spark
    selected_feeds = _select_feeds(feeds)
    scope = require_org_scope(catalog, organisation, ignore_case=True)
    feed_args = (catalog, scope, run_date, excluded_modifiers)
    label, writer = (
        ("all_time", write_csv_feed)
        if run_date is None
        else (f"{run_date:%Y%m%d}", write_listed_csv_feed)
    )
    for feed in selected_feeds:
        validate_output_path(
            spark, f"{output}/{feed}_{label}.csv", single_file=single_files
        )

    def refresh_and_read_titles() -> DataFrame:
        cache_dir = f"{output}/title_cache"
        refresh_title_cache(
            catalog,
            scope,
            cache_dir,
            snapshot_time,
            excluded_modifiers,
            shortcuts.changes,
        )
        return read_title_cache(spark, scope, cache_dir).drop("last_update")

    builders: dict[str, Callable[[], DataFrame]] = {
        "Items": lambda: daily.items_feed(
            *feed_args, current_totals(catalog, shortcuts.usage_folder, run_date)
        ),
        "Circs": lambda: daily.transactions_feed(*feed_args),
        "Holds": lambda: daily.holds_feed(*feed_args).drop("hold_type"),
        "Metarecords": lambda: daily.metarecords_feed(*feed_args),
        # The consumer expects the orders file to have the same header as the holds file.
        "Orders": lambda: daily.orders_feed(catalog, scope).toDF(
            "biblio_id", "hold_count", "holds_branch"
        ),
        "Bibs": refresh_and_read_titles,
    }
    with RunLog(
        spark, f"{output}/run_log", f"collection export {organisation} {label}"
    ) as log:

        def write_feed(feed: str) -> DataFrame:
            df = builders[feed]()
            file_name = f"{feed}_{label}.csv"
            header = ",".join(df.columns)
            result = writer(
                df, f"{output}/{file_name}", header, DAILY_CSV, single_file=single_files
            )
            log.append("wrote", file_name)
            return result

        return union_all(run_concurrently(spark, write_feed, selected_feeds))


def _select_feeds(feeds: Collection[str]) -> list[str]:
    names = {feed.capitalize() for feed in feeds}
    if not names or not names.issubset(FEEDS):
        raise ValueError(
            f"unknown feeds {sorted(names.difference(FEEDS))}: choose one or more of {', '.join(FEEDS)}"
        )
    return [feed for feed in FEEDS if feed in names]
