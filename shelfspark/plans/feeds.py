"""Jobs that ingest the source tables, build the collection feeds and export them."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds import (
    backfill,
    daily,
    daily_export,
    stock,
    stock_export,
    title_cache,
    weekly,
)
from shelfspark.feeds.usage_summaries import current_totals, refresh_usage
from shelfspark.operators.scope import Scope, require_org_scope, org_scope
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.sources.catalog import Catalog, read_catalog
from shelfspark.sources.changes import read_latest_changes, store_changes
from shelfspark.sources.snapshot import (
    CatalogError,
    Database,
    load_snapshot,
    profile_tables,
)
from shelfspark.storage.versions import find_previous_version


def catalog_load(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Validate and snapshot the tables from a directory or JDBC URL, and return row and null counts."""
    snapshot_source = (
        _build_database(source, settings) if str(source).startswith("jdbc:") else source
    )
    return profile_tables(
        read_catalog(
            spark,
            load_snapshot(spark, snapshot_source, settings.folder(spark, "snapshots")),
        )
    )


def catalog_changes(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Store and list the rows inserted, deleted and updated since an earlier snapshot."""
    baseline_snapshot = settings.earlier_snapshot or find_previous_version(
        spark, source
    )
    if baseline_snapshot is None:
        raise CatalogError(f"there is no complete snapshot before {source}")
    return store_changes(
        spark,
        baseline_snapshot,
        source,
        settings.folder(spark, "changes"),
        settings.compared_tables,
    ).listing()


def usage_summary_update(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Refresh the stored usage summary per copy and month, and return it with each row's change status."""
    return refresh_usage(read_catalog(spark, source), settings.folder(spark, "usage"))


def daily_export_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write the daily collection feeds as CSV files, and return the records written."""
    return daily_export.export_daily(
        read_catalog(spark, source),
        settings.organisation,
        settings.run_date,
        settings.folder(spark, "collection"),
        feeds=settings.feeds,
        excluded_modifiers=settings.excluded_modifiers,
        snapshot_time=settings.snapshot_time,
        single_files=settings.single_files,
        shortcuts=_build_export_shortcuts(spark, settings),
    )


def daily_items_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each circulating copy with its title, shelving location, fund, and monthly, yearly and total usage."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    totals = current_totals(catalog, settings.usage_folder(spark), settings.run_date)
    return daily.items_feed(
        catalog, scope, settings.run_date, settings.excluded_modifiers, totals
    )


def daily_transactions_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the previous day's loans, renewals, check-ins, deletions and status changes."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.transactions_feed(
        catalog, scope, settings.run_date, settings.excluded_modifiers
    )


def daily_holds_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count open holds as of the run date per title, hold type and pickup branch."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.holds_feed(
        catalog, scope, settings.run_date, settings.excluded_modifiers
    )


def daily_metarecords_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the member titles of metarecords (edition groups) with an open hold."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.metarecords_feed(
        catalog, scope, settings.run_date, settings.excluded_modifiers
    )


def orders_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count copies on order per title and owning branch."""
    return daily.orders_feed(*_load_catalog_and_scope(spark, source, settings))


def titles_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each circulating title with its catalogue metadata."""
    return daily.titles_feed(
        *_load_catalog_and_scope(spark, source, settings), settings.excluded_modifiers
    )


def title_cache_update(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Refresh the export's title cache, and return it with each title's change status."""
    catalog = read_catalog(spark, source)
    cache_dir = f"{settings.folder(spark, 'collection')}/title_cache"
    scope = require_org_scope(catalog, settings.organisation, ignore_case=True)
    return title_cache.refresh_title_cache(
        catalog,
        scope,
        cache_dir,
        settings.snapshot_time,
        settings.excluded_modifiers,
        _build_export_shortcuts(spark, settings).changes,
    )


def all_time_export_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write the full-history collection feeds as CSV files, and return a summary of each file."""
    return daily_export.export_all_time(
        read_catalog(spark, source),
        settings.organisation,
        settings.snapshot_time,
        settings.folder(spark, "collection"),
        feeds=settings.feeds,
        excluded_modifiers=settings.excluded_modifiers,
        single_files=settings.single_files,
        shortcuts=_build_export_shortcuts(spark, settings),
    )


def all_time_items_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each circulating copy with its all-time usage."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    totals = current_totals(catalog, settings.usage_folder(spark))
    return daily.items_feed(catalog, scope, None, settings.excluded_modifiers, totals)


def all_time_transactions_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return all live loans, renewals and check-ins, plus all deletions and status changes."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.transactions_feed(catalog, scope, None, settings.excluded_modifiers)


def all_time_holds_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count all holds ever placed per title, hold type and pickup branch."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.holds_feed(catalog, scope, None, settings.excluded_modifiers)


def all_time_metarecords_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the member titles of metarecords (edition groups) that have ever had a hold."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return daily.metarecords_feed(catalog, scope, None, settings.excluded_modifiers)


def transactions_backfill(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Backfill the transactions feed for each run date range in order, and return totals for all stored data."""
    catalog = read_catalog(spark, source)
    output_dir = settings.folder(spark, "backfill")
    for start_date, end_date in settings.backfill.ranges:
        backfill.backfill_transactions(
            catalog,
            settings.organisation,
            start_date,
            end_date,
            output_dir,
            settings.excluded_modifiers,
        )
    return backfill.transaction_totals(backfill.read_transactions(spark, output_dir))


def weekly_export_run(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Write each organisation's branch and lending files, and return the records written."""
    return weekly.export_weekly(
        read_catalog(spark, source),
        [settings.organisation, *settings.further_organisations],
        settings.weekly_run_time,
        settings.folder(spark, "weekly"),
        single_files=settings.single_files,
    )


def weekly_branch_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each stock-holding branch with its address and active patron count."""
    catalog = read_catalog(spark, source)
    return weekly.branch_feed(
        catalog, org_scope(catalog, settings.organisation), settings.weekly_run_time
    )


def weekly_lending_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count the week's loans and renewals per branch and title, with hold and copy counts."""
    catalog = read_catalog(spark, source)
    return weekly.lending_feed(
        catalog, org_scope(catalog, settings.organisation), settings.weekly_run_time
    )


def stock_bundle_export(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Export all titles and items to a single compressed file, and return its records."""
    catalog = read_catalog(spark, source)
    output_dir = settings.folder(spark, "stock")
    export_args = (
        settings.library_code,
        _get_stock_owner(settings),
        settings.stock_date,
        output_dir,
    )
    return stock_export.export_stock_bundle(
        catalog, *export_args, settings.note_keyword, settings.usage_folder(spark)
    )


def stock_holds_export(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Export title holds per pickup branch to a compressed file, and return its records."""
    catalog = read_catalog(spark, source)
    output_dir = settings.folder(spark, "stock")
    return stock_export.export_stock_holds(
        catalog,
        settings.library_code,
        _get_stock_owner(settings),
        settings.stock_date,
        output_dir,
    )


def stock_items_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each non-deleted copy with its price, last use, lifetime usage, note and call number."""
    catalog = read_catalog(spark, source)
    scope = org_scope(catalog, _get_stock_owner(settings))
    totals = current_totals(catalog, settings.usage_folder(spark))
    return stock.stock_items_feed(catalog, scope, settings.note_keyword, totals=totals)


def stock_titles_feed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each title the organisation owns, with its ISBN, headings, year, price and item type."""
    catalog = read_catalog(spark, source)
    return stock.stock_titles_feed(
        catalog, org_scope(catalog, _get_stock_owner(settings))
    )


def _build_database(url: str, settings: Settings) -> Database:
    credentials = {
        "user": settings.database_user,
        "password": settings.database_password,
    }
    jdbc_options = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(url, jdbc_options, settings.database_connections)


def _build_export_shortcuts(
    spark: SparkSession, settings: Settings
) -> daily_export.ExportOptimizations:
    changes = read_latest_changes(spark, settings.folder(spark, "changes"))
    return daily_export.ExportOptimizations(settings.usage_folder(spark), changes)


def _get_stock_owner(settings: Settings) -> str | int:
    return (
        settings.organisation
        if settings.organisation_id is None
        else settings.organisation_id
    )


def _load_catalog_and_scope(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[Catalog, Scope]:
    catalog = read_catalog(spark, source)
    return catalog, org_scope(catalog, settings.organisation, ignore_case=True)
