"""Jobs that extract the intermediate tables used by feeds and reports, for ad hoc analysis and tracing metrics."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.feeds.usage_summaries import current_totals
from shelfspark.feeds.weekly import with_address
from shelfspark.operators import copies, holds, loans, patrons, titles
from shelfspark.operators import scope as tree
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.sources.catalog import Catalog, read_catalog


def org_closure(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Build the closure table that pairs each org unit with itself and each of its ancestors."""
    return tree.org_closure(read_catalog(spark, source))


def org_scope(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the organisation and all its descendant org units."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    return scope.restrict(catalog.org_units, "id").selectExpr(
        "id AS org_id", "shortname", "name"
    )


def holding_branches(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the in-scope org units that can own stock, with their postcode and address."""
    catalog = read_catalog(spark, source)
    branches = tree.holding_branches(
        catalog, tree.org_scope(catalog, settings.organisation)
    )
    return with_address(branches).drop("addresses")


def eligible_copies(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the copies eligible for the daily feeds, including deleted copies."""
    eligible = _get_eligible_copies(
        *_load_catalog_and_scope(spark, source, settings), settings
    )
    return eligible.select(
        "copy_id", "barcode", "circ_lib", "location", "circ_modifier", "deleted"
    )


def item_dimensions(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each eligible copy's shelving location, library, status, call number, title and ISBNs."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    items = copies.item_dimensions(
        catalog, _get_eligible_copies(catalog, scope, settings)
    )
    return items.select(
        "copy_id", "location", "library", "status", "call_number", "bib_id", "eans"
    )


def call_number_labels(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each volume's title and full call number label."""
    return copies.call_number_labels(read_catalog(spark, source))


def item_funds(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the acquisition fund for each copy."""
    return copies.item_funds(read_catalog(spark, source))


def item_prices(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each copy's price in cents, falling back to the price in its catalogue record."""
    return titles.item_prices(read_catalog(spark, source))


def first_matching_note(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the full text of each copy's first note matching the stock export keyword, omitting copies with none."""
    note = copies.first_matching_note(settings.note_keyword).alias("note")
    return (
        copies.all_copies(read_catalog(spark, source))
        .select("copy_id", note)
        .filter("note IS NOT NULL")
    )


def copy_usage(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each lent copy's monthly, yearly and total loans as of the run date, and its latest activity dates."""
    catalog = read_catalog(spark, source)
    run_date = settings.run_date
    return loans.copy_usage(
        catalog,
        run_date,
        current_totals(catalog, settings.usage_folder(spark), run_date),
    )


def lifetime_usage(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each copy's lifetime checkout and renewal counts, with the time and branch of its latest loan."""
    catalog = read_catalog(spark, source)
    totals = current_totals(catalog, settings.usage_folder(spark))
    usage = loans.with_lifetime_usage(copies.all_copies(catalog), catalog, totals)
    return usage.select(
        "copy_id", "checkouts", "renewals", "last_use", "last_loan_branch"
    )


def item_events(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return loan, renewal, check-in, deletion and status change events for all copies in the reporting period."""
    events = loans.item_events(read_catalog(spark, source), settings.days)
    return events.selectExpr(
        "copy_id", "event", "timestamp(event_time) AS event_time", "unit", "due_date"
    )


def holds_open_as_of(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the holds awaiting a copy as of the start of the run date."""
    open_holds = holds.scoped_holds(
        *_load_catalog_and_scope(spark, source, settings), settings.run_date
    )
    return open_holds.selectExpr(
        "id AS hold_id", "hold_type", "target", "current_copy", "pickup_lib"
    )


def resolve_hold_titles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Resolve the title of each open hold that an eligible copy could fill."""
    catalog, scope = _load_catalog_and_scope(spark, source, settings)
    open_holds = holds.scoped_holds(catalog, scope, settings.run_date)
    resolved_holds = holds.resolve_hold_titles(
        catalog, open_holds, _get_eligible_copies(catalog, scope, settings)
    )
    return resolved_holds.selectExpr(
        "id AS hold_id", "hold_type", "target", "pickup_lib", "bib_id"
    )


def title_hold_demand(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count unfilled and total title holds per owned title and pickup library."""
    catalog = read_catalog(spark, source)
    return holds.title_hold_demand(
        catalog, tree.org_scope(catalog, settings.organisation)
    )


def hold_copy_ratio(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute the ratio of unfilled holds to holdable copies for each title in demand."""
    return holds.hold_copy_ratio(read_catalog(spark, source))


def active_patron_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count active patrons per home library."""
    return patrons.active_patron_counts(read_catalog(spark, source))


def titles_in_scope(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the organisation's circulating titles."""
    return titles.circulating_titles(
        *_load_catalog_and_scope(spark, source, settings), settings.excluded_modifiers
    )


def title_item_type(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the representative circulation modifier for each of the organisation's titles."""
    catalog = read_catalog(spark, source)
    return copies.title_item_types(
        catalog, tree.org_scope(catalog, settings.organisation), live_only=True
    )


def title_formats(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each title's search formats."""
    records = read_catalog(spark, source).bib_records.withColumnRenamed("id", "bib_id")
    return records.select("bib_id", titles.search_formats().alias("formats"))


def title_headings(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the assembled title, year and normalised headings for each catalogue record."""
    return titles.title_headings(read_catalog(spark, source))


def clean_title_isbns(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each title's distinct ISBNs, normalised to ISBN-13."""
    return titles.clean_title_isbns(read_catalog(spark, source).bib_records)


def _load_catalog_and_scope(
    spark: SparkSession, source: str, settings: Settings
) -> tuple[Catalog, tree.Scope]:
    catalog = read_catalog(spark, source)
    return catalog, tree.org_scope(catalog, settings.organisation, ignore_case=True)


def _get_eligible_copies(
    catalog: Catalog, scope: tree.Scope, settings: Settings
) -> DataFrame:
    return copies.eligible_copies(
        catalog, scope, settings.excluded_modifiers, settings.run_date
    )
