"""Jobs that produce the staff reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.reports import (
    acquisitions,
    circulation,
    collection,
    desks,
    holds,
    patrons,
    services,
)
from shelfspark.sources.catalog import read_catalog


def inventory_list(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List items in a call number range with full title details, in shelf order."""
    catalog = read_catalog(spark, source)
    return collection.inventory_detailed(
        catalog, settings.labels, settings.libraries, settings.locations
    )


def inventory_brief(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List items in a call number range by shelving location, title and barcode."""
    catalog = read_catalog(spark, source)
    return collection.inventory_brief(
        catalog, settings.labels, settings.libraries, settings.locations
    )


def precat_items(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List pre-catalogued items that have been lent."""
    return collection.precat_items(read_catalog(spark, source), settings.libraries)


def titles_by_modifier_and_type(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles, call numbers and shelving locations by circulation modifier and item type."""
    catalog = read_catalog(spark, source)
    return collection.titles_by_modifier_and_type(
        catalog, settings.libraries, settings.modifiers, settings.item_types
    )


def titles_by_modifier(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles and call numbers, sorted by circulation modifier."""
    return collection.titles_by_modifier(
        read_catalog(spark, source), settings.libraries, settings.modifiers
    )


def titles_by_item_type(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles, call numbers and shelving locations, sorted by item type."""
    catalog = read_catalog(spark, source)
    return collection.titles_by_item_type(
        catalog, settings.libraries, settings.modifiers, settings.item_types
    )


def titles_deleted(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles deleted from the catalogue during the reporting period."""
    return collection.titles_deleted(read_catalog(spark, source), settings.days)


def items_by_status(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List items with the selected statuses (missing or damaged by default)."""
    return collection.items_by_status(
        read_catalog(spark, source), settings.statuses, settings.libraries
    )


def items_added(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List items added during the reporting period, by library and call number."""
    return collection.items_added(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def item_counts_by_modifier_location(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count items added per library, circulation modifier and shelving location."""
    return collection.item_counts_by_modifier_location(
        read_catalog(spark, source),
        settings.days,
        settings.libraries,
        settings.modifiers,
        settings.locations,
    )


def item_counts_by_stat_cat(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count items added per library and statistical category entry."""
    catalog = read_catalog(spark, source)
    return collection.item_counts_by_stat_cat(
        catalog, settings.days, settings.libraries, settings.categories
    )


def item_counts_by_library(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count current, added and deleted items per library."""
    return collection.item_counts_by_library(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def title_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count active titles and their volumes per library."""
    return collection.title_counts(read_catalog(spark, source), settings.libraries)


def newest_titles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the titles of the newest items per shelving location, for new-arrivals lists."""
    return collection.newest_titles_by_location(
        read_catalog(spark, source), settings.locations, settings.newest_count
    )


def newest_titles_overall(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the titles of the newest items across the selected shelving locations or the whole collection."""
    return collection.newest_titles(
        read_catalog(spark, source), settings.locations, settings.newest_count
    )


def inactive_card_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count inactive cards and their cardholders per home library."""
    return patrons.inactive_card_counts(read_catalog(spark, source), settings.libraries)


def patron_mailing_list(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List the names and postal addresses of patrons with an active card."""
    return patrons.patron_mailing_list(read_catalog(spark, source), settings.libraries)


def open_loans(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List unreturned loans due during the reporting period, with patron and item details."""
    return patrons.open_loans(
        read_catalog(spark, source),
        settings.days,
        settings.libraries,
        settings.patron_groups,
    )


def open_precat_loans(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List unreturned loans of pre-catalogued items, with their borrowers."""
    return patrons.open_precat_loans(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def patron_balances(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Sum open bills per patron name, card and patron group."""
    return patrons.patron_balances(
        read_catalog(spark, source), settings.libraries, settings.patron_groups
    )


def patron_counts_by_group(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count new patrons per home library and patron group."""
    catalog = read_catalog(spark, source)
    return patrons.patron_counts_by_group(
        catalog, settings.days, settings.libraries, settings.patron_groups
    )


def patron_counts_by_stat_cat(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count patrons per home library and statistical category entry."""
    return patrons.patron_counts_by_stat_cat(
        read_catalog(spark, source), settings.libraries, settings.categories
    )


def patrons_added(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count new patrons with active cards per home library and postcode."""
    return patrons.patrons_added(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def checkouts_by_library(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per month and lending library."""
    return circulation.checkouts_by_library(
        read_catalog(spark, source), settings.months, settings.libraries
    )


def circs_by_group(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per month, patron group and lending library."""
    catalog = read_catalog(spark, source)
    return circulation.circs_by_group(
        catalog, settings.days, settings.libraries, settings.patron_groups
    )


def circs_by_location(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per shelving location, month and lending library."""
    catalog = read_catalog(spark, source)
    return circulation.circs_by_location(
        catalog, settings.months, settings.libraries, settings.locations
    )


def circs_by_modifier(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per month, lending library and circulation modifier."""
    catalog = read_catalog(spark, source)
    return circulation.circs_by_modifier(
        catalog, settings.months, settings.libraries, settings.modifiers
    )


def circs_by_hour(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per hour of the day and lending library."""
    return circulation.circs_by_hour(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def circs_by_weekday(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per day of the week."""
    return circulation.circs_by_weekday(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def online_renewals(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count online renewals per month."""
    return circulation.online_renewals(read_catalog(spark, source), settings.months)


def collection_circs(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count year-to-date loans and copies lent per owning library and shelving location."""
    return circulation.collection_circs(
        read_catalog(spark, source), settings.year_to_date, settings.libraries
    )


def hourly_checkouts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count checkouts per workstation, date and hour."""
    return desks.hourly_checkouts(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def hourly_checkins(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count check-ins per receiving library and hour, repeated for each of the library's workstations."""
    return desks.hourly_checkins(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def desk_statistics(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count checkouts and check-ins per workstation, by month and by year."""
    return desks.desk_statistics(
        read_catalog(spark, source), settings.desk_period, settings.libraries
    )


def checkouts_by_type(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per workstation and month, split into checkouts and renewals."""
    return desks.checkouts_by_type(
        read_catalog(spark, source), settings.months, settings.libraries
    )


def circs_by_patron_address(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans per workstation library and borrower address."""
    return desks.circs_by_patron_address(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def in_house_titles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles used in-house per month, with the copies of the volumes used."""
    return services.in_house_titles(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def in_house_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count in-house item uses per month."""
    return services.in_house_counts(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def noncat_circ_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count loans of non-catalogued material per month, library and type."""
    catalog = read_catalog(spark, source)
    return services.noncat_circ_counts(
        catalog, settings.days, settings.libraries, settings.noncat_types
    )


def transit_counts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count items sent to each library, per source library and month."""
    return services.transits_received(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def transits_sent(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count items sent by each library to fill holds, per destination library and month."""
    return services.transits_sent(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def holds_placed(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count holds placed per month and requesting library."""
    return holds.holds_placed(
        read_catalog(spark, source), settings.months, settings.patron_groups
    )


def holds_captured(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count holds captured per pickup library and day."""
    return holds.holds_captured(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def holds_shelf(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List captured holds with item and requester details, by call number."""
    return holds.holds_shelf(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def holds_filled(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Count holds filled per month, by fulfilling library and by pickup library."""
    return holds.holds_filled(
        read_catalog(spark, source), settings.days, settings.libraries
    )


def purchase_alerts(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles with a high hold-to-copy ratio by call number, with details and prices."""
    return acquisitions.purchase_alerts(
        read_catalog(spark, source), settings.least_ratio, settings.labels
    )


def popular_titles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List titles with a high hold-to-copy ratio, with their authors."""
    return acquisitions.popular_titles(
        read_catalog(spark, source), settings.least_ratio
    )


def unmet_title_demand(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Compute the number and cost of additional copies needed per title."""
    return acquisitions.unmet_title_demand(
        read_catalog(spark, source), settings.holds_per_copy
    )
