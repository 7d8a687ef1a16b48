"""Loan counts by time, location and borrower. Renewals and duplicate scans count as loans.

Loans are pre-aggregated per patron or copy before those tables are joined, which reduces a hot key, such as a shared
account or a popular item, to one row per library and month.
"""

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.operators.copies import all_copies, with_volume
from shelfspark.operators.loans import live_loans_in_period
from shelfspark.operators.patrons import all_patrons
from shelfspark.operators.tables import (
    Ids,
    Names,
    filter_by_libraries,
    filter_by_values,
    summarise,
    summarise_monthly,
    with_code_name,
    with_unit_name,
)
from shelfspark.sources.catalog import Catalog

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def checkouts_by_library(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count loans per month and lending library."""
    loans = filter_by_libraries(
        _loans_started_in_period(catalog, period), catalog, "circ_lib", libraries
    )
    return summarise_monthly(
        loans, "xact_start", "month", "library", loan_count="count(*)"
    )


def circs_by_group(
    catalog: Catalog, period: Period, libraries: Ids = None, patron_groups: Ids = None
) -> DataFrame:
    """Count loans per month, patron group and lending library."""
    patrons = with_code_name(
        filter_by_values(all_patrons(catalog), patron_group_id=patron_groups),
        catalog,
        "patron_group",
    )
    group_lookup = patrons.select("patron_id", "patron_group")
    return _count_monthly_loans(
        catalog,
        period,
        libraries,
        group_lookup,
        "patron_id",
        "month",
        "patron_group",
        "library",
    )


def circs_by_location(
    catalog: Catalog, period: Period, libraries: Ids = None, locations: Ids = None
) -> DataFrame:
    """Count loans per shelving location, month and lending library."""
    copies = with_code_name(
        filter_by_values(all_copies(catalog), location_id=locations),
        catalog,
        "location",
    )
    location_lookup = copies.select("copy_id", "location")
    return _count_monthly_loans(
        catalog,
        period,
        libraries,
        location_lookup,
        "copy_id",
        "location",
        "month",
        "library",
    )


def circs_by_modifier(
    catalog: Catalog, period: Period, libraries: Ids = None, modifiers: Names = None
) -> DataFrame:
    """Count loans per month, lending library and circulation modifier."""
    copies = filter_by_values(
        all_copies(catalog).filter("circ_modifier <> ''"), circ_modifier=modifiers
    )
    modifier_lookup = copies.selectExpr("copy_id", "circ_modifier AS modifier")
    return _count_monthly_loans(
        catalog,
        period,
        libraries,
        modifier_lookup,
        "copy_id",
        "month",
        "library",
        "modifier",
    )


def circs_by_hour(catalog: Catalog, period: Period, libraries: Ids = None) -> DataFrame:
    """Count loans per hour of the day and lending library, for planning opening hours."""
    loans = filter_by_libraries(
        _loans_started_in_period(catalog, period), catalog, "circ_lib", libraries
    )
    return summarise(
        loans.selectExpr("hour(xact_start) AS hour", "library"),
        "hour",
        "library",
        loan_count="count(*)",
    )


def circs_by_weekday(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count loans per day of the week across the selected libraries."""
    loans = filter_by_libraries(
        _loans_started_in_period(catalog, period), catalog, "circ_lib", libraries
    )
    counts = summarise(
        loans.selectExpr("weekday(xact_start) AS day"), "day", loan_count="count(*)"
    )
    return counts.selectExpr(f"array{WEEKDAYS}[day] AS day_name", "loan_count")


def online_renewals(catalog: Catalog, period: Period) -> DataFrame:
    """Count online (OPAC) renewals per month."""
    renewals = _loans_started_in_period(catalog, period).filter("opac_renewal")
    return summarise_monthly(renewals, "xact_start", "month", renewal_count="count(*)")


def collection_circs(
    catalog: Catalog, period: Period, owning_libraries: Ids = None
) -> DataFrame:
    """Count loans and distinct copies lent per owning library and shelving location, regardless of lending library."""
    loan_counts = summarise(
        _loans_started_in_period(catalog, period), "copy_id", loans="count(*)"
    )
    loaned_copies = with_code_name(all_copies(catalog), catalog, "location").join(
        loan_counts, "copy_id"
    )
    owned_copies = filter_by_libraries(
        with_volume(loaned_copies, catalog, "inner"),
        catalog,
        "owning_lib",
        owning_libraries,
    )
    return summarise(
        owned_copies,
        "library",
        "location",
        loan_count="sum(loans)",
        copies_lent="count(*)",
    )


def _loans_started_in_period(catalog: Catalog, period: Period) -> DataFrame:
    return live_loans_in_period(catalog, period, "xact_start")


def _count_monthly_loans(
    catalog: Catalog,
    period: Period,
    libraries: Ids,
    lookup_df: DataFrame,
    join_key: str,
    *group_columns: str,
) -> DataFrame:
    """Count loans by ``group_columns``: month, library and the patron or copy attributes in ``lookup_df``."""
    loans = filter_by_values(
        _loans_started_in_period(catalog, period), circ_lib=libraries
    )
    loan_months = loans.selectExpr(
        join_key, "circ_lib", "trunc(date(xact_start), 'month') AS started"
    )
    loan_counts = summarise(loan_months, *loan_months.columns, loans="count(*)").join(
        lookup_df, join_key
    )
    counts_with_library = with_unit_name(loan_counts, catalog, "circ_lib", "library")
    return summarise_monthly(
        counts_with_library, "started", *group_columns, loan_count="sum(loans)"
    )
