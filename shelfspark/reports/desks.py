"""Loan counts by circulation desk. A loan is attributed to the library that owns its checkout workstation."""

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.operators.loans import FLAGGED_RENEWAL, live_loans_in_period
from shelfspark.operators.patrons import all_patrons
from shelfspark.operators.tables import (
    Ids,
    filter_by_libraries,
    filter_by_values,
    summarise,
    summarise_monthly,
    with_unit_name,
)
from shelfspark.sources.catalog import Catalog

_ADDRESS_COLUMNS = ("street1", "street2", "city", "state", "post_code")
# Rebuild each address struct so that a null address equals one whose fields are all null.
_ADDRESS_STRUCTS_SQL = f"transform(addresses, a -> struct({', '.join(f'a.{column} AS {column}' for column in _ADDRESS_COLUMNS)}))"


def hourly_checkouts(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count checkouts per workstation, date and hour, for planning desk staffing."""
    loans = _desk_loans(catalog, libraries, period, "xact_start")
    checkout_hours = loans.selectExpr(
        "library",
        "workstation",
        "date(xact_start) AS start_date",
        "hour(xact_start) AS hour",
    )
    return summarise(checkout_hours, *checkout_hours.columns, loan_count="count(*)")


def hourly_checkins(
    catalog: Catalog, period: Period, receiving_libraries: Ids = None
) -> DataFrame:
    """Count check-ins in the period per receiving library, loan start date and check-in hour.

    Loans do not record a check-in workstation, so the library's count is repeated for each of its workstations.
    Check-ins are aggregated before the join, so only the counts fan out.
    """
    checkins = filter_by_values(
        live_loans_in_period(catalog, period, "checkin_time"),
        checkin_lib=receiving_libraries,
    )
    checkin_hours = checkins.selectExpr(
        "checkin_lib", "date(xact_start) AS start_date", "hour(checkin_time) AS hour"
    )
    library_counts = with_unit_name(
        summarise(checkin_hours, *checkin_hours.columns, checkins="count(*)"),
        catalog,
        "checkin_lib",
        "library",
    )
    workstations = catalog.codes("workstation").selectExpr(
        "owning_lib AS checkin_lib", "name AS workstation"
    )
    counts_with_workstation = library_counts.join(workstations, "checkin_lib", "left")
    return summarise(
        counts_with_workstation,
        "library",
        "workstation",
        "start_date",
        "hour",
        checkin_count="sum(checkins)",
    )


def desk_statistics(
    catalog: Catalog, period: Period | None = None, libraries: Ids = None
) -> DataFrame:
    """Count checkouts and check-ins per workstation, by month (``2023-04``) and by year (``2023``).

    Check-ins are attributed to the checkout workstation. If ``period`` is ``None``, the report covers all time.
    """
    events = _desk_loans(
        catalog, libraries, period, "xact_start", "checkin_time"
    ).selectExpr(
        "library",
        "workstation",
        "stack(2, xact_start, true, checkin_time, false) AS (time, outgoing)",
    )
    monthly_counts = summarise_monthly(
        events.filter("time IS NOT NULL" if period is None else period.covers("time")),
        "time",
        "month",
        "library",
        "workstation",
        checkouts="count_if(outgoing)",
        checkins="count_if(NOT outgoing)",
    )
    period_counts = monthly_counts.selectExpr(
        "*", "explode(array(month, substring_index(month, '-', 1))) AS period"
    )
    return summarise(
        period_counts,
        "period",
        "library",
        "workstation",
        checkouts="sum(checkouts)",
        checkins="sum(checkins)",
    )


def checkouts_by_type(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count monthly loans per workstation, split into checkouts and renewals by the renewal flags."""
    loans = _desk_loans(catalog, libraries, period, "xact_start")
    loans_with_type = loans.selectExpr(
        "*", f"if({FLAGGED_RENEWAL}, 'RENEWAL', 'CHECKOUT') AS circ_type"
    )
    return summarise_monthly(
        loans_with_type,
        "xact_start",
        "month",
        "library",
        "workstation",
        "circ_type",
        loan_count="count(*)",
    )


def circs_by_patron_address(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count loans per library and patron address, for mapping where borrowers live.

    A loan counts once for each distinct address of its patron, or under a null address if none is known.
    """
    loans = _desk_loans(catalog, libraries, period, "xact_start")
    counts_with_address = (
        summarise(loans, "patron_id", "library", loans="count(*)")
        .join(all_patrons(catalog), "patron_id", "left")
        .selectExpr(
            "library", "loans", f"inline_outer(array_distinct({_ADDRESS_STRUCTS_SQL}))"
        )
    )
    return summarise(
        counts_with_address, "library", *_ADDRESS_COLUMNS, loan_count="sum(loans)"
    )


def _desk_loans(
    catalog: Catalog, libraries: Ids, period: Period | None, *timestamp_columns: str
) -> DataFrame:
    workstations = catalog.codes("workstation").selectExpr(
        "id AS workstation_id", "name AS workstation", "owning_lib"
    )
    loans = live_loans_in_period(catalog, period, *timestamp_columns)
    return filter_by_libraries(
        loans.join(workstations, "workstation_id"), catalog, "owning_lib", libraries
    )
