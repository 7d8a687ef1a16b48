"""Aggregate loans per copy or expand them into events."""

from datetime import date

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.operators.copies import all_copies
from shelfspark.operators.tables import summarise, with_unit_code
from shelfspark.sources.catalog import Catalog

# True if any renewal flag is true, false if all are false, and null otherwise.
FLAGGED_RENEWAL = "(phone_renewal OR desk_renewal OR opac_renewal)"

# The input columns for loan totals, and the aggregates used to roll the totals up.
LOAN_TOTALS_INPUT_COLUMNS = [
    *(
        "id",
        "aged",
        "target_copy",
        "circ_lib",
        "xact_start",
        "due_date",
        "checkin_time",
    ),
    *("phone_renewal", "desk_renewal", "opac_renewal"),
]
LOAN_TOTALS_AGGREGATES = {
    **{name: f"sum({name})" for name in ("loans", "checkouts", "renewals")},
    **{
        name: f"max({name})"
        for name in ("last_start", "last_checkin", "last_due", "last_live")
    },
}

# Sentinel run date for all-time feeds, early enough that the monthly and annual lookbacks include every dated loan.
ALL_TIME_RUN_DATE = date(1800, 1, 1)

# Maps each copy status reported by the transactions feed to its event type.
STATUS_EVENTS = {
    2: "Bindery",
    3: "Lost",
    4: "Missing",
    5: "In Process",
    6: "In Transit",
    8: "On Holds Shelf",
    9: "On Order",
    11: "Cataloging",
    13: "Discard/Weed",
    14: "Damaged",
}


def all_loans(catalog: Catalog) -> DataFrame:
    """Return live and archived loans with standardised key column names."""
    return catalog.circulations.withColumnsRenamed(
        {
            "id": "loan_id",
            "target_copy": "copy_id",
            "usr": "patron_id",
            "workstation": "workstation_id",
        }
    )


def live_loans(catalog: Catalog) -> DataFrame:
    """Return loans that have not been archived."""
    return all_loans(catalog).filter("NOT aged")


def live_loans_in_period(
    catalog: Catalog, period: Period | None, *time_columns: str
) -> DataFrame:
    """Return live loans with any of ``time_columns`` in the period, or all live loans if no period is given."""
    return live_loans(
        catalog.with_tables(circulations=catalog.loans_in(period, *time_columns))
        if period
        else catalog
    )


def loan_totals(loans: DataFrame) -> DataFrame:
    """Convert each ``circulations`` row that has a copy into a single-loan totals row.

    Rows for the same copy and lending library can be rolled up with ``LOAN_TOTALS_AGGREGATES`` and used in place of
    the individual loans.
    """
    return loans.filter("target_copy IS NOT NULL").selectExpr(
        "target_copy AS copy_id",
        "circ_lib",
        "1L AS loans",
        f"bigint({FLAGGED_RENEWAL} IS FALSE) AS checkouts",
        f"bigint({FLAGGED_RENEWAL} IS TRUE) AS renewals",
        "xact_start AS last_start",
        "checkin_time AS last_checkin",
        "due_date AS last_due",
        "if(NOT aged AND xact_start IS NOT NULL, struct(xact_start, id AS loan_id), NULL) AS last_live",
    )


def get_partial_months(run_date: date | None) -> set[str]:
    """Return the months, as ``yyyy-MM``, that contain a date cutoff used by :func:`copy_usage`."""
    as_of = run_date or ALL_TIME_RUN_DATE
    months = (
        divmod(12 * as_of.year + as_of.month - 1 - months_back, 12)
        for months_back in (0, 1, 12)
    )
    return {f"{year:04d}-{month + 1:02d}" for year, month in months}


def copy_usage(
    catalog: Catalog, run_date: date | None, totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate each copy's loans before the run date (all time if ``None``), omitting copies with no such loans.

    The monthly and annual counts look back from the run date but have no upper bound, and are null instead of 0.
    Pass ``totals`` to use :func:`loan_totals` pre-aggregated by month (except partial months) instead of raw loans.
    """
    as_of_sql = f"DATE '{run_date or ALL_TIME_RUN_DATE}'"
    totals = loan_totals(catalog.circulations) if totals is None else totals
    filter_clause = f"FILTER (WHERE started < {as_of_sql})" if run_date else ""
    usage = summarise(
        totals.selectExpr("*", "date(last_start) AS started"),
        "copy_id",
        last_circ=f"max(started) {filter_clause}",
        last_checkin=f"date(max(last_checkin) {filter_clause})",
        last_due=f"date(max(last_due) {filter_clause})",
        monthly_circs=f"sum(if(started > add_months({as_of_sql}, -1), loans, NULL))",
        annual_circs=f"sum(if(started > add_months({as_of_sql}, -12), loans, NULL))",
        all_circs=f"sum(loans) {filter_clause}",
    )
    return usage.filter("all_circs > 0")


def with_lifetime_usage(
    copies: DataFrame, catalog: Catalog, totals: DataFrame | None = None
) -> DataFrame:
    """Add each copy's lifetime ``checkouts`` and ``renewals``, and the date and branch of its latest live loan.

    Checkouts include the legacy system's count. A loan whose ``FLAGGED_RENEWAL`` is null counts as neither.
    Pass ``totals`` to use :func:`loan_totals` pre-aggregated at any grain instead of raw loans.
    """
    lenders = catalog.units.selectExpr("id AS circ_lib", "true AS known_lender")
    totals = loan_totals(catalog.circulations) if totals is None else totals
    usage = summarise(
        totals.join(lenders, "circ_lib", "left"),
        "copy_id",
        checkouts="sum(checkouts)",
        renewals="sum(renewals)",
        latest="max(struct(last_live.*, circ_lib)) FILTER (WHERE known_lender AND last_live IS NOT NULL)",
    ).selectExpr(
        "copy_id",
        "checkouts AS own_checkouts",
        "renewals",
        "date(latest.xact_start) AS last_use",
        "latest.circ_lib AS last_lender",
    )
    return (
        with_unit_code(
            copies.join(usage, "copy_id", "left"),
            catalog,
            "last_lender",
            "last_loan_branch",
            "left",
        )
        .selectExpr(
            "*",
            "coalesce(own_checkouts, 0) + coalesce(legacy_circ_count, 0) AS checkouts",
        )
        .fillna(0, ["renewals"])
        .drop("own_checkouts", "last_lender")
    )


def item_events(
    catalog: Catalog, period: Period | None = None, *, unconditional: bool = False
) -> DataFrame:
    """Return copy events in the period as ``(copy_id, event, event_time, unit, due_date)``.

    A live loan emits ``circ`` or ``renewal`` and, once returned, ``checkin``, all at the lending library. A copy's last
    edit emits ``deleted`` if it is deleted, and a status event if its status is in ``STATUS_EVENTS``.
    With ``unconditional``, every loan emits a check-in and every copy a deletion, whether or not they happened.
    """
    loans = live_loans_in_period(catalog, period, "xact_start", "checkin_time")
    copies = all_copies(catalog)
    if period is not None:
        copies = copies.filter(period.covers("edit_date"))
    is_returned, is_deleted = (
        ("true", "true") if unconditional else ("checkin_time IS NOT NULL", "deleted")
    )
    status_cases = " ".join(
        f"WHEN {status} THEN '{event}'" for status, event in STATUS_EVENTS.items()
    )
    loan_events = loans.selectExpr(
        "copy_id",
        "circ_lib AS unit",
        f"""stack(2,
            if(parent_circ IS NULL, 'circ', 'renewal'), xact_start, date(due_date),
            if({is_returned}, 'checkin', NULL), checkin_time, date(NULL)
        ) AS (event, event_time, due_date)""",
    )
    copy_events = copies.selectExpr(
        "copy_id",
        "circ_lib AS unit",
        f"explode(array(if({is_deleted}, 'deleted', NULL), CASE status_id {status_cases} END)) AS event",
        "edit_date AS event_time",
        "date(NULL) AS due_date",
    )
    events = loan_events.unionByName(copy_events).filter("event IS NOT NULL")
    return events if period is None else events.filter(period.covers("event_time"))
