"""Reports on the hold lifecycle: request, capture and fulfilment."""

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.operators.patrons import EXPLODE_CARDS_SQL, all_patrons
from shelfspark.operators.skew import JoinChain
from shelfspark.operators.tables import (
    Ids,
    filter_by_libraries,
    filter_by_values,
    distinct_sorted,
    summarise,
    summarise_monthly,
    with_code_name,
    with_unit_name,
)
from shelfspark.operators.titles import with_item
from shelfspark.sources.catalog import Catalog

_CONTACT_COLUMNS = ("day_phone", "evening_phone", "email")


def holds_placed(
    catalog: Catalog, period: Period, patron_groups: Ids = None
) -> DataFrame:
    """Count holds placed by patrons in the given groups, per month and requesting library.

    ``workstation_credits`` counts each hold once for every workstation of that library.
    """
    holds = catalog.hold_requests.filter(
        period.covers("request_time")
    ).withColumnRenamed("requestor", "patron_id")
    patrons = with_code_name(
        filter_by_values(all_patrons(catalog), patron_group_id=patron_groups),
        catalog,
        "patron_group",
    )
    workstation_counts = summarise(
        catalog.codes("workstation"), "owning_lib", desks="count(*)"
    ).toDF("request_lib", "desks")
    hold_counts = (
        summarise_monthly(
            holds, "request_time", "month", "patron_id", "request_lib", holds="count(*)"
        )
        .join(patrons, "patron_id")
        .join(workstation_counts, "request_lib", "left")
    )
    return summarise(
        with_unit_name(hold_counts, catalog, "request_lib", "library"),
        "month",
        "library",
        hold_count="sum(holds)",
        workstation_credits="sum(holds * coalesce(desks, 0))",
    )


def holds_captured(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count captured holds (those with a copy set aside) per pickup library and day, regardless of outcome."""
    return summarise(
        _holds_captured_in_period(catalog, period, libraries),
        "library",
        "capture_date",
        hold_count="count(*)",
    )


def holds_shelf(catalog: Catalog, period: Period, libraries: Ids = None) -> DataFrame:
    """List holds captured in the period with item and requester, sorted by call number, for clearing the holds shelf.

    Phone numbers and email are only shown for patrons with an address on file.
    """
    holds = _holds_captured_in_period(catalog, period, libraries).withColumnsRenamed(
        {"current_copy": "copy_id", "requestor": "patron_id"}
    )
    contact_exprs = (
        f"if(size(addresses) > 0, {column}, NULL) AS {column}"
        for column in _CONTACT_COLUMNS
    )
    patrons = all_patrons(catalog).selectExpr("patron_id", "cards", *contact_exprs)
    hold_details = (
        with_item(JoinChain(holds, by="id"), catalog)
        .join(patrons, "patron_id")
        .rows.selectExpr("*", EXPLODE_CARDS_SQL)
    )
    return distinct_sorted(
        hold_details,
        "label",
        "title",
        "copy_barcode",
        "card_barcode",
        *_CONTACT_COLUMNS,
        "capture_date",
    )


def holds_filled(catalog: Catalog, period: Period, libraries: Ids = None) -> DataFrame:
    """Count filled holds per month and library, attributing each to both its fulfilment and pickup library."""
    holds_by_role = catalog.hold_requests.filter(
        period.covers("fulfillment_time")
    ).selectExpr(
        "fulfillment_time",
        "stack(2, fulfillment_lib, true, pickup_lib, false) AS (unit, fulfiller)",
    )
    return summarise_monthly(
        filter_by_libraries(holds_by_role, catalog, "unit", libraries),
        "fulfillment_time",
        "month",
        "library",
        as_fulfiller="count_if(fulfiller)",
        as_pickup="count_if(NOT fulfiller)",
    )


def _holds_captured_in_period(
    catalog: Catalog, period: Period, libraries: Ids
) -> DataFrame:
    holds = catalog.hold_requests.filter(period.covers("capture_time"))
    return filter_by_libraries(holds, catalog, "pickup_lib", libraries).selectExpr(
        "*", "date(capture_time) AS capture_date"
    )
