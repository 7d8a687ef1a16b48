"""Feeds for the daily collection export. Without a run date, each returns its all-time variant."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shelfspark.functions.dates import Period
from shelfspark.operators.copies import (
    DEFAULT_EXCLUDED_MODIFIERS,
    eligible_copies,
    item_dimensions,
    item_funds,
    open_order_lines,
    copies_with_title_id,
    with_volume,
)
from shelfspark.operators.holds import resolve_hold_titles, scoped_holds
from shelfspark.operators.loans import copy_usage, item_events
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import lookup_join, salted_join
from shelfspark.operators.tables import summarise, with_unit_code
from shelfspark.operators.titles import circulating_titles, title_metadata
from shelfspark.sources.catalog import Catalog

ITEM_COLUMNS = (
    "copy_id",
    "barcode",
    "biblio_id",
    "eans",
    "circ_modifier",
    "call_number",
    "copy_location",
    "library",
    "create_date",
    "status",
    "last_circ",
    "last_checkin",
    "last_due",
    "monthly_circs",
    "annual_circs",
    "all_circs",
    "fund",
)


def items_feed(
    catalog: Catalog,
    scope: Scope,
    run_date: date | None,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return every non-deleted eligible copy with its title, location, fund, and monthly, yearly and total usage.

    Loans and order lines are pre-aggregated to one row per copy, so both joins are one-to-one and share a single
    shuffle of the copies. Precomputed ``totals`` can be used instead of the loans, as in :func:`copy_usage`.
    """
    copies = eligible_copies(catalog, scope, excluded_modifiers, run_date).filter(
        "NOT deleted"
    )
    return (
        item_dimensions(
            catalog,
            copies.withColumn("create_date", copies["create_date"].cast("date")),
        )
        .join(copy_usage(catalog, run_date, totals), "copy_id", "left")
        .join(item_funds(catalog), "copy_id", "left")
        .withColumnsRenamed({"bib_id": "biblio_id", "location": "copy_location"})
        .select(*ITEM_COLUMNS)
    )


def transactions_feed(
    catalog: Catalog,
    scope: Scope,
    run_date: date | None,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    *,
    compat: bool = False,
) -> DataFrame:
    """Return eligible copies' loans, renewals, check-ins, deletions and status changes on the day before the run date.

    ``compat`` keeps the output consistent with files produced under the legacy rules: the daily feed omits events at
    exactly midnight, and the all-time feed emits a check-in for every loan and a deletion for every copy.
    """
    copies = eligible_copies(catalog, scope, excluded_modifiers, run_date)
    if run_date is None:
        # Events far outnumber copies over the full history, so join the titles to the copies first.
        events = item_events(catalog, unconditional=compat)
        enriched_events = salted_join(
            events, with_volume(copies, catalog), "copy_id", "inner", by="event_time"
        )
        return _as_transactions(catalog, enriched_events)
    events = item_events(catalog, _reporting_period(run_date, run_date))
    if compat:
        events = events.filter("event_time > date(event_time)")
    return _as_transactions(
        catalog, with_volume(lookup_join(events, copies, "copy_id", "inner"), catalog)
    )


def transactions_by_run_date(
    catalog: Catalog,
    scope: Scope,
    first: date,
    last: date,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Build the transactions feed for a range of run dates in one scan of the loans, adding a ``run_date`` column."""
    events = item_events(catalog, _reporting_period(first, last))
    copy_events = lookup_join(
        events,
        eligible_copies(catalog, scope, excluded_modifiers, last),
        "copy_id",
        "inner",
    )
    enriched_events = with_volume(
        copy_events.filter("date(create_date) <= date(event_time)"), catalog
    )
    return _as_transactions(catalog, enriched_events).selectExpr(
        "*", "date_add(transaction_date, 1) AS run_date"
    )


def holds_feed(
    catalog: Catalog,
    scope: Scope,
    run_date: date | None,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Count the holds waiting as of the run date, per title, hold type and pickup branch.

    Identical holds are pre-aggregated, which reduces a best-seller's queue to one row per branch before any join.
    """
    requests = scoped_holds(catalog, scope, run_date).selectExpr(
        "hold_type",
        "target",
        "pickup_lib",
        "if(hold_type = 'M', current_copy, NULL) AS current_copy",
    )
    hold_counts = summarise(requests, *requests.columns, holds="count(*)")
    holds = resolve_hold_titles(
        catalog,
        hold_counts,
        eligible_copies(catalog, scope, excluded_modifiers, run_date),
    )
    branch_holds = with_unit_code(holds, catalog, "pickup_lib", "holds_branch")
    return summarise(
        branch_holds, "bib_id", "hold_type", "holds_branch", hold_count="sum(holds)"
    ).selectExpr("bib_id AS biblio_id", "hold_type", "hold_count", "holds_branch")


def metarecords_feed(
    catalog: Catalog,
    scope: Scope,
    run_date: date | None,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Return all member titles of the metarecords (edition groups) that have a hold counted in the holds feed."""
    holds = scoped_holds(catalog, scope, run_date).filter("hold_type = 'M'")
    targets = holds.selectExpr(
        "target AS metarecord", "current_copy AS copy_id"
    ).distinct()
    copies = copies_with_title_id(
        catalog, eligible_copies(catalog, scope, excluded_modifiers, run_date)
    ).select("copy_id")
    valid_targets = targets.filter("copy_id IS NULL").unionByName(
        lookup_join(targets, copies, "copy_id", "left_semi")
    )
    members = catalog.bib_records.selectExpr("metarecord", "id AS biblio_id")
    return lookup_join(
        members,
        valid_targets.select("metarecord").distinct(),
        "metarecord",
        "left_semi",
    )


def orders_feed(catalog: Catalog, scope: Scope) -> DataFrame:
    """Count the copies on order by agencies in scope, per title and owning branch."""
    lines = scope.restrict(open_order_lines(catalog), "ordering_agency")
    counts = summarise(
        with_unit_code(lines, catalog, "owning_lib", "branch"),
        "bib_id",
        "branch",
        ordered="count(*)",
    )
    return counts.selectExpr("bib_id AS biblio_id", "ordered AS order_count", "branch")


def titles_feed(
    catalog: Catalog,
    scope: Scope,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Return catalogue metadata for every circulating title. The export caches this table."""
    titles = circulating_titles(catalog, scope, excluded_modifiers)
    return title_metadata(catalog, titles).withColumnRenamed("bib_id", "biblio_id")


def _reporting_period(first_run: date, last_run: date) -> Period:
    return Period.between(first_run - timedelta(days=1), last_run - timedelta(days=1))


def _as_transactions(catalog: Catalog, copy_events: DataFrame) -> DataFrame:
    return with_unit_code(
        copy_events, catalog, "unit", "transaction_branch"
    ).selectExpr(
        "copy_id",
        "barcode",
        "bib_id AS biblio_id",
        "event AS transaction_type",
        "date(event_time) AS transaction_date",
        "transaction_branch",
        "due_date",
    )
