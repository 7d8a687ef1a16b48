"""Item, title and hold demand feeds for the monthly stock export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numbers import cents
from shelfspark.operators.copies import (
    all_copies,
    call_number_labels,
    first_matching_note,
    title_item_types,
)
from shelfspark.operators.holds import title_hold_demand
from shelfspark.operators.loans import with_lifetime_usage
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import with_code_name, with_unit_code
from shelfspark.operators.titles import (
    list_price_cents,
    owned_titles,
    parsed_records,
    priced_titles,
    with_headings,
)
from shelfspark.sources.catalog import Catalog

# Staff flag a note for export by including this keyword in the note's title.
NOTE_KEYWORD = "stockfeed"
# Field widths in the downstream consumer's record layout.
NOTE_WIDTH = 100
AUTHOR_WIDTH = 50


def stock_records(catalog: Catalog) -> DataFrame:
    """Extract the catalogue fields used by the item and title feeds. Materialise once when exporting both."""
    return with_headings(parsed_records(catalog)).select(
        *(
            "bib_id",
            "deleted",
            "title",
            "edition",
            "pub_year",
            "publisher",
            "class_number",
        ),
        F.expr("get(simple_record.isbn, 0) AS isbn"),
        F.expr(f"left(simple_record.author, {AUTHOR_WIDTH}) AS author"),
        list_price_cents().alias("title_cents"),
    )


def stock_items_feed(
    catalog: Catalog,
    scope: Scope,
    note_keyword: str = NOTE_KEYWORD,
    records: DataFrame | None = None,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return non-deleted copies in scope, circulating or not, with price, last use, lifetime usage and call number.

    Pass the materialised result of :func:`stock_records` as ``records`` to avoid parsing the catalogue again. Pass
    ``totals`` to use pre-aggregated totals instead of raw loans, as in :func:`with_lifetime_usage`.
    """
    titles = (
        priced_titles(catalog)
        if records is None
        else records.select("bib_id", "isbn", "title_cents")
    )
    copies = scope.restrict(all_copies(catalog), "circ_lib").filter("NOT deleted")
    volumes = lookup_join(
        call_number_labels(catalog, trim_parts=True), titles, "bib_id"
    )
    copies_with_notes = copies.withColumn(
        "note", F.substring(first_matching_note(note_keyword), 1, NOTE_WIDTH)
    )
    enriched = with_code_name(
        with_unit_code(copies_with_notes, catalog, "circ_lib", "branch"),
        catalog,
        "location",
        "left",
    )
    return with_lifetime_usage(
        lookup_join(enriched, volumes, "volume_id"), catalog, totals
    ).select(
        "copy_id",
        "bib_id",
        "branch",
        "last_loan_branch",
        "barcode",
        "last_use",
        "checkouts",
        "renewals",
        F.expr("status_id AS status"),
        F.expr("date(create_date) AS date_added"),
        F.coalesce(cents("price"), "title_cents").alias("price_cents"),
        F.expr("if(floating > 0, 'Y', NULL) AS floating"),
        "note",
        "location",
        "call_number",
        "isbn",
    )


def stock_titles_feed(
    catalog: Catalog, scope: Scope, records: DataFrame | None = None
) -> DataFrame:
    """Return non-deleted titles owned in scope, with their first ISBN, headings, year, list price and item type.

    Pass the materialised result of :func:`stock_records` as ``records`` to avoid parsing the catalogue again.
    """
    active_records = (stock_records(catalog) if records is None else records).filter(
        "NOT deleted"
    )
    return (
        active_records.join(owned_titles(catalog, scope), "bib_id")
        .join(title_item_types(catalog, scope, live_only=True), "bib_id", "left")
        .selectExpr(
            "bib_id",
            "isbn",
            "title",
            "author",
            "edition",
            "pub_year",
            "publisher",
            "title_cents AS price_cents",
            "item_type",
            "class_number",
        )
    )


def stock_holds_feed(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return current and total title hold counts per pickup branch, with title metadata for purchasing."""
    demand = title_hold_demand(catalog, scope)
    titles = with_headings(parsed_records(catalog, demand)).selectExpr(
        "bib_id",
        "array_join(simple_record.isbn, ';') AS isbns",
        "simple_record.author",
        "simple_record.pubdate",
        "title",
        "series",
        "series_volume",
    )
    return (
        with_unit_code(demand, catalog, "pickup_lib", "branch")
        .join(titles, "bib_id", "left")
        .join(title_item_types(catalog, scope, live_only=False), "bib_id", "left")
        .selectExpr(
            "bib_id",
            "pickup_lib",
            "branch",
            "isbns",
            "current_holds",
            "total_holds",
            "author",
            "title",
            "pubdate",
            "series",
            "series_volume",
            "item_type AS format",
        )
    )
