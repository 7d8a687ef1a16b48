"""Filter, join and enrich copies and volumes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import timestamp_literal
from shelfspark.functions.text import case_insensitive_pattern
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import (
    is_one_of,
    summarise,
    with_code_name,
    with_unit_code,
)
from shelfspark.sources.catalog import Catalog

# Sentinel volume id for copies that were lent before being catalogued.
UNCATALOGUED_VOLUME = -1
# By default, feeds only exclude copies with an empty circulation modifier.
DEFAULT_EXCLUDED_MODIFIERS = ("",)


def all_copies(catalog: Catalog) -> DataFrame:
    """Return the copies table with the standard join key names."""
    return catalog.copies.withColumnsRenamed(
        {
            "id": "copy_id",
            "call_number": "volume_id",
            "location": "location_id",
            "status": "status_id",
        }
    )


def all_volumes(catalog: Catalog) -> DataFrame:
    """Return the volumes table with the standard join key names, aliasing columns that would collide with copies."""
    return catalog.call_numbers.selectExpr(
        "id AS volume_id",
        "record AS bib_id",
        "owning_lib",
        "label",
        "prefix AS prefix_id",
        "suffix AS suffix_id",
        "deleted AS volume_deleted",
        "edit_date AS volume_edit_date",
    )


def with_copy(
    df: DataFrame, catalog: Catalog, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given copy columns on ``copy_id``."""
    return lookup_join(
        df, all_copies(catalog).selectExpr("copy_id", *columns), "copy_id", how
    )


def with_volume(df: DataFrame, catalog: Catalog, how: str = "left") -> DataFrame:
    """Join the volume columns, including the title id, on ``volume_id``."""
    return lookup_join(df, all_volumes(catalog), "volume_id", how)


def copies_with_title_id(
    catalog: Catalog, copies: DataFrame | None = None
) -> DataFrame:
    """Join ``copies`` (default: all copies) to their volumes and keep those with a title id."""
    copies = all_copies(catalog) if copies is None else copies
    return with_volume(copies, catalog, "inner").filter("bib_id IS NOT NULL")


def aggregate_by_volume(
    catalog: Catalog, copies: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Compute the named SQL aggregates over each volume's copies and inner join the result to the volumes table.

    Pre-aggregating leaves one row per volume for the join, however many copies a volume has.
    """
    return summarise(copies, "volume_id", **aggregates).join(
        all_volumes(catalog), "volume_id"
    )


def distinct_title_ids(catalog: Catalog, copies: DataFrame) -> DataFrame:
    """Return the distinct title ids of the given copies."""
    return (
        aggregate_by_volume(catalog, copies)
        .filter("bib_id IS NOT NULL")
        .select("bib_id")
        .distinct()
    )


def eligible_copies(
    catalog: Catalog,
    scope: Scope,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    created_before: date | None = None,
) -> DataFrame:
    """Return the copies eligible for the collection feeds, including deleted ones, with their ``location`` name.

    A copy is eligible if its circulating library is in scope, both it and its location allow loans, and its circulation
    modifier is set and not excluded. ``excluded_modifiers`` replaces the default, so add ``""`` to exclude empty ones.
    """
    has_allowed_modifier = F.isnotnull("circ_modifier") & ~is_one_of(
        "circ_modifier", excluded_modifiers
    )
    copies = (
        scope.restrict(all_copies(catalog), "circ_lib")
        .filter("circulate")
        .filter(has_allowed_modifier)
    )
    if created_before is not None:
        copies = copies.filter(f"create_date < {timestamp_literal(created_before)}")
    locations = (
        catalog.codes("location")
        .filter("circulate")
        .selectExpr("id AS location_id", "name AS location")
    )
    return copies.join(locations, "location_id")


def with_holdability(catalog: Catalog) -> DataFrame:
    """Return all copies, marked ``holdable`` only if not deleted and the copy, location and status all allow holds."""
    copies = all_copies(catalog)
    for kind in ("location", "status"):
        codes = catalog.codes(kind).selectExpr(
            f"id AS {kind}_id", f"holdable AS {kind}_allows"
        )
        copies = copies.join(codes, f"{kind}_id", "left")
    return copies.withColumn(
        "holdable",
        F.expr("holdable AND NOT deleted AND location_allows AND status_allows"),
    )


def volume_stock_summary(catalog: Catalog) -> DataFrame:
    """Return every volume with its count of holdable ``copies`` and the maximum ``price`` across all its copies."""
    stock = summarise(
        with_holdability(catalog),
        "volume_id",
        copies="count_if(holdable)",
        price="max(price)",
    )
    return all_volumes(catalog).join(stock, "volume_id", "left").fillna(0, ["copies"])


def call_number_labels(catalog: Catalog, *, trim_parts: bool = False) -> DataFrame:
    """Return each volume's title id and full call number, concatenating its non-null prefix, label and suffix."""
    volumes = with_code_name(
        with_code_name(all_volumes(catalog), catalog, "prefix", "left"),
        catalog,
        "suffix",
        "left",
    )
    parts = (
        "trim(prefix), trim(label), trim(suffix)"
        if trim_parts
        else "prefix, label, suffix"
    )
    return volumes.selectExpr(
        "volume_id", "bib_id", f"trim(concat_ws(' ', {parts})) AS call_number"
    )


def item_dimensions(catalog: Catalog, copies: DataFrame) -> DataFrame:
    """Add ``status``, ``library``, ``call_number``, title id and ``eans``, dropping copies with an unknown status."""
    eans = catalog.bib_records.selectExpr(
        "id AS bib_id", "array_join(simple_record.isbn, ',') AS eans"
    )
    enriched = with_unit_code(
        with_code_name(copies, catalog, "status"), catalog, "circ_lib", "library"
    )
    return lookup_join(
        enriched, lookup_join(call_number_labels(catalog), eans, "bib_id"), "volume_id"
    )


def item_funds(catalog: Catalog) -> DataFrame:
    """Return the fund that paid for each copy, using the first known fund if the copy is on several order lines."""
    order_lines = catalog.acq_details.filter("copy_id IS NOT NULL").withColumnRenamed(
        "fund", "fund_id"
    )
    return summarise(
        with_code_name(order_lines, catalog, "fund"), "copy_id", fund="min_by(fund, id)"
    )


def open_order_lines(catalog: Catalog) -> DataFrame:
    """Return one row per copy that is on a purchase order and has not been received."""
    return catalog.acq_details.filter(
        "purchase_order IS NOT NULL AND state IN ('new', 'on-order')"
    )


def first_matching_note(keyword: str) -> Column:
    """Return the text of a copy's oldest note whose title contains ``keyword`` (case-insensitive)."""
    return F.get(
        F.filter(
            "notes", lambda note: note["title"].rlike(case_insensitive_pattern(keyword))
        ),
        0,
    )["value"]


def title_item_types(catalog: Catalog, scope: Scope, *, live_only: bool) -> DataFrame:
    """Return each title's item type: the circulation modifier of its in-scope copy with the lowest id."""
    copies = scope.restrict(all_copies(catalog), "circ_lib").filter(
        "NOT deleted" if live_only else "true"
    )
    volumes = aggregate_by_volume(
        catalog, copies, lowest="min(struct(copy_id, circ_modifier))"
    ).filter("bib_id IS NOT NULL")
    if live_only:
        volumes = volumes.filter("NOT volume_deleted")
    return summarise(volumes, "bib_id", item_type="min(lowest).circ_modifier")
