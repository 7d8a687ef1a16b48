"""Collection listings and counts. A copy is attributed to the library that owns its volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import Period
from shelfspark.operators.copies import (
    UNCATALOGUED_VOLUME,
    all_copies,
    all_volumes,
    aggregate_by_volume,
    with_volume,
)
from shelfspark.operators.loans import live_loans
from shelfspark.operators.skew import JoinChain, lookup_join, top_n_per_group
from shelfspark.operators.tables import (
    Ids,
    Names,
    filter_by_libraries,
    filter_by_values,
    distinct_sorted,
    summarise,
    with_code_name,
)
from shelfspark.operators.titles import display_records
from shelfspark.reports.categories import category_counts
from shelfspark.sources.catalog import Catalog

_HAS_MODIFIER = "circ_modifier <> ''"


def inventory_detailed(
    catalog: Catalog,
    labels: tuple[str, str],
    libraries: Ids = None,
    locations: Ids = None,
) -> DataFrame:
    """List items in a call number range with full title details, in shelf order, for stocktaking."""
    columns = (
        "location",
        "label",
        "tcn_value",
        "title",
        "author",
        "isbn",
        "pubdate",
        "publisher",
        "barcode",
    )
    return _list_inventory(catalog, labels, libraries, locations, *columns)


def inventory_brief(
    catalog: Catalog,
    labels: tuple[str, str],
    libraries: Ids = None,
    locations: Ids = None,
) -> DataFrame:
    """List items for stocktaking with only their location, call number, title and barcode."""
    return _list_inventory(
        catalog, labels, libraries, locations, "location", "label", "title", "barcode"
    )


def precat_items(catalog: Catalog, libraries: Ids = None) -> DataFrame:
    """List uncatalogued items lent by the given libraries, returned or not, so that they can be catalogued."""
    loaned_copy_ids = (
        filter_by_libraries(live_loans(catalog), catalog, "circ_lib", libraries)
        .select("copy_id")
        .distinct()
    )
    items = (
        all_copies(catalog)
        .filter(f"volume_id = {UNCATALOGUED_VOLUME}")
        .join(loaned_copy_ids, "copy_id")
    )
    return items.select("dummy_title", "dummy_author", "barcode").distinct()


def titles_by_modifier_and_type(
    catalog: Catalog,
    libraries: Ids = None,
    modifiers: Names = None,
    item_types: Names = None,
) -> DataFrame:
    """List titles, call numbers and shelving locations by circulation modifier and physical item type."""
    copies = with_code_name(
        _items_by_modifier_and_type(catalog, libraries, modifiers, item_types),
        catalog,
        "location",
        "left",
    )
    return copies.select(
        "modifier", "item_type", "label", "title", "location"
    ).distinct()


def titles_by_modifier(
    catalog: Catalog, libraries: Ids = None, modifiers: Names = None
) -> DataFrame:
    """List titles and call numbers, sorted by circulation modifier."""
    return distinct_sorted(
        _items_by_modifier_and_type(catalog, libraries, modifiers, None),
        "modifier",
        "label",
        "title",
    )


def titles_by_item_type(
    catalog: Catalog,
    libraries: Ids = None,
    modifiers: Names = None,
    item_types: Names = None,
) -> DataFrame:
    """List titles, call numbers and locations, sorted by item type, for copies with a type and a known location."""
    items_with_type = _items_by_modifier_and_type(
        catalog, libraries, modifiers, item_types
    ).filter("item_type IS NOT NULL")
    return distinct_sorted(
        with_code_name(items_with_type, catalog, "location"),
        "item_type",
        "label",
        "title",
        "location",
    )


def titles_deleted(catalog: Catalog, period: Period) -> DataFrame:
    """List titles deleted from the catalogue in the period."""
    deleted_records = catalog.bib_records.filter("deleted AND NOT active").filter(
        period.covers("edit_date")
    )
    return deleted_records.selectExpr(
        "simple_record.title",
        "simple_record.author",
        "simple_record.pubdate",
        "array_join(simple_record.isbn, ',') AS isbn",
        "tcn_source",
        "tcn_value",
    ).distinct()


def items_by_status(
    catalog: Catalog, statuses: Ids, libraries: Ids = None
) -> DataFrame:
    """List items with the given statuses, such as missing or damaged, by library."""
    copies = with_code_name(
        filter_by_values(all_copies(catalog), status_id=statuses), catalog, "status"
    )
    items = _join_display_records(
        catalog, _owned_copies_chain(catalog, copies, libraries)
    )
    return items.select("library", "status", "label", "title", "barcode").distinct()


def items_added(catalog: Catalog, period: Period, libraries: Ids = None) -> DataFrame:
    """List non-deleted items added in the period, sorted by library and call number."""
    items = _join_display_records(
        catalog,
        _owned_copies_chain(
            catalog, _copies_added_in_period(catalog, period), libraries
        ),
    )
    return distinct_sorted(items, "library", "label", "title", "barcode")


def item_counts_by_modifier_location(
    catalog: Catalog,
    period: Period,
    libraries: Ids = None,
    modifiers: Names = None,
    locations: Ids = None,
) -> DataFrame:
    """Count items added in the period per library, circulation modifier and shelving location."""
    copies = filter_by_values(
        _copies_added_in_period(catalog, period).filter(_HAS_MODIFIER),
        circ_modifier=modifiers,
        location_id=locations,
    )
    copy_counts = summarise(
        copies, "volume_id", "circ_modifier", "location_id", copies="count(*)"
    )
    items = _owned_copies(
        catalog, with_code_name(copy_counts, catalog, "location"), libraries
    )
    counts = summarise(
        items, "library", "circ_modifier", "location", copy_count="sum(copies)"
    )
    return counts.withColumnRenamed("circ_modifier", "modifier")


def item_counts_by_stat_cat(
    catalog: Catalog, period: Period, libraries: Ids = None, categories: Names = None
) -> DataFrame:
    """Count items added in the period per library and statistical category entry."""
    return category_counts(
        catalog,
        _owned_copies(catalog, _copies_added_in_period(catalog, period), libraries),
        "copy_stat_entry",
        categories,
    )


def item_counts_by_library(
    catalog: Catalog, period: Period, libraries: Ids = None
) -> DataFrame:
    """Count each library's current items, items added in the period and items on volumes deleted in the period."""
    volumes = aggregate_by_volume(
        catalog,
        all_copies(catalog).withColumn("created", period.covers("create_date")),
        copies="count(*)",
        held="count_if(NOT deleted)",
        added="count_if(created AND NOT deleted)",
    )
    return summarise(
        filter_by_libraries(volumes, catalog, "owning_lib", libraries).withColumn(
            "edited", period.covers("volume_edit_date")
        ),
        "library",
        copy_count="sum(held)",
        added_count="sum(added)",
        deleted_count="sum(if(volume_deleted AND edited, copies, 0))",
    )


def title_counts(catalog: Catalog, libraries: Ids = None) -> DataFrame:
    """Count active titles and their volumes per library."""
    volumes = filter_by_libraries(
        all_volumes(catalog), catalog, "owning_lib", libraries
    )
    active_bib_ids = catalog.bib_records.filter("active AND NOT deleted").selectExpr(
        "id AS bib_id"
    )
    titles = summarise(volumes, "library", "bib_id", volumes="count(*)").join(
        active_bib_ids, "bib_id"
    )
    return summarise(
        titles, "library", volume_count="sum(volumes)", title_count="count(*)"
    )


def newest_titles(
    catalog: Catalog, locations: Ids = None, count: int = 10
) -> DataFrame:
    """List the titles of the newest ``count`` copies across the given shelving locations or the whole collection.

    ``newest_rank`` is the rank of a title's newest copy. Every copy of a title counts towards the limit.
    """
    copies = filter_by_values(
        all_copies(catalog), location_id=locations or None
    ).filter("NOT deleted AND create_date IS NOT NULL")
    return _rank_newest_titles(
        catalog, copies.selectExpr("*", "'' AS location"), count
    ).drop("location")


def newest_titles_by_location(
    catalog: Catalog, locations: Ids = None, count: int = 10
) -> DataFrame:
    """Like :func:`newest_titles`, but ranked separately for each shelving location name."""
    copies = filter_by_values(
        all_copies(catalog), location_id=locations or None
    ).filter("NOT deleted AND create_date IS NOT NULL")
    return _rank_newest_titles(
        catalog,
        with_code_name(copies, catalog, "location").filter("location IS NOT NULL"),
        count,
    )


def _rank_newest_titles(catalog: Catalog, copies: DataFrame, count: int) -> DataFrame:
    newest_copies = top_n_per_group(
        copies,
        "location",
        [F.desc("create_date"), F.desc("copy_id")],
        count,
        unique_key="copy_id",
    )
    titles = with_volume(newest_copies, catalog, "inner").filter("bib_id IS NOT NULL")
    return summarise(titles, "location", "bib_id", newest_rank="min(place)")


def _copies_added_in_period(catalog: Catalog, period: Period) -> DataFrame:
    return (
        all_copies(catalog).filter("NOT deleted").filter(period.covers("create_date"))
    )


def _owned_volumes(catalog: Catalog, libraries: Ids) -> DataFrame:
    return filter_by_libraries(all_volumes(catalog), catalog, "owning_lib", libraries)


def _owned_copies(catalog: Catalog, copies: DataFrame, libraries: Ids) -> DataFrame:
    return lookup_join(copies, _owned_volumes(catalog, libraries), "volume_id", "inner")


def _owned_copies_chain(
    catalog: Catalog, copies: DataFrame, libraries: Ids, by: str = "copy_id"
) -> JoinChain:
    """Join copies to the volumes owned by the given libraries. ``by`` is the unique key of ``copies``."""
    return JoinChain(copies, by).join(
        _owned_volumes(catalog, libraries), "volume_id", "inner"
    )


def _join_display_records(catalog: Catalog, join_chain: JoinChain) -> DataFrame:
    return join_chain.join(display_records(catalog), "bib_id").rows


def _list_inventory(
    catalog: Catalog,
    labels: tuple[str, str],
    libraries: Ids,
    locations: Ids,
    *columns: str,
) -> DataFrame:
    """Return ``columns`` for the items in a call number range, deduplicated and sorted.

    Barcodes make nearly all rows unique, unless many copies under one call number share a barcode or have none.
    """
    key_columns = ("location", "label", "barcode")

    def filter_by_label_range(items: DataFrame) -> DataFrame:
        return items.filter(F.col("label").between(*labels)).select(
            "copy_id", "bib_id", *key_columns
        )

    copies = with_code_name(
        filter_by_values(all_copies(catalog), location_id=locations),
        catalog,
        "location",
    )
    join_chain = (
        _owned_copies_chain(catalog, copies, libraries)
        .transform(filter_by_label_range)
        .with_stored_sample()
    )
    return distinct_sorted(
        _join_display_records(catalog, join_chain),
        *columns,
        few_repeats=not join_chain.is_uneven(*key_columns),
    )


def _items_by_modifier_and_type(
    catalog: Catalog, libraries: Ids, modifiers: Names, item_types: Names
) -> DataFrame:
    copies = filter_by_values(
        all_copies(catalog).filter(_HAS_MODIFIER), circ_modifier=modifiers
    )
    copy_groups = copies.select("volume_id", "circ_modifier", "location_id").distinct()
    items = _join_display_records(
        catalog,
        _owned_copies_chain(
            catalog, copy_groups, libraries, by="volume_id, circ_modifier, location_id"
        ),
    )
    return filter_by_values(items, item_type=item_types).withColumnRenamed(
        "circ_modifier", "modifier"
    )
