"""Counts by statistical category (locally defined tags on copies and patrons)."""

from pyspark.sql import DataFrame

from shelfspark.operators.tables import Names, filter_by_values, summarise
from shelfspark.sources.catalog import Catalog


def category_counts(
    catalog: Catalog, df: DataFrame, entry_kind: str, categories: Names
) -> DataFrame:
    """Count ``stat_cats`` tags per ``library`` for every code table entry of each category in use.

    ``entry_count`` is the number of tags matching the entry. ``category_count`` is the total for the category,
    including free-text tags that match no entry in the code table.
    """
    defined_entries = (
        catalog.codes(entry_kind).selectExpr("category", "name AS entry").distinct()
    )
    entries_by_category = summarise(
        defined_entries, "category", entries="collect_list(struct(entry)).entry"
    )
    tags = filter_by_values(
        df.selectExpr("library", "inline(stat_cats)"), category=categories
    ).join(entries_by_category, "category")
    # Map free text to null so that group cardinality is bounded by the size of the code table.
    normalised_tags = tags.selectExpr(
        "library", "category", "if(array_contains(entries, entry), entry, NULL) AS used"
    )
    return summarise(
        summarise(normalised_tags, "library", "category", "used", tags="count(*)").join(
            defined_entries, "category"
        ),
        "library",
        "category",
        "entry",
        category_count="sum(tags)",
        entry_count="sum(if(used = entry, tags, 0))",
    )
