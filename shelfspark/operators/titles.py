"""Select an organisation's titles and extract metadata from their catalogue records.

Each record is parsed once. Jobs that need few titles filter the catalogue first. Jobs that need most titles parse in
the scan stage, so that only the extracted columns are shuffled rather than the much larger raw records.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.isbn import clean_isbns
from shelfspark.functions.marc import all_subfields, first_subfield, marc_fields
from shelfspark.functions.numbers import cents
from shelfspark.functions.text import normalise_heading, parse_price, year_digits
from shelfspark.operators.copies import (
    DEFAULT_EXCLUDED_MODIFIERS,
    all_copies,
    all_volumes,
    eligible_copies,
    distinct_title_ids,
)
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import JoinChain, lookup_join
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.sizes import broadcast_if_small, spread


def circulating_titles(
    catalog: Catalog,
    scope: Scope,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Return the distinct title ids of non-deleted eligible copies, even if the title is deleted or unknown."""
    return distinct_title_ids(
        catalog,
        eligible_copies(catalog, scope, excluded_modifiers).filter("NOT deleted"),
    )


def owned_titles(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return the distinct title ids of non-deleted volumes owned in scope, with or without copies."""
    volumes = scope.restrict(all_volumes(catalog), "owning_lib").filter(
        "NOT volume_deleted AND bib_id IS NOT NULL"
    )
    return volumes.select("bib_id").distinct()


def display_records(catalog: Catalog) -> DataFrame:
    """Return each title's public catalogue display fields, with comma-separated ISBNs."""
    return catalog.bib_records.selectExpr(
        "id AS bib_id",
        "simple_record.title",
        "simple_record.author",
        "simple_record.publisher",
        "simple_record.pubdate",
        "array_join(simple_record.isbn, ',') AS isbn",
        "tcn_value",
        "item_type",
        "item_lang AS language",
    )


def with_title(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the display record of the title in ``bib_id``, or nulls if it is unknown."""
    return lookup_join(rows, display_records(catalog), "bib_id")


def with_item(chain: JoinChain, catalog: Catalog) -> JoinChain:
    """Left join the ``copy_barcode``, volume and display record of the copy in ``copy_id``."""
    copies = all_copies(catalog).selectExpr(
        "copy_id", "barcode AS copy_barcode", "volume_id"
    )
    with_volumes = chain.join(copies, "copy_id").join(all_volumes(catalog), "volume_id")
    return with_volumes.join(display_records(catalog), "bib_id")


def parsed_records(catalog: Catalog, titles: DataFrame | None = None) -> DataFrame:
    """Return the records whose ``bib_id`` is in ``titles`` (all by default), with their parsed MARC as ``fields``."""
    records = spread(catalog.bib_records, "id").withColumnRenamed("id", "bib_id")
    if titles is not None:
        records = records.join(titles.select("bib_id"), "bib_id", "left_semi")
    return records.withColumn("fields", marc_fields("marc"))


def search_formats() -> Column:
    """Return a title's formats (book, large print, etc.), sorted and comma-separated, or null if it has none."""
    formats = (
        "array_compact(filter(attrs, entry -> entry.attr = 'search_format').value)"
    )
    return F.expr(
        f"if(size({formats}) > 0, array_join(sort_array({formats}), ','), NULL)"
    )


def title_metadata(
    catalog: Catalog, titles: DataFrame, *, few: bool = False
) -> DataFrame:
    """Extract metadata for each title, using all occurrences of each MARC field.

    Titles with a missing or malformed record are kept, with empty strings in the MARC-derived columns.
    Set ``few`` when ``titles`` is materialised and covers a small part of the catalogue.
    """

    def concat_subfields(tags: Sequence[str], code: str) -> Column:
        return F.concat_ws(" ", all_subfields("fields", tags, code))

    metadata = parsed_records(
        catalog, broadcast_if_small(titles) if few else None
    ).select(
        "bib_id",
        F.expr("array_join(simple_record.isbn, ',') AS eans"),
        search_formats().alias("material_type"),
        F.trim(
            F.concat_ws(" ", *(concat_subfields(["245"], code) for code in "abp"))
        ).alias("title"),
        "simple_record.author",
        concat_subfields(["490"], "a").alias("series"),
        concat_subfields(["260", "264"], "c").alias("pub_date"),
        concat_subfields(["260", "264"], "b").alias("publisher_supplier"),
        concat_subfields(["020", "024"], "c").alias("price"),
    )
    return (
        titles.select("bib_id")
        .join(metadata, "bib_id", "left")
        .fillna("", ["title", "series", "pub_date", "publisher_supplier", "price"])
    )


def with_headings(records: DataFrame) -> DataFrame:
    """Add the full title, publication year and normalised headings (from each tag's first field) to parsed records."""

    def extract_heading(tags: Sequence[str], code: str, max_length: int) -> Column:
        text = first_subfield("fields", tags, code)
        return F.substring(
            normalise_heading(text, keep_first_comma=code == "a"), 1, max_length
        )

    main_titles = F.transform(
        all_subfields("fields", ["245"], "a"), lambda text: F.concat(text, F.lit(": "))
    )
    title_parts = F.concat(
        main_titles, *(all_subfields("fields", ["245"], code) for code in "bnp")
    )
    return records.withColumn("title_parts", title_parts).withColumns(
        {
            "title": F.expr(
                "if(size(title_parts) > 0, array_join(title_parts, ' '), NULL)"
            ),
            "edition": extract_heading(["250"], "a", 20),
            "pub_year": year_digits(first_subfield("fields", ["260"], "c")),
            "publisher": extract_heading(["260"], "b", 100),
            "class_number": extract_heading(["082"], "a", 20),
            "series": extract_heading(["490", "440"], "a", 100),
            "series_volume": extract_heading(["490", "440"], "v", 20),
        }
    )


def title_headings(catalog: Catalog) -> DataFrame:
    """Return the title, year and normalised headings of every catalogue record. Missing values are null."""
    return with_headings(parsed_records(catalog)).select(
        "bib_id",
        "title",
        "edition",
        "pub_year",
        "publisher",
        "class_number",
        "series",
        "series_volume",
    )


def clean_title_isbns(records: DataFrame) -> DataFrame:
    """Return the distinct 13-character ISBNs of each ``bib_records`` row, separated by ``;``."""
    return records.select(
        F.expr("id AS bib_id"),
        F.array_join(clean_isbns("simple_record.isbn"), ";").alias("isbns"),
    )


def list_price_cents() -> Column:
    """Return the list price in cents from a parsed record's first ISBN field (MARC 020 $c)."""
    return cents(parse_price(first_subfield("fields", ["020"], "c")))


def priced_titles(catalog: Catalog) -> DataFrame:
    """Return each title's first ``isbn`` and ``title_cents``, the fallback price for its copies, in a single scan."""
    isbn = F.expr("get(simple_record.isbn, 0) AS isbn")
    return parsed_records(catalog).select(
        "bib_id", isbn, list_price_cents().alias("title_cents")
    )


def item_prices(catalog: Catalog) -> DataFrame:
    """Return each copy's price in cents, falling back to its title's list price."""
    copies = JoinChain(all_copies(catalog), by="copy_id").join(
        all_volumes(catalog), "volume_id"
    )
    return copies.join(priced_titles(catalog), "bib_id").rows.select(
        "copy_id",
        F.coalesce(cents("price"), "title_cents").alias("price_cents"),
        F.expr(
            "CASE WHEN price IS NOT NULL THEN 'copy' WHEN title_cents IS NOT NULL THEN 'title' END AS price_source"
        ),
    )
