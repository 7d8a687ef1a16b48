"""Entry points that write the monthly stock export as compressed files."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.feeds.stock import (
    NOTE_KEYWORD,
    stock_holds_feed,
    stock_items_feed,
    stock_records,
    stock_titles_feed,
)
from shelfspark.feeds.usage_summaries import current_totals
from shelfspark.functions.dates import parse_run_date
from shelfspark.operators.scope import require_org_scope
from shelfspark.operators.tables import union_all
from shelfspark.sinks.run_log import RunLog
from shelfspark.sinks.tagged_feed import (
    BLANK,
    day,
    number_field,
    build_tagged_line,
    text,
)
from shelfspark.sinks.text_files import validate_filename_part, write_file
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise, materialise_with_metrics

HEADER, TITLES, ITEMS, TRAILER = 1, 2, 3, 4

# The downstream consumer's record layouts. In an item record, 'HOLD' means a holding, not a patron's hold request.
HEADER_RECORD = (
    text("'HEADER'"),
    text("'DAT'"),
    day("extracted"),
    text("code"),
    BLANK,
    BLANK,
    text("'USA'"),
)
TITLE_RECORD = (
    text("'BIB'"),
    number_field("bib_id"),
    text("code"),
    text("isbn"),
    text("title"),
    text("author"),
    text("edition"),
    text("pub_year"),
    text("publisher"),
    number_field("price_cents"),
    text("item_type"),
    text("class_number"),
    day("extracted"),
)
ITEM_RECORD = (
    text("'HOLD'"),
    number_field("bib_id"),
    text("code"),
    text("branch"),
    text("last_loan_branch"),
    text("barcode"),
    day("last_use"),
    number_field("checkouts"),
    number_field("renewals"),
    text("status"),
    day("date_added"),
    number_field("price_cents"),
    BLANK,
    text("floating"),
    BLANK,
    BLANK,
    text("note"),
    day("extracted"),
    text("location"),
    BLANK,
    text("call_number"),
    BLANK,
    BLANK,
    BLANK,
    text("isbn"),
)
TRAILER_RECORD = (text("'TRAILER'"), number_field("titles"), number_field("items"))
HOLD_RECORD = (
    number_field("bib_id"),
    text("branch"),
    text("isbns"),
    number_field("current_holds"),
    number_field("total_holds"),
    text("author"),
    text("title"),
    text("pubdate"),
    text("series"),
    text("series_volume"),
    text("format"),
    BLANK,
    BLANK,
)


def export_stock_bundle(
    catalog: Catalog,
    code: str,
    organisation: str | int,
    run_date: str | date,
    output: str,
    note_keyword: str = NOTE_KEYWORD,
    usage_folder: str | None = None,
) -> DataFrame:
    """Write ``<code><yyyyMMdd>.DAT.gz`` to ``output``: a header, titles and items sorted by id, and a count trailer.

    Row counts are collected while the records are staged, so the trailer matches the file's contents exactly. An
    existing file for that date is replaced only after the write completes. Returns ``(section, record_id, line)`` rows.
    If ``usage_folder`` is set, item usage is read from the monthly summaries stored there.
    """
    spark = catalog.spark
    extract_date = parse_run_date(run_date)
    file_name = (
        f"{validate_filename_part(code, 'library code')}{extract_date:%Y%m%d}.DAT.gz"
    )
    scope = require_org_scope(catalog, organisation)

    def format_records(
        df: DataFrame, section: int, id_expr: str, layout: Sequence[str]
    ) -> DataFrame:
        enriched = df.withColumns(
            {"code": F.lit(code), "extracted": F.lit(extract_date)}
        )
        return enriched.select(
            F.expr(f"{section} AS section"),
            F.expr(f"{id_expr} AS record_id"),
            build_tagged_line(layout),
        )

    with RunLog(
        spark, f"{output}/run_log", f"stock export {organisation} {extract_date}"
    ) as log:
        parsed = materialise(stock_records(catalog), "stock-titles")
        titles = format_records(
            stock_titles_feed(catalog, scope, parsed), TITLES, "bib_id", TITLE_RECORD
        )
        usage = current_totals(catalog, usage_folder)
        items = format_records(
            stock_items_feed(catalog, scope, note_keyword, parsed, usage),
            ITEMS,
            "copy_id",
            ITEM_RECORD,
        )
        body, counts = materialise_with_metrics(
            titles.unionByName(items),
            "stock-records",
            titles=f"count_if(section = {TITLES})",
            items=f"count_if(section = {ITEMS})",
        )
        totals = spark.range(1, numPartitions=1).withColumns(
            {name: F.lit(count) for name, count in counts.items()}
        )
        bundle = union_all(
            [
                format_records(totals, HEADER, "0L", HEADER_RECORD),
                body,
                format_records(totals, TRAILER, "0L", TRAILER_RECORD),
            ]
        )
        write_file(
            bundle.orderBy("section", "record_id"),
            f"{output}/{file_name}",
            compression="gzip",
        )
        log.append(
            "wrote", f"{file_name}: {counts['titles']} titles, {counts['items']} items"
        )
    return bundle


def export_stock_holds(
    catalog: Catalog,
    code: str,
    organisation: str | int,
    run_date: str | date,
    output: str,
) -> DataFrame:
    """Write ``Holds-<code><yyyyMMdd>.csv.gz`` to ``output``, overwriting any existing file, and log the record count.

    Returns the rows of the stock holds feed, each with the ``line`` that was written for it.
    """
    extract_date = parse_run_date(run_date)
    file_name = f"Holds-{validate_filename_part(code, 'library code')}{extract_date:%Y%m%d}.csv.gz"
    scope = require_org_scope(catalog, organisation)
    with RunLog(
        catalog.spark,
        f"{output}/run_log",
        f"stock holds export {organisation} {extract_date}",
    ) as log:
        rendered = stock_holds_feed(catalog, scope).select(
            "*", build_tagged_line(HOLD_RECORD)
        )
        records, counts = materialise_with_metrics(
            rendered, "stock-holds", records="count(*)"
        )
        write_file(records, f"{output}/{file_name}", compression="gzip")
        log.append("wrote", f"{file_name}: {counts['records']} records")
    return records
