"""Acquisition reports for titles with high hold-to-copy ratios."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.copies import (
    all_volumes,
    open_order_lines,
    volume_stock_summary,
    copies_with_title_id,
    with_holdability,
)
from shelfspark.operators.holds import (
    HOLD_COPY_RATIO_SQL,
    hold_copy_ratio,
    title_demand,
    unfilled_holds,
)
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.operators.titles import display_records
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise


def purchase_alerts(
    catalog: Catalog, min_ratio: float, labels: tuple[str, str]
) -> DataFrame:
    """List titles with at least ``min_ratio`` holds per copy, with prices, one row per call number in the range.

    ``label_price`` is the highest price paid for a copy under that call number; ``title_price`` is the highest
    across all of the title's call numbers.
    """
    hold_counts = summarise(unfilled_holds(catalog), "bib_id", hold_count="sum(holds)")
    stock_with_holds = lookup_join(
        volume_stock_summary(catalog), hold_counts, "bib_id", "inner"
    )
    # Only titles with holds remain. Both prices derive from this aggregate, so materialise it to avoid recomputation.
    stock_by_label = summarise(
        stock_with_holds,
        "bib_id",
        "hold_count",
        "label",
        copies="sum(copies)",
        label_price="max(price)",
    )
    label_totals = materialise(stock_by_label, "shelf-marks")
    title_totals = summarise(
        label_totals,
        "bib_id",
        "hold_count",
        copy_count="sum(copies)",
        title_price="max(label_price)",
    )
    titles = (
        title_totals.selectExpr("*", HOLD_COPY_RATIO_SQL)
        .filter(F.col("ratio") >= min_ratio)
        .join(display_records(catalog), "bib_id")
    )
    labels_in_range = label_totals.filter(F.col("label").between(*labels)).drop(
        "hold_count"
    )
    return lookup_join(labels_in_range, titles, "bib_id", "inner").select(
        "language",
        "label",
        "bib_id",
        "author",
        "title",
        "isbn",
        "publisher",
        "pubdate",
        "label_price",
        "title_price",
        "copy_count",
        "hold_count",
        "ratio",
    )


def popular_titles(catalog: Catalog, min_ratio: float) -> DataFrame:
    """List titles with at least ``min_ratio`` holds per copy, merging records with the same title, author and ratio."""
    volume_counts = summarise(all_volumes(catalog), "bib_id", volumes="count(*)")
    title_details = display_records(catalog).join(volume_counts, "bib_id", "left")
    titles = (
        hold_copy_ratio(catalog)
        .filter(F.col("ratio") >= min_ratio)
        .join(title_details, "bib_id", "left")
    )
    return summarise(
        titles,
        "title",
        "author",
        "ratio",
        record_count="count(*)",
        volume_count="coalesce(sum(volumes), 0)",
    ).select("title", "author", "record_count", "volume_count", "ratio")


def unmet_title_demand(catalog: Catalog, holds_per_copy: int = 2) -> DataFrame:
    """Calculate the copies to buy per title, and their cost, to meet the ``holds_per_copy`` target.

    Copies on order count towards the target unless they are already counted as holdable. The cost assumes the
    highest price paid for the title so far.
    """
    if holds_per_copy < 1:
        raise ValueError("the goal must be at least one hold per copy")
    order_line_counts = summarise(
        open_order_lines(catalog), "bib_id", "copy_id", lines="count(*)"
    )
    holdable_copies = copies_with_title_id(
        catalog, with_holdability(catalog).filter("holdable")
    )
    counted_copies = holdable_copies.selectExpr("bib_id", "copy_id", "true AS counted")
    on_order_counts = summarise(
        order_line_counts.join(counted_copies, ["bib_id", "copy_id"], "left"),
        "bib_id",
        on_order="sum(if(counted, 0, lines))",
    )
    required_copies_sql = (
        f"(hold_count + {holds_per_copy - 1:d}) div {holds_per_copy:d}"
    )
    return (
        title_demand(catalog)
        .join(catalog.bib_records.selectExpr("id AS bib_id"), "bib_id")
        .join(on_order_counts, "bib_id", "left")
        .fillna(0, ["on_order"])
        .selectExpr(
            "*", f"{required_copies_sql} - copy_count - on_order AS copies_to_buy"
        )
        .filter("copies_to_buy > 0")
        .selectExpr(
            "* EXCEPT (price)", "CAST(copies_to_buy * price AS decimal(18,2)) AS cost"
        )
    )
