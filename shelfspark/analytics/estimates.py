"""Approximate dashboard metrics that trade a bounded error for lower compute cost."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.copies import copies_with_title_id
from shelfspark.operators.loans import all_loans
from shelfspark.operators.skew import top_n_per_group
from shelfspark.operators.tables import summarise, summarise_monthly
from shelfspark.sources.catalog import Catalog

# HyperLogLog sketches with 2^13 buckets: 4 kB each, for a standard error of about 1.1 percent.
SKETCH_BITS = 13
# A percentile's rank error is at most the row count divided by this value.
PERCENTILE_ACCURACY = 1000
# Sentinel title id shared by all uncatalogued copies.
UNCATALOGUED_TITLE = -1


def approx_active_borrowers(catalog: Catalog) -> DataFrame:
    """Count loans and approximate distinct borrowers per library and month. A null library or month marks a total.

    Loans are scanned once to build a sketch per library and month; totals are computed by merging the sketches.
    """
    loans = catalog.circulations.filter(
        "usr IS NOT NULL AND circ_lib IS NOT NULL AND xact_start IS NOT NULL"
    )
    monthly_sketches = summarise_monthly(
        loans,
        "xact_start",
        "circ_lib",
        "month",
        loans="count(*)",
        sketch=f"hll_sketch_agg(usr, {SKETCH_BITS})",
    )
    return monthly_sketches.cube("circ_lib", "month").agg(
        F.expr("sum(loans) AS loan_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS borrowers"),
    )


def approx_hold_wait_percentiles(catalog: Catalog) -> DataFrame:
    """Estimate the p50, p90 and p99 wait from hold request to capture per pickup library, in seconds."""
    captured_holds = catalog.hold_requests.filter(
        "pickup_lib IS NOT NULL AND capture_time >= request_time"
    )
    wait_seconds = "bigint(capture_time - request_time)"
    percentiles = f"percentile_approx({wait_seconds}, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})"
    return summarise(
        captured_holds, "pickup_lib", hold_count="count(*)", waits=percentiles
    ).selectExpr(
        "pickup_lib",
        "hold_count",
        "waits[0] AS p50_seconds",
        "waits[1] AS p90_seconds",
        "waits[2] AS p99_seconds",
    )


def most_lent_titles(catalog: Catalog, count: int = 100) -> DataFrame:
    """Return the top ``count`` titles by loans per year, with that year's total across all catalogued titles.

    ``loan_estimate`` is exact: loans must be aggregated per copy anyway to join them to titles, and summing those
    counts is cheaper than building a frequent-items sketch over the joined loans.
    """
    loans = (
        all_loans(catalog)
        .filter("xact_start IS NOT NULL")
        .selectExpr("year(xact_start) AS year", "copy_id")
    )
    copies = copies_with_title_id(catalog).filter(f"bib_id <> {UNCATALOGUED_TITLE}")
    per_copy = summarise(loans, "year", "copy_id", loans="count(*)").join(
        copies, "copy_id"
    )
    titles = summarise(per_copy, "year", "bib_id", loan_estimate="sum(loans)")
    top_titles = top_n_per_group(
        titles,
        "year",
        [F.desc("loan_estimate"), F.asc("bib_id")],
        count,
        unique_key="bib_id",
    )
    totals = summarise(titles, "year", year_loans="sum(loan_estimate)")
    return top_titles.join(totals, "year").select(
        "year", "place", "bib_id", "loan_estimate", "year_loans"
    )
