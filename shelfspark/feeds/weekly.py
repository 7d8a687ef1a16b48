"""Weekly export of branch details and per-branch lending activity."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import all_copies, copies_with_title_id
from shelfspark.operators.loans import live_loans
from shelfspark.operators.patrons import active_patron_counts
from shelfspark.operators.scope import Scope, holding_branches, require_org_scope
from shelfspark.operators.tables import summarise, union_all
from shelfspark.operators.titles import clean_title_isbns
from shelfspark.session import run_concurrently
from shelfspark.sinks.csv_feed import CsvDialect, write_listed_csv_feed
from shelfspark.sinks.run_log import RunLog
from shelfspark.sinks.text_files import validate_output_path, validate_filename_part
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.sizes import broadcast_if_small

ON_ORDER_STATUS = 9
WEEKLY_CSV = CsvDialect(
    line_end="\r\n", protected=("branch_name", "postal_code", "address")
)
# CSV headers expected by the downstream consumer.
BRANCH_HEADER = (
    "System_Code,Branch_Code,Branch_Name,Postal_Code,Address,User_Count,DateEnd"
)
LENDING_HEADER = "BranchCode,CatalogueKey,EAN_ISBN13,Loans,Renewals,Holds,Copies,CopiesOut,CopiesOnOrder,DateEnd"

_ACTIVITY = ("loans", "renewals", "holds", "copies_out")
_LENDING_COUNTS = (
    "loans",
    "renewals",
    "holds",
    "copies",
    "copies_out",
    "copies_on_order",
)


def with_address(branches: DataFrame, *, prefer_mailing: bool = False) -> DataFrame:
    """Add ``postal_code`` and a single-line ``address``, by default preferring a street address with a postcode.

    The postcode treats only the exact type ``MAILING`` as a mailing address, while the address matches any type
    containing "mailing", so the two can come from different addresses. ``address`` is null if any component is null.
    """

    def build_address_sql(is_mailing: str) -> str:
        preferences = [f"NOT {is_mailing}", is_mailing]
        predicates = [
            *(reversed(preferences) if prefer_mailing else preferences),
            "a.address_type IS NULL",
        ]
        ranked = ", ".join(
            f"filter(addresses, a -> a.post_code IS NOT NULL AND {predicate})"
            for predicate in predicates
        )
        return f"get(concat({ranked}), 0)"

    postal = build_address_sql("a.address_type = 'MAILING'")
    street = build_address_sql("a.address_type RLIKE '(?i)mailing'")
    return branches.selectExpr(
        "*", f"{postal}.post_code AS postal_code", f"{street} AS site"
    ).selectExpr(
        "* EXCEPT (site)",
        "concat(site.street1, ' ', site.street2, ';', site.city, ';', site.state) AS address",
    )


def branch_feed(
    catalog: Catalog, scope: Scope, run_time: datetime, *, prefer_mailing: bool = False
) -> DataFrame:
    """Return each stock-holding branch with its name, postcode, address and active patron count."""
    patrons = active_patron_counts(catalog).withColumnRenamed("home_ou", "branch_id")
    branches = with_address(
        holding_branches(catalog, scope), prefer_mailing=prefer_mailing
    )
    return branches.join(patrons, "branch_id", "left").select(
        "branch_id",
        F.lit(scope.organisation).alias("system_code"),
        "branch_code",
        "branch_name",
        "postal_code",
        "address",
        F.expr("coalesce(user_count, 0) AS user_count"),
        _date_end(run_time),
    )


def lending_feed(
    catalog: Catalog, scope: Scope, run_time: datetime, *, compat: bool = False
) -> DataFrame:
    """Count weekly loans and renewals, holds awaiting pickup, and copies owned, out and on order, by branch and title.

    Loans and holds are aggregated per copy before joining to avoid fan-out. ``compat`` reproduces the fan-out of legacy
    exports for continuity: each of a copy's non-zero counts is replaced by the product of those counts.
    """
    started_this_week = (
        f"xact_start > {timestamp_literal(run_time - timedelta(weeks=1))}"
    )
    is_checked_out = "checkin_time IS NULL AND xact_finish IS NULL"
    loans = summarise(
        live_loans(catalog).filter(f"{started_this_week} OR {is_checked_out}"),
        "copy_id",
        loans=f"count_if({started_this_week})",
        renewals=f"count_if({started_this_week} AND parent_circ IS NOT NULL)",
        copies_out=f"count_if({is_checked_out})",
    )
    shelf_holds = catalog.hold_requests.filter(
        "capture_time IS NOT NULL AND fulfillment_time IS NULL"
    )
    holds = summarise(shelf_holds, "current_copy", "pickup_lib", holds="count(*)").toDF(
        "copy_id", "branch_id", "holds"
    )
    branches = broadcast_if_small(
        holding_branches(catalog, scope).select("branch_id", "branch_code")
    )
    copies = (
        all_copies(catalog)
        .filter("NOT deleted")
        .withColumnRenamed("circ_lib", "branch_id")
    )
    per_copy = (
        copies_with_title_id(catalog, copies.join(branches, "branch_id"))
        .join(loans, "copy_id", "left")
        .join(holds, ["copy_id", "branch_id"], "left")
        .fillna(0, _ACTIVITY)
        .selectExpr(
            "*",
            "1 AS copies",
            f"int(status_id <=> {ON_ORDER_STATUS}) AS copies_on_order",
        )
    )
    fan_out = " * ".join(f"greatest({count_col}, 1)" for count_col in _ACTIVITY)
    agg_exprs = {
        name: f"sum(if({name} > 0, {fan_out}, 0))" if compat else f"sum({name})"
        for name in _LENDING_COUNTS
    }
    return (
        summarise(per_copy, "branch_id", "branch_code", "bib_id", **agg_exprs)
        .join(
            clean_title_isbns(catalog.bib_records.filter("simple_record IS NOT NULL")),
            "bib_id",
        )
        .select(
            "branch_id",
            "branch_code",
            "bib_id",
            "isbns",
            *_LENDING_COUNTS,
            _date_end(run_time),
        )
    )


def export_weekly(
    catalog: Catalog,
    organisations: Sequence[str],
    run_time: datetime,
    output: str,
    *,
    single_files: bool = False,
) -> DataFrame:
    """Write a branch file and a lending file per organisation to ``output``, overwriting files for the same date.

    Each organisation has its own log in that folder. Returns the written records as ``(file_name, is_header, line)``.
    """
    if isinstance(organisations, str) or not organisations:
        raise ValueError("a list of one or more organisations is required")
    scopes = [
        require_org_scope(catalog, validate_filename_part(name, "organisation"))
        for name in dict.fromkeys(organisations)
    ]
    return union_all(
        [
            _export_scope(catalog, scope, run_time, output, single_files)
            for scope in scopes
        ]
    )


def _export_scope(
    catalog: Catalog, scope: Scope, run_time: datetime, output: str, single_files: bool
) -> DataFrame:
    spark = catalog.spark
    feed_specs = {
        "BRANCHDATA": (branch_feed, BRANCH_HEADER),
        "LENDINGDATA": (lending_feed, LENDING_HEADER),
    }
    file_names = {
        prefix: f"{prefix}_{scope.organisation}_{run_time:%m%d%Y}.csv"
        for prefix in feed_specs
    }
    for file_name in file_names.values():
        validate_output_path(spark, f"{output}/{file_name}", single_file=single_files)
    with RunLog(
        spark,
        f"{output}/{scope.organisation}_export_log",
        f"weekly export {run_time:%Y-%m-%d}",
    ) as log:

        def write_feed(prefix: str) -> DataFrame:
            (build_feed, header), file_name = feed_specs[prefix], file_names[prefix]
            df = build_feed(catalog, scope, run_time).drop("branch_id")
            written = write_listed_csv_feed(
                df,
                f"{output}/{file_name}",
                header,
                WEEKLY_CSV,
                single_file=single_files,
            )
            log.append("wrote", file_name)
            return written

        return union_all(run_concurrently(spark, write_feed, list(feed_specs)))


def _date_end(run_time: datetime) -> Column:
    return F.expr(f"'{run_time:%m/%d/%Y}' AS date_end")
