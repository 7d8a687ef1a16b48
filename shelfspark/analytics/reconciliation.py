"""Reconciliation of unexpected counts: copies excluded from the feeds and double-counted loans."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import DEFAULT_EXCLUDED_MODIFIERS, all_copies
from shelfspark.operators.loans import all_loans
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import is_one_of, summarise, with_unit_code
from shelfspark.sources.catalog import Catalog


def feed_exclusions(
    catalog: Catalog,
    scope: Scope,
    run_date: date,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
) -> DataFrame:
    """Count each branch's copies by items feed outcome: ``exported`` or the first matching exclusion reason."""
    exclusion_rules = {
        "deleted": "deleted IS NOT FALSE",
        "not for loan": "circulate IS NOT TRUE",
        "shelf not for loan": "shelf_lends IS NOT TRUE",
        "loan class excluded": "excluded IS NOT FALSE OR circ_modifier IS NULL",
        "unknown status": "known_status IS NULL",
        "too new": f"(create_date < {timestamp_literal(run_date)}) IS NOT TRUE",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in exclusion_rules.items()
    )
    locations = catalog.codes("location").selectExpr(
        "id AS location_id", "circulate AS shelf_lends"
    )
    statuses = catalog.codes("status").selectExpr(
        "id AS status_id", "true AS known_status"
    )
    copies = (
        with_unit_code(
            scope.restrict(all_copies(catalog), "circ_lib"),
            catalog,
            "circ_lib",
            "branch",
        )
        .join(locations, "location_id", "left")
        .join(statuses, "status_id", "left")
        .withColumn("excluded", is_one_of("circ_modifier", excluded_modifiers))
        .selectExpr("branch", f"CASE {when_clauses} ELSE 'exported' END AS outcome")
    )
    return summarise(copies, "branch", "outcome", copy_count="count(*)")


def double_scans(catalog: Catalog) -> DataFrame:
    """Return duplicate loans (same copy, patron, library and start time) with the id of the original loan.

    Feeds and reports do not deduplicate these loans. The result shows which workstations inflate counts, and how much.
    """
    loans = all_loans(catalog).filter("copy_id IS NOT NULL AND xact_start IS NOT NULL")
    scans = loans.selectExpr(
        "*", "struct(copy_id, patron_id, circ_lib, xact_start) AS scan"
    )
    duplicate_keys = summarise(
        scans, "scan", first_loan_id="min(loan_id)", times="count(*)"
    ).filter("times > 1")
    return (
        salted_join(scans, duplicate_keys, "scan", "inner", by="loan_id")
        .filter("loan_id > first_loan_id")
        .selectExpr(
            "loan_id",
            "first_loan_id",
            "copy_id",
            "circ_lib",
            "workstation_id",
            "date(xact_start) AS day",
        )
    )
