"""Stock usage analytics: idle copies and loan renewal chains."""

from datetime import date

from pyspark.sql import DataFrame

from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import all_copies, aggregate_by_volume
from shelfspark.operators.graph import find_roots
from shelfspark.operators.loans import all_loans
from shelfspark.operators.skew import lookup_join, salted_join
from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog


def idle_stock_list(catalog: Catalog, unused_since: date) -> DataFrame:
    """List weeding candidates: circulating copies created before ``unused_since`` with no loan or in-house use since.

    ``other_copies`` is the number of other non-deleted copies of the title across the consortium.
    """
    cutoff = timestamp_literal(unused_since)
    loans = all_loans(catalog).selectExpr("copy_id", "xact_start AS used", "1 AS loans")
    in_house = catalog.action_events.filter("kind = 'in_house'").selectExpr(
        "copy_id", "event_time AS used", "0 AS loans"
    )
    usage = summarise(
        loans.unionByName(in_house), "copy_id", used="max(used)", loans="sum(loans)"
    )
    stock = all_copies(catalog).filter("NOT deleted")
    volumes = aggregate_by_volume(catalog, stock, copies="count(*)")
    holdings = lookup_join(
        volumes, summarise(volumes, "bib_id", title_copies="sum(copies)"), "bib_id"
    )
    idle_copies = (
        stock.filter(f"circulate AND create_date < {cutoff}")
        .join(usage, "copy_id", "left")
        .filter(f"used IS NULL OR used < {cutoff}")
    )
    return lookup_join(idle_copies, holdings, "volume_id").selectExpr(
        "copy_id",
        "bib_id",
        "circ_lib",
        "price",
        "date(used) AS last_use",
        "coalesce(loans, 0) + coalesce(legacy_circ_count, 0) AS lifetime_loans",
        "coalesce(title_copies - 1, 0) AS other_copies",
    )


def renewal_chains(catalog: Catalog) -> DataFrame:
    """Aggregate each initial checkout and all its direct and transitive renewals into one row.

    A renewal whose parent loan is missing starts its own chain. Loans that form a renewal cycle are excluded.
    """
    loans = catalog.circulations
    renewals = loans.filter("parent_circ IS NOT NULL")
    edges = salted_join(
        renewals,
        loans.selectExpr("id AS parent_circ"),
        "parent_circ",
        "left_semi",
        by="id",
    )
    roots = find_roots(
        edges.selectExpr("id AS node", "parent_circ AS parent")
    ).withColumnRenamed("node", "id")
    loans_with_root = (
        renewals.join(roots, "id", "left")
        .unionByName(loans.filter("parent_circ IS NULL"), allowMissingColumns=True)
        .selectExpr("*", "if(depth IS NULL, id, root) AS root_id")
    )
    return summarise(
        loans_with_root.filter("root_id IS NOT NULL"),
        "root_id",
        target_copy="max(if(id = root_id, target_copy, NULL))",
        loan_count="count(*)",
        depth="int(coalesce(max(depth), 0))",
        first_start="timestamp(min(xact_start))",
        last_due="timestamp(max(due_date))",
        is_open="any(checkin_time IS NULL)",
    )
