"""Per-library aggregates: organisation hierarchy rollups and daily totals."""

from datetime import date

from pyspark.sql import DataFrame

from shelfspark.operators.copies import all_copies, all_volumes
from shelfspark.operators.holds import UNFILLED
from shelfspark.operators.scope import org_closure
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise, union_all
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small


def org_subtree_summary(catalog: Catalog) -> DataFrame:
    """Roll up stock, patron, loan and hold counts for each unit, including all its descendants.

    Facts are pre-aggregated per unit (and title or borrower) before the join to the unit's ancestors. A title or
    borrower that appears in several units is counted once per ancestor.
    """
    stock = summarise(
        all_copies(catalog).filter("NOT deleted"),
        "volume_id",
        "circ_lib",
        copies="count(*)",
    )
    facts = union_all(
        [
            _select_facts("unit", catalog.org_units, "id"),
            _select_facts(
                "copy",
                stock.join(all_volumes(catalog), "volume_id", "left"),
                "circ_lib",
                "bib_id",
                "copies",
            ),
            _select_facts(
                "patron", catalog.patrons.filter("active AND NOT deleted"), "home_ou"
            ),
            _select_facts("loan", catalog.circulations, "circ_lib", "usr"),
            _select_facts("hold", catalog.hold_requests.filter(UNFILLED), "pickup_lib"),
        ]
    )
    fact_counts = summarise(facts, "kind", "org_id", "member", facts="sum(facts)")
    ancestors = broadcast_if_small(materialise(org_closure(catalog), "org-closure"))
    ancestor_facts = lookup_join(fact_counts, ancestors, "org_id", "inner")
    totals = summarise(
        summarise(ancestor_facts, "ancestor_id", "kind", "member", facts="sum(facts)"),
        "ancestor_id",
        unit_count="sum(if(kind = 'unit', facts, 0))",
        copies="sum(if(kind = 'copy', facts, 0))",
        titles="count(if(kind = 'copy', member, NULL))",
        patrons="sum(if(kind = 'patron', facts, 0))",
        loans="sum(if(kind = 'loan', facts, 0))",
        borrowers="count(if(kind = 'loan', member, NULL))",
        open_holds="sum(if(kind = 'hold', facts, 0))",
    )
    unit_names = catalog.units.selectExpr("id AS org_id", "shortname")
    return unit_names.join(totals.withColumnRenamed("ancestor_id", "org_id"), "org_id")


def _select_facts(
    kind: str, df: DataFrame, unit: str, member: str = "NULL", count: str = "1"
) -> DataFrame:
    return df.selectExpr(
        f"'{kind}' AS kind",
        f"{unit} AS org_id",
        f"bigint({member}) AS member",
        f"{count} AS facts",
    )


def waiting_holds_by_day(
    catalog: Catalog, first_day: date, last_day: date
) -> DataFrame:
    """Count holds waiting for a copy, and their distinct patrons, per pickup library at the start of each day.

    Each hold becomes a +1 and a -1 delta regardless of its duration, which avoids exploding to a row per hold and day.
    The running sums have at most one row per day in each window partition, even for high-volume libraries or patrons.
    """
    end_time = "least(cancel_time, capture_time, fulfillment_time)"
    intervals = catalog.hold_requests.filter(
        "pickup_lib IS NOT NULL AND request_time IS NOT NULL"
    ).selectExpr(
        "pickup_lib",
        "requestor",
        f"greatest(date(request_time) + 1, DATE '{first_day}') AS joins",
        f"least(date({end_time} - INTERVAL 1 MICROSECOND) + 1, DATE '{last_day}' + 1) AS leaves",
    )
    deltas = intervals.filter("joins < leaves").selectExpr(
        "*", "stack(2, joins, 1, leaves, -1) AS (day, change)"
    )
    per_patron = summarise(
        deltas, "pickup_lib", "requestor", "day", change="sum(change)"
    ).selectExpr(
        "*",
        "sum(change) OVER (PARTITION BY pickup_lib, requestor ORDER BY day) AS held",
    )
    per_library = summarise(
        per_patron,
        "pickup_lib",
        "day",
        holds="sum(change)",
        patrons="sum(if(requestor IS NULL, 0, int(held > 0) - int(held - change > 0)))",
    )
    library_window = "OVER (PARTITION BY pickup_lib ORDER BY day)"
    running_totals = per_library.selectExpr(
        "*",
        f"sum(holds) {library_window} AS waiting",
        f"sum(patrons) {library_window} AS requestors",
        f"lead(day) {library_window} AS next_change",
    )
    return running_totals.filter("waiting > 0").selectExpr(
        "explode(sequence(day, next_change - 1)) AS day",
        "pickup_lib",
        "waiting",
        "requestors",
    )
