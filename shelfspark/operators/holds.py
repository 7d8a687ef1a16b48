"""Resolve holds to titles and aggregate hold demand.

A hold's ``target`` is a title (type T), a volume (V), a copy (C, F or R), one piece of a set (P) or an edition
group (M). Their id spaces overlap, so a target is identified by the composite key ``(kind, target)``.
"""

from datetime import date

from pyspark.sql import DataFrame

from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import (
    all_copies,
    all_volumes,
    volume_stock_summary,
    copies_with_title_id,
)
from shelfspark.operators.scope import Scope
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.operators.titles import owned_titles
from shelfspark.sources.catalog import Catalog

TARGET_KIND = "if(hold_type IN ('C', 'F', 'R'), 'C', hold_type)"
# Holds that are neither cancelled nor fulfilled, including those with a copy already captured.
UNFILLED = "cancel_time IS NULL AND fulfillment_time IS NULL"
# A title with no holdable copies is treated as having 0.1, which ranks it at the top of purchase lists.
HOLD_COPY_RATIO_SQL = (
    "if(copy_count = 0, hold_count * 10D, hold_count / copy_count) AS ratio"
)


def scoped_holds(
    catalog: Catalog, scope: Scope, waiting_at: date | None = None
) -> DataFrame:
    """Return holds for pickup in scope, optionally only those awaiting a copy at the start of ``waiting_at``."""
    holds = scope.restrict(catalog.hold_requests, "pickup_lib")
    if waiting_at is None:
        return holds
    day_start = timestamp_literal(waiting_at)
    end_columns = ("cancel_time", "capture_time", "fulfillment_time")
    not_ended = " AND ".join(
        f"({column} IS NULL OR {column} > {day_start})" for column in end_columns
    )
    return holds.filter(f"request_time < {day_start} AND {not_ended}")


def resolve_hold_titles(
    catalog: Catalog, holds: DataFrame, copies: DataFrame
) -> DataFrame:
    """Add ``bib_id`` to each hold that one of ``copies`` could fill and drop the rest. No hold is duplicated.

    An edition group hold resolves to the title of its assigned copy or, if none is assigned yet, to the group's lowest
    title id. In both cases the group must have members.
    """
    groups = _edition_groups(catalog)
    group_holds = lookup_join(
        holds.filter("hold_type = 'M'"), groups.select("target"), "target", "left_semi"
    )
    keyed_holds = group_holds.unionByName(holds.filter("hold_type <> 'M'")).selectExpr(
        "*",
        f"if(hold_type = 'M' AND current_copy IS NOT NULL, 'C', {TARGET_KIND}) AS kind",
        "if(hold_type = 'M', coalesce(current_copy, target), target) AS wanted",
    )
    candidates = copies_with_title_id(catalog, copies).selectExpr(
        "stack(4, 'T', bib_id, 'V', volume_id, 'C', copy_id, 'P', piece) AS (kind, target)",
        "bib_id",
    )
    titles = (
        _min_title_per_target(candidates)
        .unionByName(groups)
        .withColumnRenamed("target", "wanted")
    )
    return lookup_join(keyed_holds, titles, ["kind", "wanted"], "inner").drop(
        "kind", "wanted"
    )


def title_hold_demand(catalog: Catalog, scope: Scope) -> DataFrame:
    """Count unfilled and total title holds per pickup library in scope and title owned in scope."""
    holds = (
        scoped_holds(catalog, scope)
        .filter("hold_type = 'T'")
        .withColumnRenamed("target", "bib_id")
    )
    demand = summarise(
        holds,
        "bib_id",
        "pickup_lib",
        current_holds=f"count_if({UNFILLED})",
        total_holds="count(*)",
    )
    return demand.join(owned_titles(catalog, scope), "bib_id")


def unfilled_holds(catalog: Catalog) -> DataFrame:
    """Return the ``bib_id`` and count of unfilled ``holds`` for each target. A title can have several rows.

    Holds are pre-aggregated per target. All targets that resolve to a volume then share a single join to volumes.
    """
    holds = catalog.hold_requests.filter(UNFILLED).selectExpr(
        f"{TARGET_KIND} AS kind", "target"
    )
    copies = all_copies(catalog).selectExpr(
        "stack(2, 'C', copy_id, 'P', piece) AS (kind, target)", "volume_id"
    )
    bridge = copies.unionByName(
        _group_members(catalog).withColumnRenamed("bib_id", "member"),
        allowMissingColumns=True,
    )
    hold_counts = summarise(
        holds.filter("target IS NOT NULL"), "kind", "target", holds="count(*)"
    )
    direct_targets = hold_counts.filter("kind IN ('T', 'V')").selectExpr(
        "*",
        "if(kind = 'V', target, NULL) AS volume_id",
        "if(kind = 'T', target, NULL) AS member",
    )
    resolved_targets = lookup_join(
        bridge, hold_counts, ["kind", "target"], "inner"
    ).unionByName(direct_targets)
    with_volumes = lookup_join(
        resolved_targets, all_volumes(catalog), "volume_id", spread_nulls_by="target"
    )
    titles = summarise(
        with_volumes, "kind", "target", "holds", bib_id="min(coalesce(member, bib_id))"
    )
    return titles.filter("bib_id IS NOT NULL").select("bib_id", "holds")


def title_demand(catalog: Catalog) -> DataFrame:
    """Return ``hold_count``, holdable ``copy_count`` and highest ``price`` paid for each title with unfilled holds."""
    supply = volume_stock_summary(catalog).select("bib_id", "copies", "price")
    combined = unfilled_holds(catalog).unionByName(supply, allowMissingColumns=True)
    totals = summarise(
        combined,
        "bib_id",
        hold_count="sum(holds)",
        copy_count="sum(copies)",
        price="max(price)",
    )
    return totals.filter("hold_count > 0").fillna(0, ["copy_count"])


def hold_copy_ratio(catalog: Catalog) -> DataFrame:
    """Return the ratio of unfilled holds to holdable copies for each title in demand, treating zero copies as 0.1."""
    return title_demand(catalog).selectExpr("* EXCEPT (price)", HOLD_COPY_RATIO_SQL)


def _group_members(catalog: Catalog) -> DataFrame:
    return catalog.bib_records.selectExpr(
        "'M' AS kind", "metarecord AS target", "id AS bib_id"
    )


def _edition_groups(catalog: Catalog) -> DataFrame:
    return _min_title_per_target(_group_members(catalog))


def _min_title_per_target(candidates: DataFrame) -> DataFrame:
    """Return the lowest ``bib_id`` for each ``(kind, target)``."""
    return summarise(
        candidates.filter("target IS NOT NULL"), "kind", "target", bib_id="min(bib_id)"
    )
