"""Resolve the organisation hierarchy and the subtree that a feed covers."""

import logging
import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfspark.functions.text import case_insensitive_pattern
from shelfspark.operators.graph import find_ancestors
from shelfspark.operators.skew import lookup_join
from shelfspark.sources.catalog import Catalog

# Up to this many units, a scope is an IN filter that can be pushed down to scans. Above it, a semi join is used.
LISTED_UNITS_LIMIT = 10_000

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scope:
    """An organisation and all its descendant units. ``root`` is its id, or ``None`` if no unit matches."""

    organisation: str
    root: int | None
    units: frozenset[int] | DataFrame

    def restrict(self, rows: DataFrame, column: str) -> DataFrame:
        """Filter to rows whose ``column`` is the id of a unit in scope."""
        if isinstance(self.units, DataFrame):
            return lookup_join(
                rows, self.units.toDF(column), column, "left_semi"
            ).select(*rows.columns)
        return rows.filter(
            f"{column} IN ({', '.join(map(str, sorted(self.units)))})"
            if self.units
            else "false"
        )


def org_closure(catalog: Catalog) -> DataFrame:
    """Build the closure table: every unit paired with itself and each ancestor, with the distance between them."""
    pairs = find_ancestors(
        catalog.org_units.selectExpr("id AS node", "parent_ou AS parent")
    )
    return (
        pairs.join(catalog.units.selectExpr("id AS ancestor"), "ancestor", "left_semi")
        .join(catalog.units.selectExpr("id AS node", "can_have_vols"), "node")
        .selectExpr(
            "ancestor AS ancestor_id", "node AS org_id", "distance", "can_have_vols"
        )
    )


def org_scope(
    catalog: Catalog, organisation: str | int, *, ignore_case: bool = False
) -> Scope:
    """Return the scope of the units matching a short name or id, or an empty scope if none match."""
    tree = catalog.org_units.select(
        "id", "parent_ou", _is_unit(organisation, ignore_case).alias("chosen")
    )
    unit_rows = tree.limit(LISTED_UNITS_LIMIT + 1).collect()
    if len(unit_rows) <= LISTED_UNITS_LIMIT:
        roots = {unit.id for unit in unit_rows if unit.chosen}
        root = min(roots, default=None)
        units = _with_descendants(roots, unit_rows)
    else:
        matched_units = tree.filter("chosen").selectExpr("id AS ancestor_id")
        root = matched_units.selectExpr("min(ancestor_id)").first()[0]
        units = (
            org_closure(catalog)
            .join(matched_units, "ancestor_id")
            .select("org_id")
            .distinct()
        )
    if root is None:
        logger.warning("no unit is called %r, so its scope is empty", organisation)
    return Scope(str(organisation), root, units)


def require_org_scope(
    catalog: Catalog, organisation: str | int | None, *, ignore_case: bool = False
) -> Scope:
    """Like :func:`org_scope`, but raise ``ValueError`` if the organisation is missing or unknown."""
    if organisation in (None, ""):
        raise ValueError("an organisation is required")
    scope = org_scope(catalog, organisation, ignore_case=ignore_case)
    if scope.root is None:
        raise ValueError(f"unknown organisation {organisation!r}")
    return scope


def holding_branches(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return the units in scope that can own volumes."""
    branches = scope.restrict(catalog.org_units, "id").filter("can_have_vols")
    return branches.selectExpr(
        "id AS branch_id",
        "shortname AS branch_code",
        "name AS branch_name",
        "addresses",
    )


def _is_unit(organisation: str | int, ignore_case: bool) -> Column:
    if isinstance(organisation, int):
        return F.col("id") == organisation
    return F.col("shortname").rlike(
        rf"\A{case_insensitive_pattern(organisation) if ignore_case else re.escape(organisation)}\z"
    )


def _with_descendants(roots: set[int], tree: list[Row]) -> frozenset[int]:
    children = defaultdict(set)
    for unit in tree:
        children[unit.parent_ou].add(unit.id)
    visited, frontier = set(), roots
    while frontier:
        visited |= frontier
        frontier = {
            child for parent in frontier for child in children[parent]
        } - visited
    return frozenset(visited)
