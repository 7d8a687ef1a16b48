"""Tests for graph and hierarchy operators, checked against naive Python traversals."""

import random

import pyarrow as pa
import pytest

from shelfspark.operators import graph
from shelfspark.operators import scope as scopes
from shelfspark.operators.scope import require_org_scope, org_closure, org_scope
from shelfspark.storage import sizes
from tests.support import ORG_UNITS, rows, values


def make_edges_df(spark, edges, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*edges))))))


@pytest.mark.parametrize("broadcast_limit", [sizes.BROADCAST_LIMIT_BYTES, 0])
def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    chain = rng.sample(range(1000, 5000), 700)
    parents = dict(zip(chain[1:], chain))
    parents |= {node: rng.choice(chain) for node in range(100, 300)}
    parents |= {1: 1, 2: 3, 3: 4, 4: 2, 5: 4}

    def traverse_to_root(node):
        start, depth = node, 0
        while node in parents and depth <= len(parents):
            node, depth = parents[node], depth + 1
        return (start, None, None) if node in parents else (start, node, depth)

    roots_df = graph.find_roots(make_edges_df(spark, parents.items(), "node", "parent"))
    actual_df = roots_df.selectExpr("node", "root", "if(root IS NULL, NULL, depth)")
    assert rows(actual_df) == [traverse_to_root(node) for node in sorted(parents)]


def test_finds_connected_components_larger_than_per_task_node_limit(spark, monkeypatch):
    monkeypatch.setattr(graph, "NODES_PER_MERGE", 4)
    path = random.Random(5).sample(range(100, 1000), 60)
    star_edges = [(2000, leaf) for leaf in range(1950, 2000)]
    edges = [
        (max(edge), min(edge))
        for edge in [*zip(path, path[1:]), *star_edges, (7, -1), (7, -1)]
    ]
    components = (path, range(1950, 2001), (7, -1))
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node > min(component)
    ]
    assert rows(
        graph.connected_components(make_edges_df(spark, edges, "high", "low"))
    ) == sorted(expected)


def test_org_closure_terminates_on_unknown_parents_and_cycles(library):
    parents = {1: 2, 2: 3, 3: 1, 4: 1, 5: 5, 6: 404} | {
        unit: unit - 1 for unit in range(7, 20)
    }

    def get_ancestors(unit):
        seen = []
        while unit in parents and unit not in seen:
            seen.append(unit)
            unit = parents[unit]
        return seen

    catalog = library(
        org_units=[dict(id=unit, parent_ou=parent) for unit, parent in parents.items()]
    )
    expected = [
        (ancestor, unit, distance, None)
        for unit in parents
        for distance, ancestor in enumerate(get_ancestors(unit))
    ]
    assert rows(org_closure(catalog)) == sorted(expected)


@pytest.mark.parametrize(
    ("organisation", "ignore_case", "units"),
    [
        ("SYS", False, [2, 11, 12]),
        ("sys", True, [2, 11, 12]),
        ("sys", False, []),
        ("BR.", True, []),
        (13, False, [13]),
    ],
)
def test_scope_includes_unit_and_descendants(library, organisation, ignore_case, units):
    catalog = library()
    scope = org_scope(catalog, organisation, ignore_case=ignore_case)
    assert values(scope.restrict(catalog.org_units, "id"), "id") == units


def test_scope_falls_back_to_join_for_large_hierarchies(library, monkeypatch):
    monkeypatch.setattr(scopes, "LISTED_UNITS_LIMIT", len(ORG_UNITS) - 1)
    catalog = library()
    scope = org_scope(catalog, "SYS")
    assert scope.root == 2 and not isinstance(scope.units, frozenset)
    assert values(scope.restrict(catalog.org_units, "id"), "id") == [2, 11, 12]


@pytest.mark.parametrize(
    ("organisation", "problem"),
    [("", "required"), (None, "required"), ("NOPE", "unknown")],
)
def test_require_org_scope_rejects_missing_or_unknown_organisation(
    library, organisation, problem
):
    with pytest.raises(ValueError, match=problem):
        require_org_scope(library(), organisation)
