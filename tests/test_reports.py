"""Tests for report parameters and sort order, which the SQL comparison tests do not cover."""

from collections import defaultdict
from decimal import Decimal

import pytest

from shelfspark import Period, read_catalog
from shelfspark.reports import acquisitions, collection, holds, patrons
from shelfspark.session import configured, run_concurrently
from shelfspark.storage import sizes
from tests.support import (
    CODES,
    at,
    copy,
    hold,
    collect_in_order,
    loan,
    make_catalog,
    patron,
    physical_plan,
    rows,
    title,
    values,
    volume,
)

YEAR = Period.parse("2018")
FULL_LABEL_RANGE = ("000", "ZZZ")


@pytest.fixture(scope="module")
def two_branches(spark):
    """Build a catalog with each record type for two branches: North (January 2018) and South (February 2018)."""
    tables = defaultdict(list)
    events = []
    lookups = [code for code in CODES if code["kind"] != "workstation"]
    for id, org_unit, modifier in ((1, 11, "BOOK"), (2, 12, "DVD")):
        day, stat_cats = f"2018-0{id}-05", [dict(category=f"Tag {id}", entry="Yes")]
        cards = [
            dict(barcode=f"P{id}", active=True),
            dict(barcode=f"P{id}", active=False),
        ]
        hold_times = dict(
            request_time=at(day), capture_time=at(day), fulfillment_time=at(day)
        )
        hold_libraries = dict(
            pickup_lib=org_unit, request_lib=org_unit, fulfillment_lib=org_unit
        )
        copy_fields = dict(
            call_number=id,
            circ_lib=org_unit,
            location=id,
            circ_modifier=modifier,
            status=4 * (id - 1),
        )
        patron_fields = dict(
            home_ou=org_unit,
            profile=id,
            family_name=f"Reader {id}",
            cards=cards,
            open_balances=[Decimal(id)],
        )
        loan_fields = dict(circ_lib=org_unit, usr=id, workstation=id, due_date=at(day))
        tables["bib_records"].append(title(id, item_type=modifier.lower()))
        tables["call_numbers"].append(volume(id, id, owning_lib=org_unit))
        tables["copies"] += [
            copy(id, create_date=at(day), stat_cats=stat_cats, **copy_fields),
            copy(id + 10, call_number=-1),
        ]
        tables["patrons"].append(patron(id, stat_cats=stat_cats, **patron_fields))
        tables["circulations"] += [
            loan(
                id,
                id,
                day,
                checkin_time=at(day),
                checkin_lib=org_unit,
                opac_renewal=True,
                **loan_fields,
            ),
            loan(id + 10, id + 10, day, **loan_fields),
        ]
        tables["hold_requests"] += [
            hold(
                id,
                "T",
                id,
                current_copy=id,
                requestor=id,
                **hold_times,
                **hold_libraries,
            ),
            hold(id + 10, "T", id),
        ]
        transit_fields = dict(dest=23 - org_unit, hold_transit=True)
        events += [
            dict(
                id=id,
                kind=kind,
                event_time=at(day),
                org_unit=org_unit,
                copy_id=id,
                type_id=id,
                **transit_fields,
            )
            for kind in ("in_house", "noncat", "transit")
        ]
        lookups += [
            dict(kind="workstation", id=id, name="Desk", owning_lib=org_unit),
            dict(kind="noncat_type", id=id, name=modifier),
            dict(kind="copy_stat_entry", id=id, name="Yes", category=f"Tag {id}"),
            dict(kind="patron_stat_entry", id=id, name="Yes", category=f"Tag {id}"),
        ]
    return make_catalog(spark, lookups=lookups, action_events=events, **tables)


def test_libraries_filter_matches_only_listed_ids(two_branches):
    assert rows(collection.title_counts(two_branches, libraries=[2])) == []
    assert rows(collection.title_counts(two_branches, libraries=[])) == []


def test_list_parameter_rejects_string(two_branches):
    with pytest.raises(TypeError, match="must be a list"):
        collection.titles_by_modifier(two_branches, modifiers="DVD")


def test_list_reports_are_sorted_by_all_columns(spark, data_root):
    catalog = read_catalog(spark, str(data_root / "sf0.001"))
    period = Period.parse("2022..2024")

    def assert_sorted(report_df):
        actual = collect_in_order(report_df)
        assert len(actual) > 20
        assert actual == sorted(
            actual, key=lambda row: [(value is None, value) for value in row]
        )

    reports = [
        collection.inventory_detailed(catalog, FULL_LABEL_RANGE),
        collection.inventory_brief(catalog, FULL_LABEL_RANGE),
        collection.titles_by_modifier(catalog),
        collection.titles_by_item_type(catalog),
        collection.items_added(catalog, period),
        holds.holds_shelf(catalog, period),
    ]
    run_concurrently(spark, assert_sorted, reports)


@pytest.mark.parametrize("broadcast_limit", [sizes.BROADCAST_LIMIT_BYTES, -1])
@pytest.mark.parametrize(
    "report", [collection.inventory_detailed, collection.inventory_brief]
)
def test_inventory_rows_are_shuffled_and_sorted_once(
    spark, data_root, monkeypatch, report, broadcast_limit
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    plan = physical_plan(
        report(read_catalog(spark, str(data_root / "sf0.001")), FULL_LABEL_RANGE)
    )
    post_join_plan = plan.partition("Join")[0]
    assert [
        post_join_plan.count(operator)
        for operator in ("Exchange ", "Sort ", "Aggregate")
    ] == [1, 1, 0]


def test_inventory_drops_only_exact_duplicates_and_sorts_nulls_last(spark, library):
    same_title_record = dict(title="Title 1", author="Other")
    catalog = library(
        bib_records=[
            title(1),
            title(1),
            title(2, simple_record=dict(title="Title 1")),
            title(3, simple_record=same_title_record),
        ],
        call_numbers=[
            *(
                volume(id, record, label="A")
                for id, record in [(1, 1), (1, 1), (2, 2), (3, 3), (4, None), (5, 404)]
            ),
            volume(6, 1, label=None),
        ],
        lookups=[
            *CODES,
            dict(kind="location", id=3, name="Stacks"),
            dict(kind="location", id=4),
        ],
        copies=[
            *(
                copy(1, barcode=barcode)
                for barcode in (None, "b", "b ", "B", "", None, "b")
            ),
            *(
                copy(2, barcode="b", call_number=id)
                for id in (2, 3, 4, 5, 6, 404, None)
            ),
            *(copy(None, barcode="b", location=id) for id in (3, 4, 404, None)),
        ],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        detailed = collect_in_order(
            collection.inventory_detailed(catalog, FULL_LABEL_RANGE)
        )
        brief = collect_in_order(collection.inventory_brief(catalog, FULL_LABEL_RANGE))
    expected = [
        ("Stacks", "Title 1", "Other", "b"),
        *(
            ("Stacks", "Title 1", None, barcode)
            for barcode in ("", "B", "b", "b ", None)
        ),
        ("Stacks", None, None, "b"),
        (None, "Title 1", None, "b"),
    ]
    assert detailed == [
        (location, "A", None, name, author, None, None, None, code)
        for location, name, author, code in expected
    ]
    assert brief == [
        (location, "A", name, code) for location, name, _, code in expected[1:]
    ]
    assert (
        collect_in_order(collection.inventory_detailed(library(), FULL_LABEL_RANGE))
        == []
    )


@pytest.mark.parametrize(
    ("locations", "newest"),
    [(None, [(1, 3), (2, 1)]), ([], [(1, 3), (2, 1)]), ([1], [(1, 2)])],
)
def test_newest_titles_are_ranked_across_selected_locations(library, locations, newest):
    catalog = library(
        call_numbers=[volume(id, id) for id in (1, 2, 3)],
        copies=[
            copy(1, call_number=3),
            copy(2),
            copy(3),
            copy(4, call_number=404),
            copy(5, call_number=2, location=2),
            copy(6, call_number=3, deleted=True),
        ],
    )
    assert rows(collection.newest_titles(catalog, locations, count=3)) == newest


def test_unmet_demand_counts_on_order_copies_once(library):
    order_fields = dict(bib_id=1, purchase_order=1, state="on-order")
    catalog = library(
        bib_records=[title(1)],
        call_numbers=[volume(1, 1)],
        copies=[
            copy(1, status=9, price=Decimal(10)),
            copy(2, deleted=True, price=Decimal(12)),
        ],
        hold_requests=[hold(id, "T", 1) for id in range(10)],
        acq_details=[dict(id=1, copy_id=1, **order_fields), dict(id=2, **order_fields)],
    )
    assert rows(acquisitions.unmet_title_demand(catalog, holds_per_copy=3)) == [
        (1, 10, 1, 1, 2, Decimal(24))
    ]
