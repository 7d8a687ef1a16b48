"""Tests that compare the full output of count reports and analyses with hand-computed results on small datasets."""

from datetime import date
from decimal import Decimal

import pytest

from shelfspark import Period, org_scope
from shelfspark.analytics import catalogue, estimates, reconciliation, stock
from shelfspark.feeds import daily
from shelfspark.monitoring import alerts, hosts
from shelfspark.reports import acquisitions, collection, patrons
from tests.support import (
    CODES,
    at,
    copy,
    hold,
    loan,
    log_records,
    make_catalog,
    patron,
    rows,
    title,
    volume,
)

YEAR = Period.parse("2018")
JANUARY, FEBRUARY = "2018-01", "2018-02"
MONDAY = date(2018, 1, 1)
TUESDAY = date(2018, 2, 6)


@pytest.fixture(scope="module")
def town(spark):
    """Build a two-branch catalog for 2018, including out-of-period, deleted, archived and orphaned rows."""
    year_start = at("2018-01-01")
    monday = "2018-01-01 09:30"
    tuesday = "2018-02-06 15:00"
    gift = dict(category="Origin", entry="Gift")
    free_text = dict(category="Origin", entry="found")
    active_card = dict(barcode="P", active=True)
    inactive_card = dict(barcode="L", active=False)
    address = dict(street1="Elm", post_code="1")

    def make_event(id: int, kind: str, timestamp: str, **overrides) -> dict:
        return dict(id=id, kind=kind, event_time=at(timestamp), org_unit=11) | overrides

    return make_catalog(
        spark,
        lookups=[
            *CODES,
            dict(kind="noncat_type", id=1, name="Magazine"),
            *(
                dict(kind=f"{entity}_stat_entry", id=1, name="Gift", category="Origin")
                for entity in ("copy", "patron")
            ),
            dict(kind="copy_stat_entry", id=2, name="Bought", category="Origin"),
        ],
        bib_records=[title(1), title(2), title(3, active=False)],
        call_numbers=[
            volume(1, 1),
            volume(2, 1),
            volume(3, 2, owning_lib=12),
            volume(4, 3, owning_lib=12, deleted=True, edit_date=year_start),
        ],
        copies=[
            copy(1, create_date=year_start, stat_cats=[gift], price=Decimal(10)),
            copy(2, create_date=year_start, stat_cats=[free_text]),
            copy(
                3,
                call_number=2,
                create_date=year_start,
                deleted=True,
                price=Decimal(30),
            ),
            copy(
                4,
                call_number=3,
                create_date=year_start,
                location=2,
                circ_modifier="DVD",
                circ_lib=12,
            ),
            copy(5, call_number=4, create_date=at("2017-12-31 23:59:59")),
        ],
        patrons=[
            patron(
                1,
                cards=[active_card, active_card, inactive_card, inactive_card],
                addresses=[address, address],
                stat_cats=[gift],
            ),
            patron(
                2,
                profile=2,
                cards=[active_card],
                addresses=[address, dict(street1="Oak")],
                stat_cats=[free_text],
            ),
            patron(
                3,
                cards=[inactive_card],
                family_name="Roe",
                open_balances=[Decimal(5), Decimal(-2), None],
            ),
            patron(4, home_ou=12, cards=[active_card], create_date=at("2019-01-01")),
        ],
        circulations=[
            loan(
                1,
                1,
                monday,
                usr=1,
                workstation=1,
                checkin_time=at(tuesday),
                checkin_lib=11,
            ),
            loan(2, 1, monday, usr=1, workstation=1, parent_circ=1, phone_renewal=None),
            loan(3, 4, monday, usr=2, workstation=1, desk_renewal=True),
            loan(4, 2, tuesday, usr=404, workstation=2, circ_lib=12),
            loan(5, 404, tuesday, usr=2, opac_renewal=True),
            loan(6, 1, monday, workstation=1, aged=True),
            loan(
                7,
                1,
                "2017-12-31",
                usr=1,
                workstation=2,
                checkin_time=at(monday),
                checkin_lib=12,
            ),
        ],
        hold_requests=[
            hold(1, "T", 1, requestor=1, request_lib=11, capture_time=at(monday)),
            hold(2, "V", 2, requestor=1, request_lib=11),
            hold(3, "C", 1, requestor=404, request_lib=11),
            hold(4, "T", 2, requestor=2, request_lib=12),
            hold(
                5,
                "T",
                2,
                capture_time=at(monday),
                fulfillment_time=at(tuesday),
                fulfillment_lib=12,
            ),
        ],
        action_events=[
            *(
                make_event(id, "in_house", monday, copy_id=copy_id)
                for id, copy_id in enumerate([1, 1, 2, 404])
            ),
            *(
                make_event(id, "noncat", timestamp, type_id=1)
                for id, timestamp in enumerate([monday, monday, "2019-01-01"])
            ),
            *(
                make_event(id, "transit", monday, dest=12, hold_transit=is_hold)
                for id, is_hold in enumerate([True, True, False])
            ),
        ],
    )


TIME_INDEPENDENT_REPORTS = {
    collection.title_counts: [("North", 2, 1), ("South", 1, 1)],
    patrons.inactive_card_counts: [("North", 3, 2)],
    patrons.patron_counts_by_stat_cat: [("North", "Origin", "Gift", 2, 1)],
    patrons.patron_balances: [("Adult", "Roe", None, "L", Decimal(3))],
    reconciliation.double_scans: [(2, 1, 1, 11, 1, MONDAY)],
    estimates.most_lent_titles: [
        (2017, 1, 1, 1, 1),
        (2018, 1, 1, 4, 5),
        (2018, 2, 2, 1, 5),
    ],
    catalogue.broken_links: [
        ("circulations", "target_copy", 5, 404),
        ("circulations", "usr", 4, 404),
        ("hold_requests", "requestor", 3, 404),
    ],
}


@pytest.mark.parametrize("report", TIME_INDEPENDENT_REPORTS)
def test_time_independent_reports_return_expected_rows(town, report):
    assert rows(report(town)) == TIME_INDEPENDENT_REPORTS[report]


def test_purchase_alerts_and_popular_titles(town):
    columns = (
        "label",
        "label_price",
        "title_price",
        "copy_count",
        "hold_count",
        "ratio",
    )
    assert rows(acquisitions.purchase_alerts(town, 1.5, ("001", "003")), *columns) == [
        ("001", 10, 30, 2, 3, 1.5),
        ("002", 30, 30, 2, 3, 1.5),
        ("003", None, None, 0, 1, 10),
    ]
    assert rows(acquisitions.popular_titles(town, 1.5)) == [
        ("Title 1", None, 1, 2, 1.5),
        ("Title 2", None, 1, 1, 10),
    ]


def test_broken_links_checks_each_foreign_key_against_its_target_type(library):
    catalog = library(
        bib_records=[title(1, metarecord=8, deleted=True)],
        call_numbers=[volume(2, 1), volume(3, 2, owning_lib=99)],
        copies=[copy(5, call_number=2, location=4, status=1, piece=7)],
        hold_requests=[
            hold(id, hold_type, target)
            for id, (hold_type, target) in enumerate(
                zip("TVFPMPMRI", (1, 1, 5, 7, 8, 8, 7, 2, 9))
            )
        ],
    )
    assert rows(catalogue.broken_links(catalog)) == [
        ("call_numbers", "owning_lib", 3, 99),
        ("call_numbers", "record", 3, 2),
        ("copies", "location", 5, 4),
        ("copies", "status", 5, 1),
        *(
            ("hold_requests", "target", *broken_link)
            for broken_link in [(1, 1), (5, 8), (6, 7), (7, 2)]
        ),
    ]


def test_feed_exclusions_use_first_matching_reason_per_copy(library):
    exclusions = [
        dict(deleted=True),
        dict(circulate=None),
        dict(location=2),
        dict(circ_modifier=""),
        dict(status=404),
    ]
    exclusions.append(dict(create_date=at("2018-01-01")))
    copies = [
        copy(
            id,
            **{
                name: value
                for exclusion in exclusions[id:]
                for name, value in exclusion.items()
            },
        )
        for id in range(8)
    ]
    catalog = library(copies=[*copies, copy(9, circ_lib=90)])
    reasons = [
        "deleted",
        "not for loan",
        "shelf not for loan",
        "loan class excluded",
        "unknown status",
        "too new",
    ]
    assert rows(
        reconciliation.feed_exclusions(catalog, org_scope(catalog, "CONS"), MONDAY)
    ) == sorted([("BR1", "exported", 2), *(("BR1", reason, 1) for reason in reasons)])


def test_idle_stock_list_includes_past_usage_and_sibling_copy_counts(library):
    other_copies = [
        copy(3),
        copy(4),
        copy(5, deleted=True),
        copy(6, create_date=at("2018-01-01")),
        copy(7, circulate=False),
    ]
    catalog = library(
        call_numbers=[volume(1, 1)],
        copies=[copy(1, legacy_circ_count=5), copy(2, call_number=404), *other_copies],
        circulations=[
            loan(1, 1, "2016-01-01", aged=True),
            loan(2, 1, None),
            loan(3, 3, "2018-01-01"),
        ],
        action_events=[
            dict(id=1, kind="in_house", copy_id=1, event_time=at("2017-12-31 23:59")),
            dict(id=2, kind="in_house", copy_id=4, event_time=at("2018-03-01")),
            dict(id=3, kind="transit", copy_id=2, event_time=at("2018-03-01")),
        ],
    )
    assert rows(stock.idle_stock_list(catalog, MONDAY)) == [
        (1, 1, 11, None, date(2017, 12, 31), 7, 4),
        (2, None, 11, None, None, 0, 0),
    ]


def test_deleted_titles_are_deduplicated(library):
    deleted_fields = dict(active=False, deleted=True, edit_date=at("2018-12-31 23:59"))
    duplicate_fields = dict(
        simple_record=dict(title="Emma", isbn=["1", None, "2"]), tcn_value="t"
    )
    records = [
        title(1, **deleted_fields, **duplicate_fields),
        title(2, **deleted_fields, **duplicate_fields),
        title(3, **deleted_fields, simple_record=None),
    ]
    records += [
        title(4, **deleted_fields | dict(active=True)),
        title(5, **deleted_fields | dict(edit_date=at("2019-01-01"))),
    ]
    assert rows(collection.titles_deleted(library(bib_records=records), YEAR)) == [
        (None,) * 6,
        ("Emma", None, None, "1,2", None, "t"),
    ]


def test_orders_feed_filters_by_ordering_agency_and_groups_by_owning_library(library):
    defaults = dict(
        purchase_order=1,
        ordering_agency=11,
        state="new",
        bib_id=1,
        owning_lib=11,
        copy_id=1,
    )
    included = [{}, dict(state="on-order"), dict(owning_lib=90), dict(bib_id=None)]
    excluded = [
        dict(state="NEW"),
        dict(purchase_order=None),
        dict(ordering_agency=90),
        dict(owning_lib=404),
    ]
    catalog = library(
        acq_details=[
            defaults | dict(id=id, **overrides)
            for id, overrides in enumerate(included + excluded)
        ]
    )
    assert rows(daily.orders_feed(catalog, org_scope(catalog, "CONS"))) == [
        (None, 1, "BR1"),
        (1, 1, "GUEST"),
        (1, 2, "BR1"),
    ]


@pytest.mark.parametrize(("run_date", "groups"), [(TUESDAY, [1, 2]), (None, [1, 2, 4])])
def test_metarecords_feed_lists_all_members_of_groups_with_holds(
    library, run_date, groups
):
    catalog = library(
        bib_records=[
            title(10 * group + n, metarecord=group, deleted=n == 1)
            for group in range(1, 7)
            for n in (0, 1)
        ],
        call_numbers=[volume(1, 10)],
        copies=[copy(1, deleted=True), copy(2, circulate=False)],
        hold_requests=[
            *(hold(id, "M", 1) for id in (0, 1)),
            hold(2, "M", 2, current_copy=1),
            hold(3, "M", 3, current_copy=2),
            hold(4, "M", 4, cancel_time=at("2018-02-06")),
            hold(5, "M", 5, pickup_lib=90),
            hold(6, "T", 6),
        ],
    )
    feed_df = daily.metarecords_feed(catalog, org_scope(catalog, "CONS"), run_date)
    assert rows(feed_df) == [
        (group, 10 * group + n) for group in groups for n in (0, 1)
    ]


def test_top_error_host_and_fleet_hourly_health(library):
    # The log lines in this test are synthetic.
    def make_log_lines(family: str, message: str, *hostnames: str) -> list[dict]:
        return log_records(
            family, [f"2018-01-01 09:59:59 {host} {message}" for host in hostnames]
        )

    def make_host_sample(timestamp: str, free_kb: int) -> dict:
        return dict(
            host="a",
            ts=at(timestamp),
            meminfo=f"MemFree: {free_kb} kB\nBuffers: 1 kB\nCached: 2 kB\nSwapCached: 9 kB",
        )

    nine_am = at("2018-01-01 09:00")
    ten_am = at("2018-01-01 10:00")
    catalog = library(
        log_lines=[
            *make_log_lines("system", "IS NOT CONNECTED TO THE NETWORK", "a", "a", "b"),
            *make_log_lines("gateway", "Returning NULL", "a", "b"),
            *make_log_lines("system", "Returning NULL", "a"),
            *make_log_lines("stats", "master count: 0, listener count: 0", "b"),
            *log_records("system", ["undated b IS NOT CONNECTED TO THE NETWORK"] * 3),
        ],
        host_samples=[
            *[make_host_sample("2018-01-01 09:00", 50)] * 2,
            make_host_sample("2018-01-01 09:30", 7),
            dict(host="a", ts=ten_am),
        ],
    )
    assert rows(alerts.top_error_host(catalog.log_lines)) == [
        ("disconnect", nine_am, "a", 2),
        ("null_response", nine_am, "b", 1),
    ]
    assert rows(hosts.fleet_hourly_health(catalog)) == [
        ("a", nine_am, 2, 10, 2, 1, 0),
        ("a", ten_am, 1, None, 0, 0, 0),
        ("b", nine_am, 0, None, 1, 1, 1),
    ]
