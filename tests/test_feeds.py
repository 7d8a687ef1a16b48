"""Tests for feed business rules, using hand-calculated expected results."""

from datetime import date
from decimal import Decimal

import pytest

from shelfspark import org_scope
from shelfspark.feeds import daily, stock, weekly
from shelfspark.operators.copies import eligible_copies
from shelfspark.operators.holds import (
    hold_copy_ratio,
    resolve_hold_titles,
    scoped_holds,
)
from shelfspark.operators.titles import title_headings
from tests.support import CODES, at, copy, hold, loan, marc, rows, title, values, volume

RUN_DATE = date(2018, 2, 20)
RUN_TIME = at("2018-02-19 00:30")


def whole(catalog):
    return catalog, org_scope(catalog, "CONS")


@pytest.mark.parametrize(
    ("options", "kept"), [({}, [3, 4]), ({"excluded_modifiers": ["DVD"]}, [2, 3])]
)
def test_exclusions_override_default_and_null_modifiers_are_always_dropped(
    library, options, kept
):
    modifier_copies = [
        copy(id, circ_modifier=name)
        for id, name in enumerate([None, "", "BOOK", "DVD"], 1)
    ]
    ineligible_copies = [
        copy(5, circulate=None),
        copy(6, location=2),
        copy(7, location=404),
        copy(8, circ_lib=90),
    ]
    assert (
        values(
            eligible_copies(
                *whole(library(copies=modifier_copies + ineligible_copies)), **options
            ),
            "copy_id",
        )
        == kept
    )


def test_recent_circulation_counts_include_loans_after_run_date(library):
    start_times = ["2016-05-01", "2018-01-20 12:00", "2018-02-19", "2018-03-01"]
    catalog = library(
        copies=[
            copy(1),
            copy(2),
            copy(3, create_date=at("2018-02-20")),
            copy(4, status=404),
            copy(5, deleted=True),
        ],
        circulations=[
            *(loan(id, 1, start, aged=id == 0) for id, start in enumerate(start_times)),
            loan(9, 2, "2018-02-20"),
        ],
        lookups=[
            *CODES,
            dict(kind="fund", id=1, name="Gifts"),
            dict(kind="fund", id=2, name="Adult"),
        ],
        acq_details=[
            dict(id=id, copy_id=1, fund=fund) for id, fund in enumerate([404, 1, 2])
        ],
    )
    feed_df = daily.items_feed(*whole(catalog), RUN_DATE)
    assert rows(
        feed_df,
        "copy_id",
        "all_circs",
        "monthly_circs",
        "annual_circs",
        "last_circ",
        "fund",
    ) == [
        (1, 3, 2, 3, date(2018, 2, 19), "Gifts"),
        (2, None, None, None, None, None),
    ]


@pytest.mark.parametrize(("compat", "reported"), [(False, [1, 2]), (True, [2])])
def test_daily_transactions_cover_the_previous_day_from_midnight(
    library, compat, reported
):
    start_times = {1: "2018-02-19", 2: "2018-02-19 10:00", 3: "2018-02-20"}
    catalog = library(
        copies=map(copy, start_times),
        circulations=[loan(id, id, start) for id, start in start_times.items()],
    )
    assert (
        values(
            daily.transactions_feed(*whole(catalog), RUN_DATE, compat=compat), "copy_id"
        )
        == reported
    )


@pytest.mark.parametrize(
    ("compat", "events"), [(False, ["circ"]), (True, ["checkin", "circ", "deleted"])]
)
def test_all_time_transactions_include_only_actual_events_unless_compat(
    library, compat, events
):
    catalog = library(
        copies=[copy(1)],
        circulations=[loan(1, 1, None), loan(2, 1, "2016-01-01", aged=True)],
    )
    assert (
        values(
            daily.transactions_feed(*whole(catalog), None, compat=compat),
            "transaction_type",
        )
        == events
    )


def test_scoped_holds_exclude_captures_at_or_before_start_of_run_date(library):
    capture_times = ["2018-02-19", "2018-02-20", "2018-02-20 00:00:01"]
    holds = [
        hold(id, "T", 1, capture_time=at(time))
        for id, time in enumerate(capture_times, 1)
    ]
    catalog = library(
        hold_requests=[
            *holds,
            hold(4, "T", 1, request_time=at("2018-02-20")),
            hold(5, "T", 1),
        ]
    )
    assert values(scoped_holds(*whole(catalog), RUN_DATE), "id") == [3, 5]


def test_each_hold_type_resolves_to_at_most_one_title(library):
    catalog, scope = whole(
        library(
            bib_records=[title(9, metarecord=1), title(7, metarecord=1)],
            call_numbers=[volume(1, 9), volume(2, 8), volume(3, 6)],
            copies=[
                copy(1, piece=1),
                copy(2),
                copy(3),
                copy(4, call_number=2, piece=1),
                copy(5, call_number=3, location=2),
            ],
            hold_requests=[
                hold(1, "T", 9),
                hold(2, "V", 1),
                hold(3, "F", 4),
                hold(4, "P", 1),
                hold(5, "M", 1),
                hold(6, "M", 1, current_copy=4),
                hold(20, "M", 404, current_copy=4),
                hold(21, "M", 1, current_copy=5),
                hold(22, "T", 6),
                hold(23, "I", 1),
                hold(24, None, 1),
            ],
        )
    )
    resolved_df = resolve_hold_titles(
        catalog, catalog.hold_requests, eligible_copies(catalog, scope)
    )
    assert rows(resolved_df, "id", "bib_id") == [
        (1, 9),
        (2, 9),
        (3, 8),
        (4, 8),
        (5, 7),
        (6, 8),
    ]


def test_hold_copy_ratio_divides_by_one_tenth_without_holdable_copies(library):
    catalog = library(
        call_numbers=[volume(1, 1), volume(2, 2)],
        copies=[copy(1), copy(2), copy(3, call_number=2, status=4)],
        hold_requests=[hold(id, "T", id % 2 + 1) for id in range(6)],
    )
    assert rows(hold_copy_ratio(catalog)) == [(1, 3, 2, 1.5), (2, 3, 0, 30.0)]


def test_titles_feed_keeps_unknown_and_malformed_records(library):
    record = marc(
        ("245", "aEmma", "pPart 1"), ("264", "c1816"), ("260", "bMurray", "c1815")
    )
    formats = [
        dict(attr="search_format", value=value) for value in ("ebook", None, "book")
    ]
    catalog = library(
        # The second record is deliberately truncated for this test.
        bib_records=[title(1, marc=record, attrs=formats), title(2, marc=record[:-5])],
        call_numbers=[volume(id, id) for id in (1, 2, 3)],
        copies=[copy(id, call_number=id) for id in (1, 2, 3)],
    )
    assert rows(
        daily.titles_feed(*whole(catalog)),
        "biblio_id",
        "title",
        "pub_date",
        "material_type",
    ) == [
        (1, "Emma  Part 1", "1816 1815", "book,ebook"),
        (2, "", "", None),
        (3, "", "", None),
    ]


def test_title_headings_append_colon_to_each_main_title(library):
    records = [
        marc(("245", "pz", "by", "ax")),
        marc(("245", "ax")),
        marc(("245", "cby someone")),
    ]
    catalog = library(
        bib_records=[title(id, marc=record) for id, record in enumerate(records)]
    )
    assert rows(title_headings(catalog), "bib_id", "title") == [
        (0, "x:  y z"),
        (1, "x: "),
        (2, None),
    ]


@pytest.mark.parametrize(
    ("compat", "counts"), [(False, (3, 2, 0, 1, 1, 0)), (True, (6, 6, 0, 6, 6, 0))]
)
def test_weekly_counts_avoid_join_fan_out_unless_compat(library, compat, counts):
    return_time = at("2018-02-16")
    catalog = library(
        bib_records=[title(1)],
        call_numbers=[volume(1, 1)],
        copies=[copy(1)],
        circulations=[
            loan(0, 1, "2018-02-12 00:30", checkin_time=return_time),
            loan(1, 1, "2018-02-13", checkin_time=return_time),
            loan(2, 1, "2018-02-14", parent_circ=1, xact_finish=return_time),
            loan(3, 1, "2018-02-15", parent_circ=2),
        ],
        hold_requests=[
            hold(1, "T", 1, current_copy=1, capture_time=return_time, pickup_lib=12)
        ],
    )
    feed_df = weekly.lending_feed(*whole(catalog), RUN_TIME, compat=compat)
    assert rows(
        feed_df, "loans", "renewals", "holds", "copies", "copies_out", "copies_on_order"
    ) == [counts]


@pytest.mark.parametrize(
    ("prefer_mailing", "chosen"),
    [(False, ("P1", None)), (True, ("M1", "Box 1;Town;ST"))],
)
def test_branch_feed_uses_preferred_address_type(library, prefer_mailing, chosen):
    addresses = [
        dict(
            address_type="MAILING",
            street1="Box",
            street2="1",
            city="Town",
            state="ST",
            post_code="M1",
        ),
        dict(address_type="PHYSICAL", street1="No postcode"),
        dict(
            address_type="PHYSICAL",
            street1="High St",
            city="Town",
            state="ST",
            post_code="P1",
        ),
    ]
    catalog = library(
        org_units=[
            dict(id=1, shortname="CONS", can_have_vols=True, addresses=addresses)
        ]
    )
    feed_df = weekly.branch_feed(
        *whole(catalog), RUN_TIME, prefer_mailing=prefer_mailing
    )
    assert rows(feed_df, "postal_code", "address", "user_count", "date_end") == [
        (*chosen, 0, "02/19/2018")
    ]


def test_stock_items_feed_aggregates_lifetime_usage_per_copy(library):
    notes = [
        dict(title="other", value="no"),
        dict(title="For StockFeed", value="n" * 120),
        dict(title="stockfeed"),
    ]
    catalog = library(
        bib_records=[title(1, marc=marc(("020", "c$5.")))],
        call_numbers=[volume(1, 1, label=" 823 ", prefix=404)],
        copies=[
            copy(1, legacy_circ_count=10, notes=notes, floating=2),
            copy(2, price=Decimal("-1.50"), call_number=404),
        ],
        circulations=[
            loan(1, 1, "2018-01-01", desk_renewal=True, phone_renewal=None),
            loan(2, 1, "2018-01-01", circ_lib=12),
            loan(3, 1, "2018-01-02", aged=True),
            loan(4, 1, "2018-01-03", circ_lib=404, opac_renewal=None),
        ],
    )
    usage_columns = ("checkouts", "renewals", "last_use", "last_loan_branch")
    columns = (*usage_columns, "price_cents", "floating", "note", "call_number")
    assert rows(stock.stock_items_feed(*whole(catalog)), *columns) == [
        (0, 0, None, None, 150, None, None, None),
        (12, 1, date(2018, 1, 1), "BR2", 500, "Y", "n" * 100, "823"),
    ]
