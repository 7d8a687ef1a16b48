"""Tests for analytics on edge-case rows, and for approximate aggregates against exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

from shelfspark import read_catalog
from shelfspark.analytics.catalogue import isbn_title_clusters
from shelfspark.analytics.estimates import (
    approx_active_borrowers,
    approx_hold_wait_percentiles,
)
from shelfspark.analytics.libraries import org_subtree_summary, waiting_holds_by_day
from shelfspark.analytics.stock import renewal_chains
from shelfspark.statements import load_statement
from tests.support import at, hold, loan, rows, run_sql, title


def test_renewal_chains_allow_branching_treat_orphans_as_roots_and_skip_cycles(library):
    returned_at = at("2018-03-01")
    parents = {9: None, 2: 9, 3: 9, 1: 3, 5: 404, 6: 7, 7: 6, 8: 7, 10: 10}
    loans = [
        loan(
            id, id, f"2018-01-{id:02d}", parent_circ=parent_id, checkin_time=returned_at
        )
        for id, parent_id in parents.items()
    ]
    chains_df = renewal_chains(
        library(circulations=[*loans, loan(11, 11, None, parent_circ=5)])
    )
    assert rows(
        chains_df,
        "root_id",
        "target_copy",
        "loan_count",
        "depth",
        "first_start",
        "is_open",
    ) == [
        (5, 5, 2, 1, at("2018-01-05"), True),
        (9, 9, 4, 2, at("2018-01-01"), False),
    ]


def test_title_clusters_link_isbn10_and_isbn13_and_ignore_deleted_titles(library):
    isbn_a = "9780306406157"
    isbn_b = "9780804429573"
    isbn_c = "9781111111111"
    isbns = {
        5: ["0-306-40615-2"],
        4: [isbn_a, isbn_b],
        3: ["080442957X"],
        2: [isbn_b, isbn_c],
        1: [isbn_c],
        6: None,
    }
    records = [
        title(id, simple_record=dict(isbn=entries), deleted=id == 2)
        for id, entries in isbns.items()
    ]
    clusters_df = isbn_title_clusters(library(bib_records=records))
    assert rows(clusters_df) == [(1, 1, 1), (3, 3, 3), (4, 3, 3), (5, 3, 3), (6, 6, 1)]


def test_waiting_holds_count_distinct_patrons_and_handle_midnight_boundaries(library):
    holds = [
        hold(
            1,
            "T",
            1,
            requestor=1,
            request_time=at("2017-06-01"),
            capture_time=at("2018-01-03"),
        ),
        hold(
            2,
            "T",
            1,
            requestor=1,
            request_time=at("2018-01-01"),
            cancel_time=at("2018-01-03 00:00:01"),
        ),
        hold(3, "T", 1, request_time=at("2018-01-04 12:00")),
        hold(
            4,
            "T",
            1,
            requestor=2,
            request_time=at("2018-01-03"),
            fulfillment_time=at("2018-01-01"),
        ),
        hold(5, "T", 1, requestor=2, request_time=None),
    ]
    queue_df = waiting_holds_by_day(
        library(hold_requests=holds), date(2018, 1, 1), date(2018, 1, 5)
    )
    assert rows(queue_df.selectExpr("day(day)", "waiting", "requestors")) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 1, 1),
        (5, 1, 0),
    ]


def test_subtree_summary_counts_each_unit_in_a_cycle_once(library):
    units = [
        dict(id=11, parent_ou=12),
        dict(id=12, parent_ou=11),
        dict(id=13, parent_ou=12),
    ]
    loans = [loan(unit, 1, None, circ_lib=unit, usr=1) for unit in (11, 12, 13)]
    summary_df = org_subtree_summary(library(org_units=units, circulations=loans))
    assert rows(summary_df, "org_id", "unit_count", "loans", "borrowers") == [
        (11, 3, 3, 1),
        (12, 3, 3, 1),
        (13, 1, 1, 1),
    ]


def test_borrower_estimates_are_within_tolerance(spark, data_root):
    exact = {
        row[:3]: row[3]
        for row in run_sql(
            load_statement("exact_active_borrowers"), data_root / "sf0.1"
        )[1]
    }
    approx = {
        row[:3]: row[3]
        for row in rows(
            approx_active_borrowers(read_catalog(spark, str(data_root / "sf0.1")))
        )
    }
    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[key] - exact_count) <= max(0.05 * exact_count, 2)
        for key, exact_count in exact.items()
    )


def test_borrower_is_counted_once_in_each_total(library):
    loans = [
        loan(1, 1, "2018-01-05", usr=1),
        loan(2, 1, "2018-02-05", usr=1),
        loan(3, 1, "2018-02-06", usr=2),
    ]
    incomplete = [
        loan(4, 1, None, usr=3),
        loan(5, 1, "2018-01-05"),
        loan(6, 1, "2018-01-05", usr=3, circ_lib=None),
    ]
    expected_counts = [(None, 3, 2), ("2018-01", 1, 1), ("2018-02", 2, 2)]
    estimates_df = approx_active_borrowers(library(circulations=loans + incomplete))
    assert rows(estimates_df) == [
        (unit, *row) for unit in (None, 11) for row in expected_counts
    ]


def test_wait_percentiles_are_observed_values_within_rank_tolerance(spark, data_root):
    exact = dict(run_sql(load_statement("sorted_hold_waits"), data_root / "sf0.1")[1])
    approx = rows(
        approx_hold_wait_percentiles(read_catalog(spark, str(data_root / "sf0.1")))
    )
    assert {unit: count for unit, count, *_ in approx} == {
        unit: len(waits) for unit, waits in exact.items()
    }
    for unit, count, *estimates in approx:
        for quantile, wait in zip((0.5, 0.9, 0.99), estimates):
            ranks = range(
                bisect_left(exact[unit], wait) + 1, bisect_right(exact[unit], wait) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_waits_are_truncated_to_whole_seconds(library):
    captured = hold(
        1,
        "T",
        1,
        request_time=at("2018-01-01 00:00:00.9"),
        capture_time=at("2018-01-01 00:00:02.8"),
    )
    assert rows(approx_hold_wait_percentiles(library(hold_requests=[captured]))) == [
        (11, 1, 1, 1, 1)
    ]
