"""Tests that snapshot fingerprints identify changed loan months so downstream jobs can prune the other partitions."""

from pathlib import Path

import pytest

from shelfspark import Catalog, read_catalog
from shelfspark.feeds.usage_summaries import refresh_usage
from shelfspark.plans.feeds import catalog_changes, usage_summary_update
from shelfspark.plans.settings import EXAMPLE_SETTINGS
from shelfspark.sources import changes
from shelfspark.sources.loan_months import find_changed_months, get_usage_fingerprints
from shelfspark.sources.snapshot import store_snapshot
from shelfspark.storage import sizes
from tests.support import at, get_file_stats, loan, rows, table

# These must not be the earliest loans, because a snapshot's schema is validated from the footer of its first file.
UNCHANGED_LOANS = [loan(1, 1, "2017-01-10"), loan(2, 2, "2017-01-31 23:59:59.999999")]
OLD_LOANS = [
    *UNCHANGED_LOANS,
    loan(3, 1, "2016-05-31"),
    loan(4, 3, "2017-07-07", usr=1),
    loan(5, 3, "2018-01-01"),
    loan(6, 1, None),
]
NEW = [
    loan(3, 1, "2016-06-01"),
    loan(4, 3, "2017-07-07", usr=2),
    loan(6, 1, None, checkin_time=at("2019-01-01")),
    loan(7, None, "2019-02-02"),
    *UNCHANGED_LOANS[::-1],
]


@pytest.fixture(scope="module")
def snapshots(spark, tmp_path_factory) -> list[Catalog]:
    """Return old, new and empty snapshots. Reading the unchanged partition of the first two fails the job."""
    snapshot_dir = tmp_path_factory.mktemp("snapshots")
    snapshot_tables = (
        {"circulations": table(spark, "circulations", loans)}
        for loans in (OLD_LOANS, NEW, [])
    )
    paths = [
        store_snapshot(spark, loans, str(snapshot_dir)) for loans in snapshot_tables
    ]
    partition_files = list(
        snapshot_dir.glob("*/circulations.parquet/start_month=2017-01-01/*.parquet")
    )
    assert len(partition_files) == 2
    for file in partition_files:
        # Deliberately corrupt the file so that any read fails.
        file.write_bytes(b"not to be read")
    return [read_catalog(spark, path) for path in paths]


def changes_between(old: Catalog, new: Catalog, output_dir: Path) -> list[tuple]:
    overrides = {
        "output": output_dir,
        "compared_tables": "circulations",
        "earlier_snapshot": old.location,
    }
    return rows(
        catalog_changes(new.spark, new.location, EXAMPLE_SETTINGS.updated(overrides))
    )


def test_detects_months_with_inserted_updated_moved_or_deleted_loans(snapshots):
    old, new, empty = snapshots
    assert find_changed_months(old, new) == {
        "2016-05",
        "2016-06",
        "2017-07",
        "2018-01",
        "2019-02",
        "undated",
    }
    assert find_changed_months(new, new) == find_changed_months(empty, empty) == set()
    assert find_changed_months(empty, old) == {
        "2016-05",
        "2017-01",
        "2017-07",
        "2018-01",
        "undated",
    }


def test_fingerprints_are_recomputed_when_loans_table_is_overridden(spark, snapshots):
    old, new, _ = snapshots
    overridden = old.with_tables(circulations=table(spark, "circulations", NEW))
    assert find_changed_months(old, overridden) is None
    assert (
        get_usage_fingerprints(overridden)
        == get_usage_fingerprints(new)
        != get_usage_fingerprints(old)
    )


def test_change_set_reads_only_changed_months(snapshots, tmp_path):
    old, new, _ = snapshots
    assert [change[1:] for change in changes_between(old, new, tmp_path)] == [
        (3, "update", "xact_start"),
        (4, "update", "usr"),
        (5, "delete", None),
        (6, "update", "checkin_time"),
        (7, "insert", None),
    ]
    assert changes_between(new, new, tmp_path) == []


def store_snapshot_pair(
    spark, base_dir: Path, old_loans: list[dict], new_loans: list[dict]
) -> list[Catalog]:
    snapshot_tables = (
        {"circulations": table(spark, "circulations", loans)}
        for loans in (old_loans, new_loans)
    )
    return [
        read_catalog(spark, store_snapshot(spark, loans, str(base_dir / "snapshots")))
        for loans in snapshot_tables
    ]


@pytest.mark.parametrize("broadcast_limit", [sizes.BROADCAST_LIMIT_BYTES, -1])
def test_month_with_only_deletes_is_not_rescanned(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    unchanged_loan = loan(3, 1, "2016-05-02")
    old_loans = [loan(2, 1, "2016-05-01"), unchanged_loan, loan(4, 1, "2018-01-01")]
    new_loans = [
        loan(1, 1, "2018-02-01"),
        unchanged_loan,
        loan(4, 1, "2018-01-01", usr=1),
    ]
    old, new = store_snapshot_pair(spark, tmp_path, old_loans, new_loans)
    original_materialise = changes.materialise

    def materialise_then_corrupt(keys, purpose):
        materialised = original_materialise(keys, purpose)
        partition_files = list(
            tmp_path.glob(
                "snapshots/*/circulations.parquet/start_month=2016-05-01/*.parquet"
            )
        )
        assert len(partition_files) == 2
        for file in partition_files:
            # Deliberately corrupt the file so that a second read fails.
            file.write_bytes(b"not to be read")
        return materialised

    monkeypatch.setattr(changes, "materialise", materialise_then_corrupt)
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    actual = changes_between(old, new, tmp_path)
    assert [change[1:] for change in actual] == [
        (1, "insert", None),
        (2, "delete", None),
        (4, "update", "usr"),
    ]


def test_loans_with_duplicate_ids_are_compared_across_months(spark, tmp_path):
    unchanged_loan = loan(1, 1, "2018-01-01")
    old_loans = [
        unchanged_loan,
        loan(1, 1, "2016-05-01"),
        loan(2, 1, "2018-01-02"),
        loan(None, 1, None),
    ]
    old, new = store_snapshot_pair(
        spark, tmp_path, old_loans, [unchanged_loan, loan(None, 2, None)]
    )
    assert [change[1:] for change in changes_between(old, new, tmp_path)] == [
        (None, "update", "target_copy"),
        (1, "update", ""),
        (1, "update", "xact_start"),
        (2, "delete", None),
    ]


def test_usage_refresh_reads_only_months_whose_totals_may_have_changed(
    spark, snapshots, tmp_path
):
    settings = EXAMPLE_SETTINGS.updated({"output": tmp_path})
    snapshot_path = snapshots[1].location
    refresh_usage(
        table(spark, "circulations", OLD_LOANS), settings.folder(spark, "usage")
    )
    assert rows(
        usage_summary_update(spark, snapshot_path, settings),
        "copy_id",
        "month",
        "outcome",
    ) == [
        (1, None, "changed"),
        (1, "2016-06", "added"),
        (1, "2017-01", "kept"),
        (2, "2017-01", "kept"),
        (3, "2017-07", "kept"),
    ]
    assert {
        partition.name for partition in tmp_path.glob("usage/v*2/months/month=*")
    } == {"month=2016-06", "month=undated"}
    stats_before = get_file_stats(tmp_path)
    usage_summary_update(spark, snapshot_path, settings)
    assert get_file_stats(tmp_path) == stats_before
