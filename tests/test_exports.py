"""End-to-end export tests: file contents, run logs, argument validation, failure recovery and reruns."""

import gzip
import json
import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark import org_scope, read_catalog
from shelfspark.feeds import backfill, stock_export, title_cache
from shelfspark.feeds.daily_export import export_all_time, export_daily
from shelfspark.feeds.weekly import export_weekly
from shelfspark.plans import feeds as feed_jobs
from shelfspark.plans.settings import EXAMPLE_SETTINGS
from shelfspark.sinks import text_files
from shelfspark.statements import load_statement
from tests.support import (
    assert_same_rows,
    at,
    copy,
    collect_in_order,
    loan,
    marc,
    rows,
    run_sql,
    title,
    values,
    volume,
)


@pytest.fixture
def sample(spark, folder):
    return read_catalog(spark, str(folder))


@pytest.fixture
def stated(folder):
    """Return a function that runs a feed's reference SQL on the sample tables and returns the rows as dicts."""

    def run_query(name: str, exclude_column: str = "") -> list[dict]:
        columns, result_rows = run_sql(load_statement(name), folder)
        return [
            {
                column: value
                for (column, _), value in zip(columns, row)
                if column != exclude_column
            }
            for row in result_rows
        ]

    return run_query


def content(path: Path) -> str:
    part_files = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(part_file.read_bytes() for part_file in part_files).decode()


def read_logged_events(folder: Path) -> list[tuple[str, str]]:
    entries = sorted(
        (json.loads(file.read_text()) for file in folder.glob("*.json")),
        key=lambda e: e["logged_at"],
    )
    return [(entry["event"], entry["detail"]) for entry in entries]


def quote_csv_field(text: str) -> str:
    return (
        text
        if re.fullmatch("[A-Za-z0-9]*", text)
        else '"' + text.replace('"', '""') + '"'
    )


def format_unquoted_field(value) -> str:
    return "" if value is None else str(value)


def format_daily_line(row: dict) -> str:
    fields = (
        (
            quote_csv_field(v.removesuffix("/").rstrip(" \t\n\r\v\f"))
            if isinstance(v, str)
            else format_unquoted_field(v)
        )
        for v in row.values()
    )
    return ",".join(fields)


def expected_daily_lines(stated, variant: str) -> dict[str, list[str]]:
    feeds = {
        "Items": stated(f"{variant}_items_feed"),
        "Circs": stated(f"{variant}_transactions_feed"),
        "Holds": stated(f"{variant}_holds_feed", exclude_column="hold_type"),
        "Metarecords": stated(f"{variant}_metarecords_feed"),
        "Orders": stated("orders_feed"),
        "Bibs": stated("titles_feed"),
    }
    return {
        feed: [format_daily_line(row) for row in feed_rows]
        for feed, feed_rows in feeds.items()
    }


def fail(*arguments, **options):
    raise OSError("the job was stopped")


def test_empty_feed_writes_header_only_file(library, tmp_path):
    report_df = export_all_time(
        library(), "CONS", at("2018-02-20"), str(tmp_path), feeds=["orders"]
    )
    assert rows(report_df) == [("Orders_all_time.csv", 0, 0)]
    assert (
        content(tmp_path / "Orders_all_time.csv")
        == "biblio_id,hold_count,holds_branch\n"
    )


def test_rerun_preserves_unrelated_files(library, tmp_path):
    unrelated_file = tmp_path / "Orders_20180220.csv" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        export_daily(library(), "CONS", "20180220", str(tmp_path), feeds=["Orders"])
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("single_first", [False, True])
def test_switching_between_file_and_directory_output_fails_fast(
    library, tmp_path, single_first
):
    def export(single_files: bool):
        return export_all_time(
            library(),
            "CONS",
            at("2018-02-20"),
            str(tmp_path),
            feeds=["Orders"],
            single_files=single_files,
        )

    assert (
        rows(export(single_first))
        == rows(export(single_first))
        == [("Orders_all_time.csv", 0, 0)]
    )
    events_before = read_logged_events(tmp_path / "run_log")
    with pytest.raises(FileExistsError, match="move it away"):
        export(not single_first)
    assert read_logged_events(tmp_path / "run_log") == events_before


def test_stock_feeds_accept_organisation_id(spark, data_root):
    folder = str(data_root / "sf0.001")
    name_settings = EXAMPLE_SETTINGS.updated({"organisation": "BR1"})
    id_settings = EXAMPLE_SETTINGS.updated(
        {"organisation_id": org_scope(read_catalog(spark, folder), "BR1").root}
    )
    results = [
        rows(feed_jobs.stock_holds_export(spark, folder, settings))
        for settings in (id_settings, name_settings, EXAMPLE_SETTINGS)
    ]
    assert [] != results[0] == results[1] != results[2]


def test_rerun_overwrites_daily_file_and_escapes_special_characters(
    library, tmp_path, monkeypatch
):
    def export(*barcodes):
        deleted = [
            copy(id, barcode=text, deleted=True, edit_date=at("2018-02-19"))
            for id, text in enumerate(barcodes)
        ]
        return export_daily(
            library(copies=deleted),
            "CONS",
            date(2018, 2, 20),
            str(tmp_path),
            feeds=["Circs"],
        )

    export("old")
    monkeypatch.setattr(text_files, "RECORDS_PER_PIECE", 1)
    expected_fields = {
        "Title /": "Title",
        "a//": '"a/"',
        "a/ \v": '"a/"',
        'a"\r\nb': '"a""\r\nb"',
        "é": '"é"',
    }
    expected_fields |= {"": "", None: ""}
    assert values(export(*expected_fields).filter("NOT is_header"), "line") == [
        f"{id},{field},,deleted,2018-02-19,BR1,"
        for id, field in enumerate(expected_fields.values())
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        {"organisation": ""},
        {"organisation": "NOPE"},
        {"feeds": ["Items", "Fines"]},
        {"run_date": "20180230"},
    ],
)
def test_daily_export_rejects_invalid_arguments_before_writing(
    library, tmp_path, mistake
):
    with pytest.raises(ValueError):
        export_daily(
            library(),
            **{"organisation": "CONS", "run_date": "20180220", "output": str(tmp_path)}
            | mistake,
        )
    assert not list(tmp_path.iterdir())


def test_weekly_export_writes_both_files_with_crlf(sample, stated, tmp_path):
    exported_rows = collect_in_order(
        export_weekly(sample, ["CONS"], at("2024-06-17 00:30"), str(tmp_path))
    )
    quoted_columns = ("branch_name", "postal_code", "address")
    for prefix, feed in (
        ("BRANCHDATA", "weekly_branch_feed"),
        ("LENDINGDATA", "weekly_lending_feed"),
    ):
        filename = f"{prefix}_CONS_06172024.csv"
        expected_lines = sorted(
            ",".join(
                (
                    quote_csv_field(format_unquoted_field(value))
                    if column in quoted_columns
                    else format_unquoted_field(value)
                )
                for column, value in row.items()
            )
            for row in stated(feed, exclude_column="branch_id")
        )
        header, *records, trailing_text = content(tmp_path / filename).split("\r\n")
        assert (header.endswith(",DateEnd"), sorted(records), trailing_text) == (
            True,
            expected_lines,
            "",
        )
        assert_same_rows(
            [r[1:] for r in exported_rows if r[0] == filename],
            [(True, header), *((False, x) for x in expected_lines)],
        )


def test_weekly_export_writes_files_and_log_per_organisation(library, tmp_path):
    export_weekly(
        library(), ["BR1", "BR3"], at("2018-02-19"), str(tmp_path), single_files=True
    )
    assert (tmp_path / "BRANCHDATA_BR3_02192018.csv").read_bytes() == (
        b"System_Code,Branch_Code,Branch_Name,Postal_Code,Address,User_Count,DateEnd\r\nBR3,BR3,East,,,0,02/19/2018\r\n"
    )
    assert [event for event, _ in read_logged_events(tmp_path / "BR1_export_log")] == [
        "started",
        "wrote",
        "wrote",
        "finished",
    ]


@pytest.mark.parametrize(
    "organisations", [[], [""], ["BR1", "NOPE"], ["../BR1"], "BR1"]
)
def test_weekly_export_rejects_invalid_organisations(library, tmp_path, organisations):
    with pytest.raises(ValueError):
        export_weekly(library(), organisations, at("2018-02-19"), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_stock_bundle_is_single_ordered_file_with_correct_trailer_counts(
    sample, stated, tmp_path, monkeypatch
):
    def format_record(layout: str, row: dict) -> str:
        def format_field(name: str) -> str:
            value = row.get(name, name)
            text = (
                f"{value:%Y%m%d}"
                if isinstance(value, date)
                else format_unquoted_field(value)
            )
            return (
                text
                if not text
                or name in ("bib_id", "checkouts", "renewals", "price_cents")
                else f"##{text}##"
            )

        return ",".join(map(format_field, layout.split(",")))

    title_layout = "BIB,bib_id,LIB,isbn,title,author,edition,pub_year,publisher,price_cents,item_type,class_number,20240620"
    item_layout = (
        "HOLD,bib_id,LIB,branch,last_loan_branch,barcode,last_use,checkouts,renewals,status,date_added,price_cents,,"
        "floating,,,note,20240620,location,,call_number,,,,isbn"
    )
    titles = sorted(
        (2, row["bib_id"], format_record(title_layout, row))
        for row in stated("stock_titles_feed")
    )
    items = sorted(
        (3, row["copy_id"], format_record(item_layout, row))
        for row in stated("stock_items_feed")
    )
    header = (1, 0, "##HEADER##,##DAT##,##20240620##,##LIB##,,,##USA##")
    expected = [
        header,
        *titles,
        *items,
        (4, 0, f"##TRAILER##,{len(titles)},{len(items)}"),
    ]

    monkeypatch.setattr(text_files, "RECORDS_PER_PIECE", 300)
    assert (
        rows(
            stock_export.export_stock_bundle(
                sample, "LIB", 1, "20240620", str(tmp_path)
            )
        )
        == expected
    )
    output_text = gzip.decompress(
        (tmp_path / "LIB20240620.DAT.gz").read_bytes()
    ).decode()
    assert output_text == "".join(line + "\n" for _, _, line in expected)


def test_failed_export_preserves_previous_file_and_rerun_overwrites_it(
    sample, tmp_path, monkeypatch
):
    output_path = tmp_path / "Holds-LIB20240620.csv.gz"
    output_path.write_bytes(b"last run")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(text_files, "join_pieces", fail)
        stock_export.export_stock_holds(
            sample, "LIB", "CONS", "20240620", str(tmp_path)
        )
    assert output_path.read_bytes() == b"last run"
    assert read_logged_events(tmp_path / "run_log")[-1][0] == "failed"

    lines = values(
        stock_export.export_stock_holds(
            sample, "LIB", "CONS", "20240620", str(tmp_path)
        ),
        "line",
    )
    output_text = gzip.decompress(output_path.read_bytes()).decode()
    assert sorted(output_text.split("\n")) == sorted(
        "".join(line + "\n" for line in lines).split("\n")
    )
    assert ("wrote", f"{output_path.name}: {len(lines)} records") in read_logged_events(
        tmp_path / "run_log"
    )
    assert not list(tmp_path.glob("working-*"))


@pytest.mark.parametrize("changes_per_base", [0, 10])
def test_title_cache_refreshes_incrementally_and_recovers_from_failure(
    spark, library, tmp_path, monkeypatch, changes_per_base
):
    monkeypatch.setattr(title_cache, "CHANGES_PER_BASE", changes_per_base)

    def refresh(title_text: str, now: str, stocked_ids: list[int], **changes: dict):
        records = [
            title(id, marc=marc(("245", f"a{title_text}")), edit_date=at("2017-01-01"))
            for id in range(1, 7)
        ]
        catalog = library(
            bib_records=[
                record | changes.get(f"title_{record['id']}", {}) for record in records
            ],
            call_numbers=[volume(id, id) for id in stocked_ids],
            copies=[copy(id, call_number=id) for id in stocked_ids],
        )
        return title_cache.refresh_title_cache(catalog, scope, str(tmp_path), at(now))

    def read_cached_rows(cache_scope):
        return rows(title_cache.read_title_cache(spark, cache_scope, str(tmp_path)))

    scope = org_scope(library(), "CONS")
    refresh("old", "2018-01-01", [1, 2, 3, 5, 6])
    rows_before = read_cached_rows(scope)
    changes = dict(
        title_2={"edit_date": at("2018-01-15")},
        title_3={"deleted": True},
        title_6={"deleted": True},
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(title_cache._Manifest, "_asdict", fail)
        refresh("new", "2018-02-01", [1, 2, 4, 6], **changes)
    assert read_cached_rows(scope) == rows_before

    result_df = refresh("new", "2018-02-01", [1, 2, 4, 6], **changes)
    assert rows(result_df, "biblio_id", "title", "last_update", "outcome") == [
        (1, "old", at("2018-01-01"), "kept"),
        (2, "new", at("2018-02-01"), "refreshed"),
        (4, "new", at("2018-02-01"), "added"),
        (5, "old", at("2018-01-01"), "kept"),
        (6, "new", at("2018-02-01"), "added"),
    ]
    rows_after = read_cached_rows(scope)
    written_paths = set(tmp_path.rglob("*"))
    refresh("new", "2018-02-01", [1, 2, 4, 6], **changes)
    assert (
        read_cached_rows(scope) == rows_after
        and set(tmp_path.rglob("*")) == written_paths
    )
    assert read_cached_rows(org_scope(library(), "BR1")) == []


def test_title_cache_writes_only_changed_rows_until_compaction_threshold(
    spark, library, tmp_path
):
    def refresh(day: int, edited_ids: range) -> int:
        """Edit the given subset of twenty titles, refresh the cache and return the number of rows written."""
        existing_files = set(tmp_path.rglob("*.parquet"))
        edit_days.update(dict.fromkeys(edited_ids, day))
        catalog = library(
            bib_records=[
                title(
                    id,
                    marc=marc(("245", f"a{edit_day}")),
                    edit_date=at(f"2018-01-{edit_day}"),
                )
                for id, edit_day in edit_days.items()
            ],
            call_numbers=[volume(id, id) for id in edit_days],
            copies=[copy(id, call_number=id) for id in edit_days],
        )
        cache_df = title_cache.refresh_title_cache(
            catalog, org_scope(catalog, 1), str(tmp_path), at(f"2018-01-{day}")
        )
        assert rows(cache_df, "biblio_id", "title") == [
            (id, str(edit_day)) for id, edit_day in edit_days.items()
        ]
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - existing_files
        )

    edit_days = {}
    edit_batches = [range(20), range(0), range(2), range(1, 3), range(5, 7)]
    assert [
        refresh(day, edited_ids) for day, edited_ids in enumerate(edit_batches, 10)
    ] == [20, 0, 2, 3, 20]


def test_backfill_resumes_after_failure_and_overwrites_only_requested_dates(
    spark, library, tmp_path, monkeypatch
):
    def run_backfill(start_date: str, end_date: str, loan_days: list[int]):
        loans = [loan(id, 1, f"2018-02-{day}") for id, day in enumerate(loan_days)]
        catalog = library(copies=[copy(1)], circulations=loans)
        backfill.backfill_transactions(
            catalog, "CONS", start_date, end_date, str(tmp_path)
        )

    def read_stored_days():
        return [
            run_date.day
            for run_date in values(
                backfill.read_transactions(spark, str(tmp_path)), "run_date"
            )
        ]

    batch_start_days = []
    build_transactions = backfill.transactions_by_run_date

    def fail_on_second_batch(catalog, scope, first, last, excluded):
        batch_start_days.append(first.day)
        return (
            fail()
            if len(batch_start_days) == 2
            else build_transactions(catalog, scope, first, last, excluded)
        )

    monkeypatch.setattr(backfill, "DATES_PER_STEP", 2)
    monkeypatch.setattr(backfill, "transactions_by_run_date", fail_on_second_batch)
    with pytest.raises(OSError):
        run_backfill("20180211", "20180214", [10, 11, 12, 13])
    run_backfill("20180211", "20180214", [10, 11, 12, 13])
    assert (batch_start_days, read_stored_days()) == ([11, 13, 13], [11, 12, 13, 14])

    run_backfill("20180212", "20180213", [11, 11, 13, 13])
    assert read_stored_days() == [11, 12, 12, 14]


@pytest.mark.parametrize(
    "dates",
    [("20180214", "20180211"), ("2018-02-11", "20180214"), ("20180211", "20180231")],
)
def test_backfill_rejects_invalid_dates(library, tmp_path, dates):
    with pytest.raises(ValueError):
        backfill.backfill_transactions(library(), "CONS", *dates, str(tmp_path))
    assert not list(tmp_path.iterdir())
