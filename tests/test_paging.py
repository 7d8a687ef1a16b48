"""Tests that pages match the batch job's alerts for closed windows in any arrival order. All lines are synthetic."""

from datetime import timedelta

import pytest

from shelfspark import read_catalog
from shelfspark.monitoring import alerts
from shelfspark.sources.catalog import read_table_stream
from shelfspark.streaming import logs
from shelfspark.streaming.paging import Pager
from tests.support import (
    append_parquet_file,
    at,
    log_records,
    rows,
    simulate_crash_before_checkpoint,
)

DISCONNECT_LINE = "2018-02-19 10:00:00 app1 peer IS NOT CONNECTED TO THE NETWORK"
EMPTY_RESPONSE_LINE = "2018-02-19 10:05:00 app2 Returning NULL"


@pytest.fixture
def totals(spark, tmp_path):
    return lambda job: job(
        read_table_stream(spark, str(tmp_path), "log_lines", files_per_batch=1),
        str(tmp_path / "job"),
    )


def test_hourly_window_is_paged_once_on_close_even_without_new_data(totals, tmp_path):
    def run_pager(now: str) -> Pager:
        pager = Pager(
            totals(logs.disconnect_alerts), str(tmp_path / "job"), timedelta(hours=1)
        )
        pager.catch_up(at(f"2018-02-19 {now}"))
        return pager

    warning_page = (12, 1, at("2018-02-19 11:00"))
    critical_page = (22, 2, at("2018-02-19 18:00"))
    append_parquet_file(
        tmp_path,
        "log_lines",
        log_records(
            "system", [*[DISCONNECT_LINE] * 12, "2099-01-01 00:00:00 app2 wrong clock"]
        ),
    )
    assert run_pager("10:59:59").pages().isEmpty()
    run_pager("11:00")
    append_parquet_file(
        tmp_path, "log_lines", log_records("system", [DISCONNECT_LINE], 20)
    )
    assert rows(run_pager("12:00").pages(), "matches", "severity", "raised_at") == [
        warning_page
    ]

    append_parquet_file(
        tmp_path, "log_lines", log_records("system", [DISCONNECT_LINE] * 9, 30)
    )
    pager = run_pager("18:00")
    assert rows(pager.pages(), "matches", "severity", "raised_at") == [
        warning_page,
        critical_page,
    ]
    assert rows(pager.result(), "matches", "severity", "raised_at") == [critical_page]


def test_late_burst_from_second_relay_is_paged_after_crash(spark, totals, tmp_path):
    def make_pager() -> Pager:
        return Pager(
            totals(logs.null_response_bursts),
            str(tmp_path / "job"),
            timedelta(minutes=1),
        )

    append_parquet_file(
        tmp_path,
        "log_lines",
        log_records(
            "gateway",
            ["2018-02-19 10:59:00 app1 fine"],
            1,
            "a/2018/02/19/gateway.10.log",
        ),
    )
    assert make_pager().catch_up(at("2018-02-19 10:10")).isEmpty()
    for first_seq in (100, 200):
        append_parquet_file(
            tmp_path,
            "log_lines",
            log_records(
                "gateway",
                [EMPTY_RESPONSE_LINE] * 15,
                first_seq,
                "b/2018/02/19/gateway.10.log",
            ),
        )
    simulate_crash_before_checkpoint(totals(logs.null_response_bursts))
    assert make_pager().catch_up(at("2018-02-19 10:10")).count() == 5
    pages_df = make_pager().catch_up(at("2018-02-19 11:00"))
    expected = rows(
        alerts.null_response_bursts(read_catalog(spark, str(tmp_path)).log_lines)
    )
    assert (
        len(expected) == 16
        and rows(pages_df.drop("raised_at"))
        == rows(make_pager().pages().drop("raised_at"))
        == expected
    )
