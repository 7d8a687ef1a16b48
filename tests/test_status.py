"""Tests for status checks, the statistics collector, and sessionisation. All log lines and tokens are synthetic."""

import re

import pytest

from shelfspark import read_catalog
from shelfspark.monitoring import alerts
from shelfspark.monitoring.collector import stats_lines, write_stats_logs
from shelfspark.monitoring.sessions import log_sessions
from shelfspark.monitoring.status import check_status
from shelfspark.plans.monitoring import monitoring_status_run
from shelfspark.session import configured
from shelfspark.sources.log_files import read_log_files
from shelfspark.statements import load_statement
from shelfspark.streaming.tail import LogTail
from tests.support import (
    assert_matches_sql,
    at,
    log_records,
    physical_plan,
    rows,
    table,
    values,
)


def test_example_checks_match_reference_sql(spark, folder):
    status = monitoring_status_run(spark, str(folder))
    assert (
        assert_matches_sql(
            status.drop("status_line"), load_statement("check_findings"), folder
        )
        == 25
    )
    for observed, severity, line in rows(status, "observed", "severity", "status_line"):
        assert (
            line.startswith(("OK", "WARN", "CRIT")[severity])
            and f" {observed} " in line
        )


def test_each_check_uses_its_own_window_ending_at_check_time(library):
    def make_logs(
        family: str, message: str, *bursts: tuple[str, str, int]
    ) -> list[dict]:
        return log_records(
            family,
            [
                f"2018-02-{time} {host} {message}"
                for time, host, count in bursts
                for _ in range(count)
            ],
        )

    def make_failed_event(id: int, definition_id: int, time: str) -> dict:
        return dict(
            id=id,
            kind="job",
            type_id=definition_id,
            state="error",
            event_time=at(f"2018-02-{time}"),
        )

    disconnects = (
        ("19 23:59:59", "a", 50),
        ("20 00:05:00", "b", 12),
        ("20 00:05:01", "c", 50),
    )
    null_responses = (
        ("19 23:49:59", "a", 50),
        ("19 23:50:00", "b", 19),
        ("20 00:01:00", "a", 1),
    )
    catalog = library(
        log_lines=[
            *make_logs("system", "IS NOT CONNECTED TO THE NETWORK", *disconnects),
            *make_logs("gateway", "Returning NULL", *null_responses),
            *make_logs("stats", "master count: 0", ("19 23:59:59", "a", 1)),
        ],
        lookups=[dict(kind="job_definition", id=id) for id in (1, 2, 3)],
        action_events=[
            *(make_failed_event(id, 1, "20 00:00") for id in (1, 2)),
            *(
                make_failed_event(3, 2, "19 23:59"),
                make_failed_event(4, 3, "20 00:06"),
                make_failed_event(5, 404, "20 00:01"),
            ),
            dict(id=6, kind="job", state="pending", event_time=at("2030-01-01")),
        ],
    )
    assert rows(
        check_status(catalog, [at("2018-02-20 00:05")]),
        "check_name",
        "observed",
        "severity",
        "top_host",
    ) == [
        ("disconnects", 12, 1, "b"),
        ("failed_jobs", 1, 2, None),
        ("null_responses", 20, 2, "a"),
        ("pending_jobs", 1, 0, None),
        ("services", 0, 1, None),
    ]
    assert values(check_status(catalog, checks=["disconnects"]), "status_line") == [
        "OK disconnects: 0 lost connections this hour"
    ]


@pytest.mark.parametrize("choice", [[], ["weather"], "CPU"])
def test_rejects_invalid_checks_and_metric_kinds(library, choice):
    for job in (
        lambda: check_status(library(), checks=choice),
        lambda: stats_lines(library(), choice),
    ):
        with pytest.raises(ValueError, match="choose one or more"):
            job()


def test_stats_lines_formats_host_samples(library):
    meminfo = "MemTotal: 1000 kB\nMemFree: 5 kB\nBuffers: 100 kB\nCached: 395 kB"
    workers = ["AppBus Listener [circ]", *["AppBus Drone [circ]"] * 3]
    second_sample = dict(
        ts=at("2018-02-19 10:00:15.9"),
        proc_stat="cpu 1 0 0 199 0 0 0 0",
        meminfo=meminfo,
        processes=workers,
    )
    samples = [
        dict(
            ts=at("2018-02-19 09:59:59"),
            proc_stat="cpu 0 0 0 0 0 0 0 0",
            meminfo="MemTotal: 1",
        ),
        second_sample,
        second_sample,
    ]
    catalog = library(
        host_samples=[dict(host="app1", **sample) for sample in samples],
        lookups=[
            dict(kind="service", id=1, name="circ", active=True, max_children=4),
            dict(kind="service", id=2, name="old"),
        ],
    )
    prefix = "2018-02-19 10:00:15 app1 stats: "
    memory_sizes = (
        "total:1000 kB, free:5 kB, buffers:100 kB, cached:395 kB, available:500 kB"
    )
    assert rows(stats_lines(catalog), "line", "severity") == [
        (f"{prefix}CPU : user:0.50, idle:99.50, iow:0.00, steal:0.00", 0),
        (
            f"{prefix}RAM : {memory_sizes}, free%:0.50, buffers%:10.00, cached%:39.50, available%:50.00",
            0,
        ),
        (f"{prefix}SERVICE (circ) : listener count: 1, drone count: 3/4", 1),
    ]
    assert rows(
        stats_lines(catalog, ["SERVICE"], ["old"]), "log_path", "line", "severity"
    ) == [
        (
            "2018/02/19/stats.10.log",
            f"{prefix}SERVICE (old) : listener count: 0, drone count: 0/",
            2,
        )
    ]


def test_each_metric_is_parsed_once_without_codegen_fallback(spark, data_root):
    with configured(
        spark,
        {
            "spark.sql.codegen.fallback": "false",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        lines = stats_lines(read_catalog(spark, str(data_root / "sf0.001")))
        assert (
            len(re.findall(r"regexp_extract_all\(meminfo", physical_plan(lines))) == 4
        )
        assert {kind for _, _, _, kind, *_ in rows(lines)} == {"CPU", "RAM", "SERVICE"}


def test_collector_output_round_trips_through_log_checks(spark, data_root, tmp_path):
    catalog = read_catalog(spark, str(data_root / "sf0.001"))
    root = tmp_path / "logs"
    written = write_stats_logs(catalog, str(root / "fleet")).selectExpr(
        "'fleet/' || log_path AS path", "line", "severity"
    )
    lines = read_log_files(spark, str(root), ["stats"])
    assert (
        rows(alerts.with_line_severity(lines), "log_path", "line", "severity")
        == rows(written)
        != []
    )
    tailed = LogTail(spark, str(root), str(tmp_path / "tail")).run()
    assert rows(tailed, "line", "severity") == rows(written.drop("path"))
    with pytest.raises(FileExistsError, match="already has the log"):
        write_stats_logs(catalog, str(root / "fleet"))


def test_sessions_link_exact_request_ids_and_tokens_in_any_order(spark):
    def make_log_line(
        time: str, request_id: str, message: str, level: str = "INFO"
    ) -> str:
        return f"[2018-02-{time}] svc [{level}:1:File.pm:0:{request_id}] {message}"

    token_a, token_b = "a" * 32, "b" * 32
    lines = [
        make_log_line("19 10:00:05", "1", token_a),
        "no term at all",
        make_log_line("30 10:00:00", "2", token_b, "ERR"),
        make_log_line("19 10:00:01", "3", token_b + "ff"),
        make_log_line("19 10:00:09", "3", token_a),
        make_log_line("19 10:00:00", "03", "another request"),
        f"cut off {'c' * 32}",
    ]
    assert rows(
        log_sessions(table(spark, "log_lines", log_records("trace", lines)))
    ) == [
        (1, 5, 4, 3, 2, 1, at("2018-02-19 10:00:01"), at("2018-02-19 10:00:09")),
        (6, 6, 1, 1, 0, 0, at("2018-02-19 10:00:00"), at("2018-02-19 10:00:00")),
        (7, 7, 1, 0, 1, 0, None, None),
    ]
