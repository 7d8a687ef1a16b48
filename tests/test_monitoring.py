"""Tests for alerts and host metrics against hand-computed results. All log lines and samples are synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shelfspark import Period
from shelfspark.functions.numbers import AlertThresholds
from shelfspark.monitoring import alerts, cpu, hosts
from shelfspark.monitoring.anomalies import host_anomaly_scores
from shelfspark.monitoring.background_jobs import (
    failed_job_definitions,
    pending_job_backlog,
)
from shelfspark.monitoring.logs import parse_lines
from tests.support import at, collect_in_order, log_records, rows, table

DISCONNECT_MESSAGE = "peer IS NOT CONNECTED TO THE NETWORK"


def sample(time: str, host: str = "app1", **readings) -> dict:
    return dict(host=host, ts=at(f"2018-02-19 {time}"), **readings)


def test_parse_lines_requires_valid_timestamp_and_host(spark):
    valid_lines = {
        "2016-02-29 23:59:59 app1  a\nb ": " a\nb ",
        "2016-02-29 23:59:59 app1 ": "",
    }
    malformed_lines = [
        "2018-02-29 10:00:00 app1 no such day",
        "2018-02-19 24:00:00 app1 no such hour",
        "2018-02-19 10:00:60 app1 no such second",
        "2018-2-19 10:00:00 app1 short month",
        " 2018-02-19 10:00:00 app1 indented",
        "2018-02-19 10:00:00  no host",
        "2018-02-19 10:00:00 app1",
        "",
    ]
    parsed_df = parse_lines(
        table(
            spark, "log_lines", log_records("system", [*valid_lines, *malformed_lines])
        )
    )
    assert collect_in_order(parsed_df, "ts", "host", "message") == [
        *(
            (at("2016-02-29 23:59:59"), "app1", message)
            for message in valid_lines.values()
        ),
        *[(None, None, None)] * len(malformed_lines),
    ]


def test_disconnect_alerts_warn_at_12_and_are_critical_at_20(spark):
    counts_by_hour = {1: 11, 2: 12, 3: 20}
    lines = [
        f"2018-02-19 0{hour}:30:00 app{n % 2} {DISCONNECT_MESSAGE}"
        for hour in counts_by_hour
        for n in range(counts_by_hour[hour])
    ]
    lines.append("2018-02-19 00:00:00 app1 fine")
    alerts_df = alerts.disconnect_alerts(
        table(spark, "log_lines", log_records("system", lines))
    )
    assert [row[1:] for row in rows(alerts_df)] == [
        (0, 0, None, None),
        (11, 0, None, None),
        (12, 1, "app1", 6),
        (20, 2, "app1", 10),
    ]


def test_burst_windows_slide_across_midnight(spark):
    lines = [
        f"2018-02-19 23:{time} app1 Returning NULL"
        for time in ("58:00", "59:59", "59:59")
    ]
    bursts_df = alerts.null_response_bursts(
        table(spark, "log_lines", log_records("gateway", lines)),
        2,
        AlertThresholds(2, 3),
    )
    assert rows(bursts_df) == [
        (at("2018-02-19 23:58"), 1, 0),
        (at("2018-02-19 23:59"), 3, 2),
        (at("2018-02-20 00:00"), 3, 2),
        (at("2018-02-20 00:01"), 2, 1),
    ]


def test_worker_saturation_severity_uses_exact_arithmetic(spark):
    pools = [
        "14/20",
        "15/20",
        "18/20",
        "7/9",
        "5/0",
        "1234567890/5",
        "1/20, drone count: 20/20",
        "9" * 30 + "/1",
    ]
    lines = [
        *(f"SERVICE (a) : Drone Count: {pool}" for pool in pools),
        "service (a) : drone count: 20/20",
    ]
    saturation_df = alerts.worker_saturation(
        table(spark, "log_lines", log_records("stats", lines))
    )
    assert rows(saturation_df, "seq", "percent", "severity", "host") == [
        (2, 75, 1, None),
        (3, 90, 2, None),
        (4, 78, 1, None),
    ]


def test_service_health_reports_max_hourly_severity_and_warns_on_empty_hours(spark):
    lines = [
        "2018-02-19 01:00:00 app1 master count: 0, controller count: 0",
        "2018-02-19 01:30:00 app1 SERVICE drone count: 15/20",
        "2018-02-19 05:00:00 app1 SERVICE drone count: 1/20",
    ]
    stats_df = table(spark, "log_lines", log_records("stats", lines))
    health_df = alerts.service_health(
        stats_df, at("2018-02-19 01:10"), at("2018-02-19 02:10")
    )
    assert [(hour.hour, *rest) for hour, *rest in rows(health_df)] == [
        (1, 2, 1, 1, 2),
        (2, 0, 0, 0, 1),
        (5, 1, 0, 0, 0),
    ]


def test_background_job_checks_accept_single_day_period_and_custom_thresholds(library):
    events = [
        dict(event_time=at("2018-02-19"), type_id=1, state="error"),
        dict(event_time=at("2018-02-19"), type_id=2, state="pending", error_output=7),
        dict(event_time=at("2018-02-19"), type_id=404, state="error"),
        dict(event_time=at("2018-02-20"), type_id=1, state="pending"),
    ]
    catalog = library(
        lookups=[dict(kind="job_definition", id=id, name="Notice") for id in (1, 2)],
        action_events=[
            dict(id=id, kind="job", **event) for id, event in enumerate(events)
        ],
    )
    failures_df = failed_job_definitions(catalog, Period.parse("2018-02-19"))
    assert rows(failures_df) == [(date(2018, 2, 19), 2, "Notice,Notice", 2)]
    assert rows(pending_job_backlog(catalog, AlertThresholds(1, 2))) == [(2, 1)]


def test_cpu_intervals_skip_invalid_samples_and_are_null_across_reboots(spark):
    samples = [
        sample("00:00", proc_stat="cpu 0 0 0 0 0 0 0 0"),
        sample("00:01", proc_stat="cpu  20 0 10 60 5 0 0 5 99 99"),
        sample("00:01", proc_stat="cpu  20 0 10 60 5 0 0 5 99 99"),
        sample("00:02", proc_stat="cpu 21 0 10"),
        sample("00:03", proc_stat="cpu 21 0 10 60 5 0 0 " + "1" * 19),
        sample("00:04"),
        sample("07:00", proc_stat="cpu 21 0 10 62 5 0 0 5"),
        sample("07:01", proc_stat="cpu 21 0 10 62 5 0 0 5"),
        sample("07:02", proc_stat="cpu 1 0 10 999 5 0 0 5"),
    ]
    actual = rows(cpu.cpu_utilisation(table(spark, "host_samples", reversed(samples))))
    assert [
        (f"{previous_ts:%H:%M}-{ts:%H:%M}", *percentages)
        for _, ts, previous_ts, *percentages in actual
    ] == [
        ("00:00-00:01", 20, 60, 5, 5),
        ("00:01-07:00", Decimal("33.33"), Decimal("66.67"), 0, 0),
        ("07:00-07:01", None, None, None, None),
        ("07:01-07:02", None, None, None, None),
    ]


def test_hourly_cpu_sums_max_counter_values_without_overflow(spark):
    readings = ["cpu" + f" {value}" * 8 for value in (0, 10**18 - 1) * 2]
    samples_df = table(
        spark,
        "host_samples",
        [sample(f"00:0{n}", proc_stat=text) for n, text in enumerate(readings)],
    )
    assert rows(cpu.hourly_cpu_utilisation(samples_df), "intervals", "user_pct") == [
        (2, 12.5)
    ]


def test_memory_gauges_use_last_line_with_exact_name_match(spark):
    samples = [
        sample(
            "00:00",
            meminfo="MemTotal: 800 kB\nMemFree: 5 kB\nMemFree:\t1 kB\nBuffers: 2\nCached: 3\nSwapCached: 9",
        ),
        sample(
            "00:01",
            meminfo="MemTotal: 0 kB\nMemFree: 1 kB\nBuffers: 1234567890123 kB\nCached:",
        ),
    ]
    assert [
        row[2:]
        for row in rows(
            hosts.memory_utilisation(table(spark, "host_samples", samples * 2))
        )
    ] == [
        (
            800,
            1,
            2,
            3,
            6,
            Decimal("0.13"),
            Decimal("0.25"),
            Decimal("0.38"),
            Decimal("0.75"),
        ),
        (0, 1, None, None, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("services", "census"),
    [(None, [("a", 1, 2, 5), ("b'", 0, 0, None)]), (["off"], [("off", 0, 1, None)])],
)
def test_counts_processes_for_selected_services(library, services, census):
    processes = ["AppBus LISTENER [a]", "AppBus Drone [a]", "AppBus drone [a]"]
    processes += ["AppBus Router [a] AppBus Drone [a]", None]
    catalog = library(
        lookups=[
            dict(kind="service", id=1, name="a", active=True, max_children=5),
            dict(kind="service", id=2, name="b'", active=True),
            dict(kind="service", id=3, name="off", active=False),
        ],
        host_samples=[sample("00:00", processes=[*processes, "AppBus Drone [off]"])] * 2
        + [sample("00:01")],
    )
    assert (
        rows(
            hosts.service_census(catalog, services),
            "service",
            "listeners",
            "drones",
            "max_children",
        )
        == census
    )


def test_anomalies_are_scored_against_per_host_baseline(library):
    samples, lines = [], []
    for host, baseline_load, baseline_errors in (("calm", 10, 0), ("busy", 90, 20)):
        busy = idle = 0
        for hour in range(24):
            load = 90 if (host, hour) == ("calm", 7) else baseline_load + hour % 3
            errors = 20 if (host, hour) == ("calm", 15) else baseline_errors + hour % 2
            mem_free = 10 if (host, hour) == ("busy", 20) else 60
            busy = busy + load
            idle = idle + 100 - load
            ts = at("2018-02-19") + timedelta(hours=hour)
            meminfo = f"MemTotal: 100\nMemFree: {mem_free}\nBuffers: 0\nCached: 0"
            samples.append(
                dict(
                    host=host,
                    ts=ts,
                    proc_stat=f"cpu {busy} 0 0 {idle} 0 0 0 0",
                    meminfo=meminfo,
                )
            )
            lines += [f"{ts} {host} {DISCONNECT_MESSAGE}"] * errors
    catalog = library(host_samples=samples, log_lines=log_records("system", lines))
    scores = rows(
        host_anomaly_scores(catalog), "host", "hour_start", "cause", "unusual"
    )
    assert len(scores) == 48
    assert [
        (host, hour.hour, cause)
        for host, hour, cause, is_anomaly in scores
        if is_anomaly
    ] == [
        ("busy", 20, "memory_used_pct"),
        ("calm", 7, "cpu_busy_pct"),
        ("calm", 15, "disconnects"),
    ]
