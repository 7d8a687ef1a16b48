"""Tests for failure reporting. All log lines are synthetic."""

import pytest

from shelfspark import cli
from shelfspark.monitoring.failures import failure_report
from shelfspark.monitoring.status import check_status
from shelfspark.plans.monitoring import failure_report_run
from shelfspark.statements import load_statement
from tests.support import assert_matches_sql, at, log_records, rows, values

STATS_LINES = [
    "2018-02-19 09:59:59 app1 stats: SERVICE (old) : listener count: 0",
    "2018-02-19 10:00:00 app1 stats: SERVICE (circ) : listener count: 1, drone count: 15/20",
    "2018-02-19 10:05:00 app1 stats: SERVICE (circ) : listener count: 0, drone count: 19/21",
    "2018-02-19 10:05:00 app1 stats: SERVICE (circ) : listener count: 0, drone count: 19/21",
    "2018-02-19 10:01:00 app2 stats: SERVICE (a (b) SERVICE (c) : drone count: 3/4",
    "2018-02-19 10:02:00 app2 stats: SERVICE (cut off: master count: 0",
    "2018-02-19 10:20:01 app3 stats: controller count: 0",
    "2018-02-19 10:03 malformed: controller count: 0",
]


@pytest.fixture
def catalog(library):
    failures = [
        (1, "19 00:00"),
        (2, "19 10:20"),
        (3, "19 08:00"),
        (1, "18 23:59"),
        (1, "19 10:21"),
        (404, "19 09:00"),
    ]
    return library(
        log_lines=[
            *log_records("stats", STATS_LINES),
            *log_records("system", STATS_LINES, 100),
        ],
        lookups=[
            dict(kind="job_definition", id=id, name=name)
            for id, name in enumerate(["Due", "Due", None], 1)
        ],
        action_events=[
            dict(
                id=id,
                kind="job",
                type_id=definition_id,
                state="error",
                event_time=at(f"2018-02-{time}"),
            )
            for id, (definition_id, time) in enumerate(failures)
        ],
    )


def test_report_matches_reference_sql_for_all_periods(spark, folder):
    report_df = failure_report_run(spark, str(folder))
    assert (
        assert_matches_sql(
            report_df.drop("status_line"), load_statement("failures_by_period"), folder
        )
        > 0
    )
    for line, severity, *details in rows(
        report_df,
        "status_line",
        "severity",
        "problem",
        "host",
        "subject",
        "peak_percent",
    ):
        assert line.startswith(("OK", "WARN", "CRIT")[severity]) and severity > 0
        assert all(str(value) in line for value in details if value is not None)


def test_report_covers_current_hour_and_day_up_to_report_time(catalog):
    assert values(failure_report(catalog, at("2018-02-19 10:20")), "status_line") == [
        "CRIT failed_job Due; 2 reports; last at 10:20:00",
        "CRIT failed_job; 1 report; last at 08:00:00",
        "CRIT full_pool circ on app1; up to 91% in use; 3 reports; last at 10:05:00",
        "CRIT lost_listener circ on app1; 2 reports; last at 10:05:00",
        "CRIT lost_master on app2; 1 report; last at 10:02:00",
        "WARN full_pool a (b on app2; up to 75% in use; 1 report; last at 10:01:00",
    ]


def test_status_checks_list_failed_jobs_and_most_severe_service_failures(catalog):
    assert values(
        check_status(catalog, [at("2018-02-19 10:20")], ["services", "failed_jobs"]),
        "status_line",
    ) == [
        "CRIT failed_jobs: 3 job definitions with failures today; Due, Due, no. 3",
        "CRIT services: 7 reports of lost processes and busy pools this hour; "
        "worst: full_pool circ on app1, lost_listener circ on app1, lost_master on app2",
    ]


@pytest.mark.parametrize(
    ("now", "code", "starts"),
    [
        (
            "10:02",
            2,
            [
                "CRIT lost_master on app2",
                "WARN full_pool a (b on app2",
                "WARN full_pool circ on app1",
            ],
        ),
        ("11:00", 1, ["WARN no_statistics"]),
        ("11:30", 0, ["OK nothing has failed"]),
    ],
)
def test_cli_prints_current_hour_failures_by_descending_severity(
    spark, data_root, tmp_path, capsys, now, code, starts
):
    log_dir = tmp_path / "logs/relay/2018/02/19"
    log_dir.mkdir(parents=True)
    (log_dir / "stats.10.log").write_text("\n".join(STATS_LINES))
    (log_dir / "stats.11.log").write_text(
        "2018-02-19 11:15:00 app1 stats: master count: 1\n"
    )
    options = [
        f"--set=log_root={tmp_path}/logs",
        f"--set=now=2018-02-19 {now}",
        f"--set=output={tmp_path}",
    ]
    assert cli.main(["failures", str(data_root / "sf0.001"), *options]) == code
    assert [
        line.partition(";")[0] for line in capsys.readouterr().out.splitlines()
    ] == starts
