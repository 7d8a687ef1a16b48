"""Tests for the command-line interface and its settings."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark import Period, cli
from shelfspark.functions.numbers import AlertThresholds
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.storage.versions import new_version
from tests.support import append_parquet_file, at, patron


@pytest.fixture
def run(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    return lambda job, *options: cli.main(
        ["run", job, str(data_root / "sf0.001"), *map(str, options)]
    )


def test_list_shows_every_job_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == cli.JOBS.keys() and "None" not in descriptions.values()
    )


def test_command_line_overrides_settings_file(run, tmp_path):
    (tmp_path / "site.toml").write_text('months = "2022"\nlibraries = [101]\n')
    options = (
        "--settings",
        tmp_path / "site.toml",
        "--set",
        "months=2023-03",
        "--save",
        tmp_path / "out",
    )
    run("checkouts_by_library", *options)
    assert pq.read_table(tmp_path / "out")["month"].to_pylist() == ["2023-03"]


def test_exit_with_severity_sets_exit_code(run):
    assert run("pending_job_backlog", "--exit-with-severity") == 0
    assert (
        run(
            "pending_job_backlog", "--exit-with-severity", "--set", "backlog_limits=0,1"
        )
        == 2
    )
    assert (
        run(
            "pending_job_backlog",
            "--exit-with-severity",
            "--set",
            "backlog_limits=0,1",
            "--where",
            "false",
        )
        == 0
    )


def test_past_incident_does_not_affect_severity(run, data_root, tmp_path, capsys):
    # The log lines are synthetic test data.
    log_file = tmp_path / "logs/relay/2018/02/19/system.10.log"
    log_file.parent.mkdir(parents=True)
    log_file.write_text(
        "2018-02-19 10:00:00 app1 peer IS NOT CONNECTED TO THE NETWORK\n" * 20
    )

    def get_exit_codes(now: str) -> tuple[int, int]:
        options = [
            f"--set=log_root={tmp_path}/logs",
            f"--set=now={now}",
            "--set=checks=disconnects,failed_jobs",
        ]
        check_exit_code = cli.main(["check", str(data_root / "sf0.001"), *options])
        return check_exit_code, run(
            "disconnect_alerts", "--exit-with-severity", *options
        )

    assert get_exit_codes("2018-02-19 10:59") == (2, 2)
    assert capsys.readouterr().out.splitlines() == [
        "CRIT disconnects: 20 lost connections this hour; most from app1",
        "OK failed_jobs: 0 job definitions with failures today",
        "CRIT disconnect_alerts: 1 current alerts",
    ]
    assert get_exit_codes("2018-02-19 11:00") == get_exit_codes("2018-09-01") == (0, 0)
    assert (
        run("failed_job_definitions", "--exit-with-severity", "--set=now=2024-09-01")
        == 0
    )


def test_second_run_resumes_from_checkpoint_in_default_output_dir(
    run, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "CHECKPOINT_SETTING", "a setting that no session has")
    log_file = tmp_path / "logs/relay/2018/02/19/stats.10.log"
    log_file.parent.mkdir(parents=True)
    log_file.write_text("master count: 0\n")
    options = ("--exit-with-severity", f"--set=log_root={tmp_path}/logs")
    assert [run("new_log_alerts", *options) for _ in range(2)] == [2, 0]
    assert (tmp_path / cli.DEFAULT_OUTPUT_DIR_NAME).is_dir()


def test_failed_job_returns_failure_exit_code(run, caplog):
    assert run("daily_export_run", "--set", "organisation=NOPE") == cli.EXIT_FAILURE
    assert "unknown organisation 'NOPE'" in caplog.text


def test_jobs_read_latest_complete_snapshot(spark, tmp_path, capsys):
    with new_version(spark, str(tmp_path)) as snapshot:
        append_parquet_file(Path(snapshot), "patrons", [patron(1, home_ou=4711)])
    (tmp_path / "v00000002").mkdir()
    assert cli.main(["run", "active_patron_counts", str(tmp_path)]) == 0
    assert "4711" in capsys.readouterr().out


def test_title_cache_persists_between_runs(run, tmp_path):
    for run_name in ("first", "second"):
        options = (
            "--set",
            "organisation=BR1",
            "--set",
            f"output={tmp_path}",
            "--save",
            tmp_path / run_name,
        )
        run("title_cache_update", *options)
    assert set(pq.read_table(tmp_path / "first")["outcome"].to_pylist()) == {"added"}
    assert "kept" in pq.read_table(tmp_path / "second")["outcome"].to_pylist()


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["org_scope", "--set", "colour=red"],
        ["org_scope", "--set", "run_date"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(run, arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments)
    assert (
        exc_info.value.code == cli.EXIT_FAILURE and "usage:" in capsys.readouterr().err
    )


def test_settings_are_parsed_by_type():
    overrides = {
        "run_date": "20180220",
        "stock_date": date(2018, 2, 21),
        "libraries": "1,2",
        "excluded_modifiers": ["E READER", ""],
        "desk_period": 2018,
        "disconnect_limits": "1,2",
    }
    assert {
        name: getattr(EXAMPLE_SETTINGS.updated(overrides), name) for name in overrides
    } == {
        "run_date": date(2018, 2, 20),
        "stock_date": date(2018, 2, 21),
        "libraries": (1, 2),
        "excluded_modifiers": ("E READER", ""),
        "desk_period": Period.parse("2018"),
        "disconnect_limits": AlertThresholds(1, 2),
    }


@pytest.mark.parametrize(
    "mistake",
    [
        {"run_date": "20180230"},
        {"labels": "A"},
        {"libraries": "North"},
        {"libraries": 1},
    ],
)
def test_invalid_setting_error_includes_setting_name(mistake):
    with pytest.raises(ValueError, match=next(iter(mistake))):
        EXAMPLE_SETTINGS.updated(mistake)


def test_year_to_date_covers_previous_year_on_january_first():
    settings = Settings.at(at("2019-01-01 02:00"))
    assert (settings.run_date, settings.year_to_date) == (
        date(2019, 1, 1),
        Period.parse("2018"),
    )
