"""Tests for the collector as a scheduled job on a single log root. All samples are synthetic."""

import random
from pathlib import Path
from unittest.mock import Mock

import pytest

from shelfspark import read_catalog
from shelfspark.monitoring.collector import stats_lines
from shelfspark.plans.settings import EXAMPLE_SETTINGS
from shelfspark.plans.streams import new_sample_alerts
from shelfspark.sources.log_files import read_log_files
from shelfspark.storage import files, journal
from shelfspark.streaming import collector
from shelfspark.streaming.collector import LiveCollector
from tests.support import at, get_file_stats, rows, values


def sample(time: str, user: int | None, idle: int = 0, host: str = "app1") -> dict:
    return dict(
        host=host, ts=at(f"2018-02-{time}"), proc_stat=f"cpu {user} 0 0 {idle} 0 0 0 0"
    )


def cpu_line(time: str, user: int, host: str = "app1") -> str:
    return f"2018-02-{time}:00 {host} stats: CPU : user:{user}.00, idle:{100 - user}.00, iow:0.00, steal:0.00"


def read_part_files(root: Path) -> dict[Path, str]:
    return {
        path: path.read_text() for path in root.glob("collector/????/*/*/*.log/[!.]*")
    }


def read_logged_lines(root: Path) -> list[str]:
    return sorted("".join(read_part_files(root).values()).splitlines())


@pytest.fixture
def collect(spark, library, tmp_path):
    """Return a function that runs a new collector on each call to simulate a restart."""

    def run(*samples: dict) -> list[str]:
        return values(
            LiveCollector(spark, str(tmp_path)).run(
                library(host_samples=samples), ["CPU"]
            ),
            "line",
        )

    return run


def test_runs_append_to_open_hour_and_intervals_span_runs(
    collect, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "RUNS_PER_EPOCH", 2)
    first_batch = [
        sample("19 10:00", 0),
        sample("19 10:10", 10, 90),
        sample("19 10:11", None),
        sample("19 10:00", 0, 0, "b"),
    ]
    assert collect(*first_batch) == [cpu_line("19 10:10", 10)]
    initial_files = read_part_files(tmp_path)
    assert collect(*first_batch, *[sample("19 10:20", 30, 170)] * 2) == [
        cpu_line("19 10:20", 20)
    ]
    assert (
        initial_files.items() < read_part_files(tmp_path).items()
        and len({path.parent for path in read_part_files(tmp_path)}) == 1
    )

    stats_before = get_file_stats(tmp_path)
    assert (
        collect(*first_batch) == collect() == []
        and get_file_stats(tmp_path) == stats_before
    )

    assert collect(sample("19 10:05", 5, 45)) == [cpu_line("19 10:05", 10)]
    samples_after_gap = [sample("23 00:00", 60, 240), sample("23 00:00", 4, 6, "b")]
    assert collect(*samples_after_gap) == [
        cpu_line("23 00:00", 30),
        cpu_line("23 00:00", 40, "b"),
    ]
    assert len(read_logged_lines(tmp_path)) == 5


def test_run_loads_only_previous_samples_that_can_start_an_interval(
    collect, monkeypatch
):
    times = ["17 09:00", "18 09:00", "19 09:00", "19 09:10", "19 09:20"]
    history = [
        sample(time, 10 * step, 90 * step, host)
        for step, time in enumerate(times)
        for host in ("app1", "b")
    ]
    collect(*history, sample("19 09:25", None))
    monkeypatch.setattr(collector, "stats_lines", Mock(wraps=stats_lines))
    assert collect(sample("19 09:30", 90, 410)) == [cpu_line("19 09:30", 50)]
    previous_df = collector.stats_lines.call_args.args[-1]
    assert rows(previous_df, "host", "ts") == [("app1", at("2018-02-19 09:20"))]


def test_interval_starts_at_latest_preceding_sample_with_out_of_order_arrival(collect):
    times = [f"{day} {hour}:00" for day in (17, 18, 20) for hour in range(10, 15)]
    # The counters are chosen so that the user CPU percentage between steps i and j is i + j.
    steps, seen = random.Random(5).sample(range(len(times)), len(times)), set()
    for batch in (steps[:5], steps[4:11], steps[9:]):
        new_steps, seen = set(batch) - seen, seen | set(batch)
        interval_starts = {
            step: max(other for other in seen if other < step)
            for step in new_steps - {min(seen)}
        }
        actual = collect(
            *(sample(times[step], step**2, 100 * step - step**2) for step in batch)
        )
        assert actual == sorted(
            cpu_line(times[step], start + step)
            for step, start in interval_starts.items()
        )


@pytest.mark.parametrize("renames", [0, 1, 3])
def test_lines_are_written_exactly_once_after_rename_failure(
    collect, tmp_path, monkeypatch, renames
):
    samples = [
        sample("19 10:00", 0),
        sample("19 10:10", 10, 90),
        sample("19 11:00", 30, 170),
    ]

    def publish_or_fail(*args) -> None:
        if files.publish.call_count > renames:
            raise OSError("the job was stopped")
        original_publish(*args)

    original_publish = files.publish
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the job was stopped"
    ):
        patch.setattr(files, "publish", Mock(wraps=publish_or_fail))
        collect(*samples)
    assert len(read_logged_lines(tmp_path)) == (renames == 3)
    collect(*samples)
    assert read_logged_lines(tmp_path) == [
        cpu_line("19 10:10", 10),
        cpu_line("19 11:00", 20),
    ]


def test_new_sample_alerts_processes_lines_from_all_hosts_exactly_once(
    spark, data_root, tmp_path
):
    source = str(data_root / "sf0.001")
    settings = EXAMPLE_SETTINGS.updated(
        {"output": tmp_path, "log_root": tmp_path / "logs"}
    )
    catalog = read_catalog(spark, source)
    early_samples_df = catalog.host_samples.filter(
        "ts < TIMESTAMP_NTZ '2024-06-13 02:30:00'"
    )
    LiveCollector(spark, settings.log_root).run(
        catalog.with_tables(host_samples=early_samples_df)
    )
    expected_df = stats_lines(catalog)
    alerts = rows(new_sample_alerts(spark, source, settings), "line", "severity")
    assert alerts == rows(expected_df.filter("severity > 0"), "line", "severity") != []
    assert new_sample_alerts(spark, source, settings).isEmpty()
    written_df = read_log_files(spark, settings.log_root, ["stats"], numbered=False)
    assert rows(written_df, "log_path", "line") == rows(
        expected_df.selectExpr("'collector/' || log_path", "line")
    )
