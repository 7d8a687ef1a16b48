"""Tests for tailing log files as they grow. All log lines are synthetic."""

import random
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfspark.monitoring.sessions import log_sessions
from shelfspark.monitoring.trace import trace_lines
from shelfspark.plans import monitoring, streams
from shelfspark.plans.settings import EXAMPLE_SETTINGS
from shelfspark.sources.log_files import read_log_files
from shelfspark.storage import files, journal
from shelfspark.streaming import tail
from shelfspark.streaming.tail import LogTail
from tests.support import get_file_stats, collect_in_order, physical_plan, rows, values

STATS_LOG_PATH = "relay a+1/2018/02/19/stats.10.log"
HEALTHY_LINE = "2018-02-19 10:00:00 app1 stats: SERVICE (circ) : listener count: 1, drone count: 1/20"
BUSY_LINE = "2018-02-19 10:01:00 app1 stats: SERVICE (circ) : listener count: 1, drone count: 15/20"
NO_MASTER_LINE = "2018-02-19 10:02:00 app1 stats: master count: 0"


def append(root: Path, name: str, data: str | bytes) -> None:
    (root / name).parent.mkdir(parents=True, exist_ok=True)
    with (root / name).open("ab") as file:
        file.write(data.encode() if isinstance(data, str) else data)


@pytest.fixture
def root(tmp_path) -> Path:
    return tmp_path / "all logs"


@pytest.fixture
def follower(spark, root, tmp_path) -> LogTail:
    return LogTail(spark, str(root), str(tmp_path / "job"))


def test_run_ingests_only_complete_lines_regardless_of_byte_boundaries(
    follower, root, monkeypatch
):
    monkeypatch.setattr(tail, "RANGE_BYTES", 16)
    monkeypatch.setattr(tail, "FINGERPRINT_BYTES", 7)
    rng = random.Random(1)
    lines = [
        "".join(rng.choices("aé😀 \r", k=rng.choice([0, 1, 5, 40]))) for _ in range(40)
    ]
    data = "".join(line + "\n" for line in lines).encode()
    split_offsets = [
        0,
        data.index("😀".encode(), 200) + 2,
        len(data) - 1,
        len(data),
        len(data),
    ]
    assert follower.lines().isEmpty()
    for start, end in zip(split_offsets, split_offsets[1:]):
        append(root, STATS_LOG_PATH, data[start:end])
        new_lines_df = follower.run()
    end_offsets = accumulate(len(line.encode()) + 1 for line in lines)
    assert new_lines_df.isEmpty() and rows(follower.lines()) == [
        (
            STATS_LOG_PATH,
            line_no,
            end,
            sum(offset < end for offset in split_offsets),
            line,
            0,
        )
        for line_no, (line, end) in enumerate(zip(lines, end_offsets), 1)
    ]


def test_severity_is_computed_only_for_stats_logs(follower, root):
    for name in (STATS_LOG_PATH, STATS_LOG_PATH.replace("stats", "system")):
        append(root, name, f"{HEALTHY_LINE}\n{BUSY_LINE}\n{NO_MASTER_LINE}\n")
    assert [severity for *_, severity in rows(follower.run())] == [0, 1, 2, 0, 0, 0]


def test_changed_file_is_reread_from_start_unless_only_appended_to(
    follower, root, monkeypatch
):
    monkeypatch.setattr(tail, "FINGERPRINT_BYTES", 4)
    new_contents = {
        "grown": "one\ntwo\nsix\nten\n",
        "of equal length": "ONE\nTWO\nSIX\n",
        "with a line end at the old position": "ONE\nTWO\nSIX\nTEN\n",
        "with the same start": "one\ntwo\nSIX\nten\n",
        "with the same last line": "ONE\ntwo\nsix\nten\n",
        "shorter": "one\n",
        "written again": "one\ntwo\nsix\n",
    }
    for name in new_contents:
        append(root, f"{name}.log", "one\ntwo\nsix\n")
    follower.run()
    for name, text in new_contents.items():
        (root / f"{name}.log").write_text(text)
    assert rows(follower.run(), "log_path", "line_no", "line") == sorted(
        (f"{name}.log", line_no, line)
        for name, text in new_contents.items()
        for line_no, line in enumerate(text.split(), 1)
        if line_no > 3 or name not in ("grown", "written again")
    )
    assert len(set(values(follower.log_lines(), "seq"))) == follower.lines().count()


def test_offset_resets_for_truncated_file_but_not_for_temporarily_moved_file(
    follower, root, tmp_path
):
    for name in (STATS_LOG_PATH, "moved.log"):
        append(root, name, f"{NO_MASTER_LINE}\n" * 2)
    follower.run()
    (root / STATS_LOG_PATH).write_text("")
    (root / "moved.log").rename(tmp_path / "away")
    assert follower.run().isEmpty()
    append(root, STATS_LOG_PATH, f"{NO_MASTER_LINE}\n" * 3)
    (tmp_path / "away").rename(root / "moved.log")
    assert rows(follower.run(), "log_path", "line_no", "severity") == [
        (STATS_LOG_PATH, line_no, 2) for line_no in (1, 2, 3)
    ]


def test_concurrent_file_rewrite_fails_run_without_data_loss(
    follower, root, monkeypatch
):
    append(root, STATS_LOG_PATH, "one\n")
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="rewritten while it was being read"
    ):
        read_new_lines = tail._new_lines
        patch.setattr(
            tail,
            "_new_lines",
            lambda *args: (root / STATS_LOG_PATH).write_text("two\n")
            and read_new_lines(*args),
        )
        follower.run()
    assert values(follower.run(), "line") == ["two"]


def test_run_writes_only_changed_offsets_and_idle_run_writes_nothing(
    follower, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "RUNS_PER_EPOCH", 2)
    for i in range(9):
        append(root, f"{i}.log", "closed\nunfinished")
    for i in range(4):
        append(root, STATS_LOG_PATH, f"{i}\n")
        follower.run()
    assert [
        len(pq.read_table(state_path))
        for state_path in sorted(tmp_path.glob("job/runs/*/*/state"))
    ] == [10, 1, 10, 1]
    stats_before = get_file_stats(tmp_path / "job")
    assert follower.run().isEmpty() and get_file_stats(tmp_path / "job") == stats_before
    assert values(follower.lines(), "line") == [*"0123", *["closed"] * 9]


def test_closed_days_are_listed_once_per_epoch(spark, root, tmp_path, monkeypatch):
    def append_to_daily_logs() -> None:
        for day in days:
            append(root, f"relay/{day}/stats.00.log", f"{day}\n")

    monkeypatch.setattr(journal, "RUNS_PER_EPOCH", 2)
    days = ["2017/12/30", "2017/12/31", "2018/01/01"]
    log_tail = LogTail(spark, str(root), str(tmp_path / "job"), open_days=1)
    append_to_daily_logs()
    assert values(log_tail.run(), "line") == days
    days.append("2020/10/10")
    append_to_daily_logs()
    assert values(log_tail.run(), "line") == days[1:]
    assert values(log_tail.run(), "line") == days[:1]


def test_journal_key_filter_is_pushed_down_to_file_scan(spark, tmp_path):
    offset_journal = journal.Journal(
        spark, str(tmp_path), "position bigint, file string", "file"
    )
    for changes in ("(1L, 'old'), (2L, 'open')", "(3L, 'open')"):
        with offset_journal.new_run() as run:
            offset_journal.change_state(
                run,
                spark.sql(f"SELECT * FROM VALUES {changes} AS changes(position, file)"),
            )
    assert rows(offset_journal.state()) == [(1, "old"), (3, "open")]
    assert "EqualTo(file,open)" in physical_plan(
        offset_journal.state().filter("file = 'open'")
    )


def test_lines_are_ingested_exactly_once_after_failed_run(follower, root, monkeypatch):
    append(root, STATS_LOG_PATH, "one\n")
    follower.run()
    append(root, STATS_LOG_PATH, "two\n")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(files, "publish")
        follower.run()
    append(root, STATS_LOG_PATH, "three\n")
    follower.run()
    assert rows(follower.lines(), "line_no", "run_no", "line") == [
        (1, 1, "one"),
        (2, 2, "two"),
        (3, 2, "three"),
    ]


def test_stream_over_growing_files_matches_batch_rows_and_sequence_numbers(
    spark, root, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "RUNS_PER_EPOCH", 1)
    settings = EXAMPLE_SETTINGS.updated(
        {"log_root": root, "output": tmp_path / "output"}
    )
    assert streams.lost_process_alerts_stream(spark, "", settings).isEmpty()
    append(
        root, STATS_LOG_PATH, f"{HEALTHY_LINE}\n{NO_MASTER_LINE}\n{NO_MASTER_LINE[:30]}"
    )
    assert streams.lost_process_alerts_stream(spark, "", settings).count() == 1
    append(
        root,
        STATS_LOG_PATH,
        f"{NO_MASTER_LINE[30:]}\n{HEALTHY_LINE}\n{NO_MASTER_LINE}\n",
    )
    assert streams.lost_process_alerts_stream(spark, "", settings).count() == 3
    append(root, STATS_LOG_PATH.replace("relay a+1", "another"), f"{NO_MASTER_LINE}\n")
    monkeypatch.setattr(
        files, "from_onward", from_onward_spy := Mock(wraps=files.from_onward)
    )
    stream_rows = rows(streams.lost_process_alerts_stream(spark, "", settings))
    assert [int(*call.args) for call in from_onward_spy.call_args_list] == [2]
    assert stream_rows == rows(monitoring.lost_process_alerts(spark, "", settings))
    assert len({seq for seq, *_ in stream_rows}) == 4


def test_files_with_overlapping_line_numbers_are_traced_in_archive_order_not_arrival_order(
    spark, follower, root
):
    session_a, session_b, session_c = (digit * 32 for digit in "abc")
    archive = {
        "west/2018/02/19/trace.09.log": [
            f"needle {session_a}",
            f"too early for {session_b}",
        ],
        "east/2018/02/19/trace.10.log": [
            *["nothing"] * 9,
            f"{session_b} replaces {session_a}",
            f"too early for {session_c}",
        ],
        "west/2018/02/19/trace.10.log": [
            f"{session_c} replaces {session_b}",
            *["nothing"] * 9,
            f"last use of {session_c}",
        ],
    }
    for batch in (list(archive)[2:], list(archive)[:2]):
        for name in batch:
            append(root, name, "".join(f"{line}\n" for line in archive[name]))
        follower.run()
    sources = read_log_files(spark, str(root), ["trace"]), follower.log_lines()
    assert rows(sources[0]) == rows(sources[1])
    expected = [
        (line,)
        for lines in archive.values()
        for line in lines
        if not line.startswith(("too", "nothing"))
    ]
    for lines in sources:
        assert (
            collect_in_order(trace_lines(lines, "needle", follow_sessions=True), "line")
            == expected
        )
    assert (
        values(log_sessions(sources[1]), "first_seq")[0]
        == "2018021909 west/2018/02/19/trace.09.log 000000000001"
    )
