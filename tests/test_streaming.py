"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, input order, and restarts."""

import os
import random
import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfspark import Period, read_catalog
from shelfspark.monitoring.cpu import hourly_cpu_utilisation
from shelfspark.monitoring.logs import SERVER_FAMILIES
from shelfspark.session import configured, run_concurrently
from shelfspark.sources.catalog import read_table_stream
from shelfspark.sources.log_files import read_log_files
from shelfspark.statements import load_statement
from shelfspark.streaming import jobs as stream_jobs
from shelfspark.streaming import logs
from shelfspark.streaming.cpu import CpuUtilisation
from shelfspark.streaming.loans import loan_activity
from shelfspark.streaming.tail import LogTail
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    at,
    collect_in_order,
    loan,
    log_records,
    physical_plan,
    rows,
    run_sql,
    simulate_crash_before_checkpoint,
    table,
    written_frames,
)

# Synthetic log line.
DISCONNECT_LINE = "2018-02-19 10:00:00 app1 peer IS NOT CONNECTED TO THE NETWORK"


@pytest.fixture
def sample(data_root) -> Path:
    return data_root / "sf0.01"


def write_log_files(root: Path, records: list[dict]) -> None:
    text_by_path = defaultdict(str)
    for record in records:
        text_by_path[record["log_path"]] += record["line"] + "\n"
    for path, text in text_by_path.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


@pytest.mark.parametrize("batches_per_subtotal", [1, 24])
def test_streams_match_batch_with_unordered_input_and_crash(
    spark, sample, tmp_path, monkeypatch, batches_per_subtotal
):
    monkeypatch.setattr(stream_jobs, "BATCHES_PER_SUBTOTAL", batches_per_subtotal)
    catalog = read_catalog(spark, str(sample))
    hour_range = at("2024-06-13 00:00"), at("2024-06-14 23:00")
    jobs = {
        "log_ingest": ("log_lines", logs.LogArchive),
        "disconnect_alerts": ("log_lines", logs.disconnect_alerts),
        "null_response_bursts": ("log_lines", logs.null_response_bursts),
        "lost_process_alerts": ("log_lines", logs.lost_process_alerts),
        "worker_saturation": ("log_lines", logs.worker_saturation),
        "service_health": (
            "log_lines",
            lambda lines, job_dir: logs.ServiceHealth(lines, job_dir, *hour_range),
        ),
        "hourly_cpu_utilisation": ("host_samples", CpuUtilisation),
        "loan_activity": (
            "circulations",
            lambda loans, job_dir: loan_activity(loans, catalog, job_dir),
        ),
    }

    def assert_matches_batch(name: str) -> None:
        (source, make_job), work_dir = jobs[name], tmp_path / name
        records = pq.read_table(sample / f"{source}.parquet").to_pylist()
        random.Random(2).shuffle(records)

        def recreate_job():
            return make_job(
                read_table_stream(spark, str(work_dir), source, files_per_batch=1),
                str(work_dir / "job"),
            )

        append_parquet_file(work_dir, source, records[0::3])
        recreate_job().catch_up()
        append_parquet_file(work_dir, source, records[1::3])
        simulate_crash_before_checkpoint(recreate_job())
        append_parquet_file(work_dir, source, records[2::3])
        columns = [column for column, _ in run_sql(load_statement(name), sample)[0]]
        assert_matches_sql(
            recreate_job().catch_up().select(*columns), load_statement(name), sample
        )

    run_concurrently(spark, assert_matches_batch, list(jobs))


def test_late_samples_correct_hourly_cpu_utilisation(spark, tmp_path):
    def ingest_samples(*samples: tuple[str, int, int]):
        records = [
            dict(host="app1", ts=at(time), proc_stat=f"cpu {user} 0 0 {idle} 0 0 0 0")
            for time, user, idle in samples
        ]
        append_parquet_file(tmp_path, "host_samples", records)
        job = CpuUtilisation(
            read_table_stream(spark, str(tmp_path), "host_samples"),
            str(tmp_path / "job"),
        )
        return [
            (hour.day, user_pct)
            for hour, user_pct in rows(job.catch_up(), "hour_start", "user_pct")
        ]

    assert ingest_samples(("2018-02-01", 0, 0)) == []
    assert ingest_samples(("2018-02-09", 50, 150)) == [(9, 25.0)]
    assert ingest_samples(("2018-02-05", 40, 60)) == [(5, 40.0), (9, 10.0)]
    assert ingest_samples(("2018-02-07", 99, 0)) == [(5, 40.0)]


def test_small_sample_batch_reads_only_nearby_hour_partitions(spark, tmp_path):
    samples, start = [], at("2018-02-01")

    def ingest_samples(host: str, *hours: float) -> dict[str, set[str]]:
        counters = (
            f"cpu {int(hour * hour * 4)} 0 0 {int(hour * 100)} 0 0 0 0"
            for hour in hours
        )
        batch = [
            dict(host=host, ts=start + timedelta(hours=hour), proc_stat=text)
            for hour, text in zip(hours, counters)
        ]
        samples.extend(batch)
        append_parquet_file(tmp_path, "host_samples", batch)
        job = CpuUtilisation(
            read_table_stream(spark, str(tmp_path), "host_samples"),
            str(tmp_path / "job"),
        )
        with written_frames() as written_dfs:
            assert rows(job.catch_up()) == rows(
                hourly_cpu_utilisation(table(spark, "host_samples", samples))
            )
        paths = " ".join(path for df in written_dfs for path in df.inputFiles())
        return {
            kind: set(re.findall(rf"/{kind}/period=2018-02-01-(\d\d)", paths))
            for kind in ("partials", "hours")
        }

    ingest_samples("steady", *range(23))
    assert ingest_samples("steady", 23) == {"partials": {"23"}, "hours": {"22", "23"}}
    assert ingest_samples("steady", 5.5, 23.5) == {
        "partials": {"05", "23"},
        "hours": {"04", "05", "06", "22", "23"},
    }
    assert ingest_samples("rare", 20)["hours"] == {"19", "20", "21"}
    assert ingest_samples("rare", 1, 10)["partials"] == {"01", "10"}


def test_small_loan_batch_does_not_shuffle_full_copies_table(spark, sample, tmp_path):
    append_parquet_file(tmp_path, "circulations", [loan(1, 1, "2018-02-19")])
    loans = read_table_stream(spark, str(tmp_path), "circulations")
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_frames() as written_dfs:
        assert (
            loan_activity(
                loans, read_catalog(spark, str(sample)), str(tmp_path / "job")
            )
            .catch_up()
            .count()
            == 1
        )
    pre_shuffle_plan = (
        physical_plan(written_dfs[0])
        .partition("FileScan")[0]
        .rpartition("Exchange hashpartitioning")[2]
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", pre_shuffle_plan)


def test_totals_are_recomputed_when_checkpoint_is_lost(spark, tmp_path):
    def run_job(files_per_batch):
        lines = read_table_stream(spark, str(tmp_path), "log_lines", files_per_batch)
        return rows(
            logs.disconnect_alerts(lines, str(tmp_path / "job")).catch_up(), "matches"
        )

    for seq in (1, 2):
        append_parquet_file(
            tmp_path, "log_lines", log_records("system", [DISCONNECT_LINE], seq)
        )
    assert run_job(files_per_batch=1) == [(2,)]
    (tmp_path / "job" / "position").rename(tmp_path / "lost position")
    assert run_job(files_per_batch=2) == [(2,)]


def test_new_file_with_old_modification_time_is_read(spark, tmp_path):
    def run_job():
        lines = read_table_stream(spark, str(tmp_path), "log_lines")
        return rows(
            logs.disconnect_alerts(lines, str(tmp_path / "job")).catch_up(), "matches"
        )

    append_parquet_file(
        tmp_path, "log_lines", log_records("system", [DISCONNECT_LINE], 1)
    )
    assert run_job() == [(1,)]
    append_parquet_file(
        tmp_path, "log_lines", log_records("system", [DISCONNECT_LINE], 2)
    )
    late_file = tmp_path / "log_lines.parquet" / "001.parquet"
    month_ago = late_file.stat().st_mtime - 30 * 86_400
    os.utime(late_file, (month_ago, month_ago))
    assert run_job() == [(2,)]


def test_append_job_rejects_existing_output_without_checkpoint(spark, tmp_path):
    append_parquet_file(tmp_path, "log_lines", [])
    (tmp_path / "job" / "result").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="no reading position"):
        logs.lost_process_alerts(
            read_table_stream(spark, str(tmp_path), "log_lines"), str(tmp_path / "job")
        ).catch_up()


def test_service_health_retains_two_day_gap_after_logs_resume(spark, tmp_path):
    def run_job(day: int, *lines: str) -> list[tuple]:
        if lines:
            append_parquet_file(tmp_path, "log_lines", log_records("stats", lines))
        hour_range = at(f"2018-02-{day} 00:00"), at(f"2018-02-{day} 23:00")
        stream_df = read_table_stream(spark, str(tmp_path), "log_lines")
        logs.ServiceHealth(stream_df, str(tmp_path / "job"), *hour_range).catch_up()
        result_df = spark.read.parquet(str(tmp_path / "job" / "result"))
        return rows(
            result_df.selectExpr("day(hour_start) AS day", "severity")
            .groupBy("day", "severity")
            .count()
        )

    assert run_job(13) == run_job(13) == [(13, 1, 24)]
    resumed = run_job(
        15,
        "2018-02-15 08:00:00 app1 stats: fine",
        "2018-02-13 08:00:00 app1 stats: master count: 0",
    )
    assert resumed == [(13, 1, 23), (13, 2, 1), (14, 1, 24), (15, 0, 1), (15, 1, 23)]


def test_running_query_processes_new_log_tail_output(spark, tmp_path):
    tail = LogTail(spark, str(tmp_path / "logs"), str(tmp_path / "tail"), ["system"])
    job = logs.disconnect_alerts(tail.stream(), str(tmp_path / "job"))
    query = job.follow("100 milliseconds")
    try:
        write_log_files(
            tmp_path / "logs",
            log_records(
                "system", [DISCONNECT_LINE] * 12, log_path="r/2018/02/19/system.10.log"
            ),
        )
        tail.run()
        # The first call may return after a file listing that started before the lines were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "matches", "severity", "top_host") == [(12, 1, "app1")]


def test_read_log_files_preserves_line_order_across_small_splits(
    spark, sample, tmp_path
):
    records = pq.read_table(
        sample / "log_lines.parquet", filters=[("family", "in", ["gateway", "trace"])]
    ).to_pylist()
    records = sorted(records, key=lambda record: record["seq"])[:600]
    write_log_files(tmp_path, records)
    expected = [record for record in records if record["family"] == "trace"]
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        actual = rows(read_log_files(spark, str(tmp_path), ["trace"]))
    assert [row[1:] for row in actual] == [
        ("trace", record["log_path"], record["line"]) for record in expected
    ]
    assert len({row[0] for row in actual}) == len(actual)
    assert actual == rows(read_log_files(spark, str(tmp_path), ["trace"]))


def test_read_log_files_reads_only_directories_in_date_range(spark, tmp_path):
    for day in ("02/28", "03/01", "03/02"):
        write_log_files(
            tmp_path,
            log_records("system", [day], log_path=f"a+b c/2018/{day}/system.00.log"),
        )
    lines = read_log_files(
        spark,
        str(tmp_path),
        ["system"],
        Period.parse("2018-02-27..2018-03-01"),
        numbered=False,
    )
    assert rows(lines) == [
        ("system", f"a+b c/2018/{day}/system.00.log", day) for day in ("02/28", "03/01")
    ]


def test_log_archive_partitions_by_day_and_quarantines_malformed_lines(
    spark, sample, tmp_path
):
    records = pq.read_table(sample / "log_lines.parquet").sort_by("seq").to_pylist()
    for day in ("06/13", "06/14"):
        write_log_files(
            tmp_path / "logs",
            [record for record in records if day in record["log_path"]],
        )
        tail = LogTail(
            spark, str(tmp_path / "logs"), str(tmp_path / "tail"), SERVER_FAMILIES
        )
        tail.run()
        archive = logs.LogArchive(tail.stream(), str(tmp_path / "job"))
        archived_df = archive.catch_up()

    expected = run_sql(load_statement("log_ingest"), sample)[1]
    malformed_seqs = {seq for seq, *_, well_formed in expected if not well_formed}
    assert archived_df.select("seq").distinct().count() == len(expected)
    assert_same_rows(
        collect_in_order(archive.well_formed(), "family", "ts", "host", "message"),
        [row[1:5] for row in expected if row[0] not in malformed_seqs],
    )
    assert_same_rows(
        collect_in_order(archive.malformed(), "log_path", "line"),
        [
            (record["log_path"], record["line"])
            for record in records
            if record["seq"] in malformed_seqs
        ],
    )
    assert (tmp_path / "job/result/well_formed=true/day=2024-06-14").is_dir()
