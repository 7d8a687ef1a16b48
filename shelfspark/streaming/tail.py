"""Tail log files that are still being written.

Spark's built-in file source reads each file once and would miss data appended later. This module checkpoints a byte
offset per file, along with a fingerprint of the preceding content. A run opens only the files whose length or
modification time has changed. Executors read the bytes past the offset, splitting large appends into ranges that are
read in parallel, and complete lines are appended to a table that the log streams consume.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from typing import Any

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.monitoring.alerts import with_line_severity
from shelfspark.operators.tables import empty_table, summarise
from shelfspark.sources.catalog import FILES_PER_BATCH, file_stream_reader
from shelfspark.sources.log_files import (
    FAMILY_SQL,
    to_log_lines,
    validate_families,
    log_day_sql,
    line_seq_sql,
)
from shelfspark.storage import files
from shelfspark.storage.journal import Journal, get_epoch_start_run

# Bytes that a task reads from a file at a time, plus the start of any line that began before the range.
RANGE_BYTES = 16 << 20
# A fingerprint covers this many bytes at the start of a file, and the same number before its offset.
FINGERPRINT_BYTES = 64 << 10

_LF = b"\n"
# A file's last listed metadata and read offset. ``replaced`` counts the lines read from its previous versions.
_POSITION_SCHEMA = """
    file string, length bigint, modified bigint, position bigint, fingerprint string, lines bigint, replaced bigint"""
_LISTING_SCHEMA = "file string, length bigint, modified bigint"
# A file with its new offset and fingerprint. ``lines`` still counts only the lines before the ``unread`` offset.
_PENDING_READ_SCHEMA = f"{_POSITION_SCHEMA}, unread bigint"
_RANGE_SCHEMA = f"{_PENDING_READ_SCHEMA}, end bigint, count bigint"
_LINE_SCHEMA = (
    "file string, line_no bigint, end_offset bigint, line string, place bigint"
)
_STORED_LINE_SCHEMA = "log_path string, line_no bigint, end_offset bigint, run_no int, line string, severity int, place bigint"

Record = dict[str, Any]


class LogTail:
    """Incrementally ingests the log files under ``root`` into ``folder``, optionally limited to ``families``.

    A run commits its lines and offsets with a single rename, so an interrupted run neither loses nor duplicates lines.
    As with Spark's streaming checkpoints, ``folder`` must therefore be on a filesystem with atomic renames.

    With ``open_days``, most runs list only the folders from that many days before the latest day seen. Late data in
    older folders is ingested by the first run of the journal's next epoch, which lists every folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        folder: str,
        families: Sequence[str] | None = None,
        open_days: int | None = None,
    ):
        if open_days is not None and open_days < 0:
            raise ValueError("the number of open days cannot be negative")
        self.spark = spark
        self._root = root
        self._folder = folder
        self._open_days = open_days
        self._families = None if families is None else list(validate_families(families))

    def run(self, run_no: int | None = None) -> DataFrame:
        """Ingest the lines completed since the last run, and return them with the same schema as :meth:`lines`.

        New, truncated and replaced files are read from the beginning. A run that finds no changed files writes nothing
        and does not advance the run number; a scheduler that counts such runs can pass its own ``run_no``.
        """
        journal = self._journal()
        is_full_scan = (
            self._open_days is None
            or get_epoch_start_run(journal.last_run + 1) > journal.last_run
        )
        changed_df = self._changed_files(
            journal.state(),
            None if is_full_scan else self._first_open_day(journal.entries()),
        )
        if changed_df.isEmpty():
            return self._no_lines()
        root = files.uri(self.spark, self._root)
        with files.working_folder(
            self.spark, self._folder
        ) as temp_path, journal.new_run() as run_path:
            _split_into_ranges(
                _plan_pending_reads(changed_df, root), root
            ).write.parquet(f"{temp_path}/ranges")
            ranges = self.spark.read.schema(_RANGE_SCHEMA).parquet(
                f"{temp_path}/ranges"
            )
            graded_df = with_line_severity(
                _new_lines(ranges, root).selectExpr("*", f"{FAMILY_SQL} AS family")
            )
            output_df = graded_df.withColumns(
                {
                    "log_path": F.col("file"),
                    "run_no": F.lit(run_no or journal.last_run + 1),
                }
            )
            output_df.select(
                StructType.fromDDL(_STORED_LINE_SCHEMA).names
            ).write.parquet(f"{run_path}/lines")
            offsets_df = summarise(ranges, *changed_df.columns, taken="sum(count)")
            journal.change_state(
                run_path,
                offsets_df.withColumn("lines", F.expr("lines + taken")).drop("taken"),
            )
        return (
            self.spark.read.schema(_STORED_LINE_SCHEMA)
            .parquet(f"{journal.path_of(journal.last_run)}/lines")
            .drop("place")
        )

    def lines(self) -> DataFrame:
        """Return every stored line with its position in the file, the run that ingested it, and its alert severity."""
        return self._stored().drop("place")

    def log_lines(self) -> DataFrame:
        """Return every stored line as a ``log_lines`` row, with the same ``seq`` that a batch job would assign.

        When a file is replaced, line numbering continues from its previous contents.
        """
        return _stored_to_log_lines(self._stored())

    def stream(
        self, first_run: int = 1, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream :meth:`log_lines` from past and future runs. Runs well before ``first_run`` are skipped."""
        reader = file_stream_reader(self.spark, files_per_batch).schema(
            _STORED_LINE_SCHEMA
        )
        return _stored_to_log_lines(
            reader.parquet(f"{self._journal().paths_from(first_run)}/lines")
        )

    @contextmanager
    def delivery(self, checkpoint_path: str) -> Iterator[DataFrame]:
        """Ingest new lines, then yield the stream for a job to consume fully within the ``with`` block.

        The job's progress is recorded in its own checkpoint folder, so its stream does not have to list every run.
        """
        self.run()
        markers_path = f"{checkpoint_path}/delivered"
        delivered_run = max(
            map(int, files.list_folder(self.spark, markers_path)), default=1
        )
        last_run = self._journal().last_run
        yield self.stream(delivered_run)
        if last_run and get_epoch_start_run(last_run) > delivered_run:
            files.create_text_file(self.spark, f"{markers_path}/{last_run}", "")

    def _journal(self) -> Journal:
        return Journal(self.spark, self._folder, _POSITION_SCHEMA, "file")

    def _no_lines(self) -> DataFrame:
        return empty_table(self.spark, _STORED_LINE_SCHEMA).drop("place")

    def _stored(self) -> DataFrame:
        journal = self._journal()
        if not journal.last_run:
            return empty_table(self.spark, _STORED_LINE_SCHEMA)
        return self.spark.read.schema(_STORED_LINE_SCHEMA).parquet(
            f"{journal.paths_from(1)}/lines"
        )

    def _first_open_day(self, state_df: DataFrame) -> date | None:
        """Return the first day to list. File dates are capped at their mtime, so future dates cannot hide current folders."""
        days_df = state_df.selectExpr(
            f"{log_day_sql('file')} AS day",
            "date(timestamp_micros(modified)) AS written",
        ).dropna()
        latest_day = days_df.selectExpr("max(least(day, written))").first()[0]
        return latest_day and latest_day - timedelta(self._open_days)

    def _changed_files(self, state_df: DataFrame, first_day: date | None) -> DataFrame:
        """Return the saved or initial offset of each changed file, with its new length and modification time."""
        path_glob = self._root
        if first_day:
            path_glob = f"{self._root}/*/{files.from_onward(f'{first_day:%Y/%m/%d}')}"
            state_df = state_df.where(F.expr(log_day_sql("file")) >= first_day)
        previous_df = state_df.withColumnsRenamed(
            {"length": "old_length", "modified": "old_modified"}
        )
        joined_df = (
            self._listing(path_glob)
            .join(previous_df, "file", "full")
            .fillna(0, ["position", "lines", "replaced"])
        )
        return joined_df.where(
            "NOT (length <=> old_length AND modified <=> old_modified)"
        ).select(state_df.columns)

    def _listing(self, path_glob: str) -> DataFrame:
        """List the non-empty log files under ``path_glob`` without reading them. ``file`` is relative to the root."""
        if not files.glob_exists(self.spark, path_glob):
            return empty_table(self.spark, _LISTING_SCHEMA)
        prefix = files.qualify_path(self.spark, self._root) + "/"
        listing_df = self.spark.read.load(
            path_glob, "binaryFile", recursiveFileLookup=True
        ).selectExpr(
            f"substr(path, {len(prefix) + 1}) AS file",
            "length",
            "unix_micros(modificationTime) AS modified",
        )
        log_files_df = listing_df.where(r"file RLIKE r'\.log(/[^/]+)?$'")
        return (
            log_files_df
            if self._families is None
            else log_files_df.where(F.expr(FAMILY_SQL).isin(self._families))
        )


def _stored_to_log_lines(stored_df: DataFrame) -> DataFrame:
    renamed_df = stored_df.withColumnRenamed("log_path", "file")
    return to_log_lines(
        renamed_df.selectExpr("file", "line", f"{line_seq_sql('place')} AS seq")
    )


def _plan_pending_reads(changed_df: DataFrame, root: str) -> DataFrame:
    """Compute each file's start offset (``unread``), and the offset and fingerprint it will have after this run."""

    def plan_read(file_state: Record) -> Record:
        try:
            file = _open_file(root, file_state["file"])
        except FileNotFoundError:
            # Keep the offset in case the file was only moved temporarily.
            return _record_to_columns(file_state | {"unread": file_state["position"]})
        with file:
            if (
                file_state["position"] > file.size()
                or _compute_fingerprint(file, file_state["position"])
                != file_state["fingerprint"]
            ):
                file_state |= {
                    "position": 0,
                    "lines": 0,
                    "replaced": file_state["replaced"] + file_state["lines"],
                }
            end = _find_last_line_end(file, file_state["position"])
            return _record_to_columns(
                file_state
                | {
                    "unread": file_state["position"],
                    "position": end,
                    "fingerprint": _compute_fingerprint(file, end),
                }
            )

    return _map_records(
        changed_df.repartition(_get_default_parallelism(changed_df), "file"),
        plan_read,
        _PENDING_READ_SCHEMA,
    )


def _split_into_ranges(pending_reads_df: DataFrame, root: str) -> DataFrame:
    """Split each pending read into byte ranges, each with its newline ``count`` and its last line's ``end`` offset."""

    def count_lines(byte_range: Record) -> Record:
        data = _read_verified_bytes(
            root,
            byte_range,
            byte_range["start"],
            min(byte_range["start"] + RANGE_BYTES, byte_range["position"]),
        )
        return _record_to_columns(
            byte_range
            | {
                "end": byte_range["start"] + data.rfind(_LF) + 1,
                "count": data.count(_LF),
            }
        )

    start_offsets_sql = f"explode(sequence(unread, greatest(position - 1, unread), {RANGE_BYTES}L)) AS start"
    ranges_df = pending_reads_df.selectExpr("*", start_offsets_sql).repartition(
        _get_default_parallelism(pending_reads_df), "file", "start"
    )
    return _map_records(ranges_df, count_lines, _RANGE_SCHEMA)


def _new_lines(ranges: DataFrame, root: str) -> DataFrame:
    """Read the lines that end in each range, starting from the end of the last line in the preceding ranges."""

    def read_lines(byte_range: Record) -> Record:
        data = _read_verified_bytes(
            root, byte_range, byte_range["start"], byte_range["end"]
        )
        line_numbers = byte_range["lines"] + np.arange(1, byte_range["count"] + 1)
        return {
            "file": pa.repeat(byte_range["file"], len(line_numbers)),
            "line_no": line_numbers,
            "end_offset": byte_range["start"]
            + np.flatnonzero(np.frombuffer(data, np.uint8) == ord(_LF))
            + 1,
            "line": data.decode(errors="replace").split("\n")[:-1],
            "place": byte_range["replaced"] + line_numbers,
        }

    window_sql = "OVER (PARTITION BY file ORDER BY end)"
    aligned_ranges_df = ranges.where("count > 0").selectExpr(
        "* EXCEPT (lines)",
        f"coalesce(lag(end) {window_sql}, unread) AS start",
        f"lines + sum(count) {window_sql} - count AS lines",
    )
    return _map_records(
        aligned_ranges_df.repartition(_get_default_parallelism(ranges), "file", "end"),
        read_lines,
        _LINE_SCHEMA,
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _open_file(root: str, name: str) -> pa.NativeFile:
    filesystem, root_path = FileSystem.from_uri(root)
    return filesystem.open_input_file(f"{root_path}/{name}")


def _compute_fingerprint(file: pa.NativeFile, position: int) -> str:
    size = min(position, FINGERPRINT_BYTES)
    return hashlib.blake2b(
        file.read_at(size, 0) + file.read_at(size, position - size), digest_size=16
    ).hexdigest()


def _find_last_line_end(file: pa.NativeFile, position: int) -> int:
    """Return the end offset of the file's last complete line, searching back no further than ``position``."""
    for end in range(file.size(), position, -FINGERPRINT_BYTES):
        start = max(end - FINGERPRINT_BYTES, position)
        if (newline_index := file.read_at(end - start, start).rfind(_LF)) >= 0:
            return start + newline_index + 1
    return position


def _read_verified_bytes(
    root: str, pending_read: Record, start: int, end: int
) -> bytes:
    """Read a byte range and verify that the file still matches the fingerprint this run will commit."""
    if start == end:
        return b""
    with _open_file(root, pending_read["file"]) as file:
        data = file.read_at(end - start, start)
        if (
            _compute_fingerprint(file, pending_read["position"])
            != pending_read["fingerprint"]
        ):
            raise OSError(
                f"{pending_read['file']} was rewritten while it was being read; run again"
            )
    return data


def _record_to_columns(record: Record) -> Record:
    return {name: [value] for name, value in record.items()}


def _map_records(
    rows: DataFrame, step: Callable[[Record], Record], schema_ddl: str
) -> DataFrame:
    """Flat-map each record through ``step``, which returns its output rows as a dict of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(step(record), arrow_schema)
            for batch in batches
            for record in batch.to_pylist()
        )

    return rows.mapInArrow(map_batches, schema_ddl)
