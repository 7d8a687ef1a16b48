"""Append-only run log for jobs that write files.

Each entry is a separate JSON file, since object stores do not support appends. The directory can be read as a table.
"""

from __future__ import annotations

import json
import logging
from datetime import UTC, datetime
from itertools import count
from types import TracebackType
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfspark.storage import files

RUN_LOG_SCHEMA = (
    "logged_at timestamp, job string, run string, step int, event string, detail string"
)

logger = logging.getLogger(__name__)


class RunLog:
    """Event log for a single run. As a context manager, it logs ``started`` and then ``finished`` or ``failed``."""

    def __init__(self, spark: SparkSession, log_dir: str, job: str):
        self._spark = spark
        self._folder = log_dir
        self._job = job
        self._run = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self._steps = count(1)

    def __enter__(self) -> RunLog:
        self.append("started")
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if error is None:
            self.append("finished")
        else:
            self.append("failed", repr(error))

    def append(self, event: str, detail: str = "") -> None:
        """Append an entry to the log."""
        step = next(self._steps)
        entry = {
            "job": self._job,
            "run": self._run,
            "step": step,
            "event": event,
            "detail": detail,
        }
        payload = json.dumps({"logged_at": datetime.now(UTC).isoformat(), **entry})
        files.create_text_file(
            self._spark, f"{self._folder}/{self._run}-{step:04d}.json", payload + "\n"
        )
        logger.info("%s: %s %s", self._job, event, detail)


def read_run_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read all run log entries in ``log_dir``."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(log_dir)
