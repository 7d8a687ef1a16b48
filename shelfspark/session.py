"""Spark session setup and default configuration for shelfspark jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    # The tables store wall-clock timestamps; a time zone with daylight saving would shift or merge some of them.
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys, such as a best-seller or a shared account, rely on AQE to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE detects skew by compressed size, and hot keys compress well: 10x the rows may be only 2x the bytes.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Above 2,000 shuffle partitions Spark only tracks average block sizes, which would hide the skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # An export has more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "shelfspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
