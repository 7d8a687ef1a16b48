"""Intermediate tables in the cluster's shared checkpoint folder.

Materialising a table truncates the lineage of an iterative job, and the data survives executor loss. It also gives the
planner the table's actual size, so the next join uses a broadcast only when that is safe.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTING = "shelfspark.scratch.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Falls back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfspark-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. An application's scratch paths share one parent."""
    default_folder = (
        f"{get_shared_folder(spark)}/shelfspark-{spark.sparkContext.applicationId}"
    )
    return f"{spark.conf.get(_SCRATCH_SETTING, '') or default_folder}/{purpose}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary folder that is deleted on exit.

    A job's result may lazily read those tables, so it must be saved or shown within the block.
    """
    previous_folder = spark.conf.get(_SCRATCH_SETTING, "")
    with files.working_folder(spark, get_shared_folder(spark)) as folder:
        spark.conf.set(_SCRATCH_SETTING, folder)
        try:
            yield
        finally:
            spark.conf.set(_SCRATCH_SETTING, previous_folder)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialise_with_metrics(
    rows: DataFrame, purpose: str, /, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialise`, but also return the named SQL aggregates, computed during the write."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialise(observed, purpose), observation.get


def write_with_metrics(rows: DataFrame, path: str, /, **metrics: str) -> dict[str, Any]:
    """Write ``rows`` as a new Parquet table and return the named SQL aggregates, computed during the write."""
    observed, observation = observe_metrics(rows, **metrics)
    observed.write.parquet(path)
    return observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Observation]:
    """Return the observed DataFrame and an observation that holds the named SQL aggregates after the write."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        ),
        observation,
    )
