"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfspark import build_session
from tests.rough_tables import write_fuzzed_tables
from tests.support import CatalogFactory, make_catalog

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.log.level": "ERROR",
    # Spark retains the plan description of every past query, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    # The tests run many short jobs, so the optimising JIT compiler would cost more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("shelfspark tests", "local[*]", TEST_SETTINGS)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, Path]:
    """Return the paths of the ``sample`` tables and a fuzzed copy of them (``rough``)."""
    fuzzed_path = tmp_path_factory.mktemp("rough")
    write_fuzzed_tables(data_root / "sf0.01", fuzzed_path, seed=7)
    return {"sample": data_root / "sf0.01", "rough": fuzzed_path}


@pytest.fixture(params=["sample", "rough"])
def folder(request: pytest.FixtureRequest, folders: dict[str, Path]) -> Path:
    """Parametrise a test over the sample and fuzzed datasets."""
    return folders[request.param]


@pytest.fixture
def library(spark: SparkSession) -> CatalogFactory:
    """Return a factory that builds a small library consortium catalog from the rows given per table."""
    return partial(make_catalog, spark)
