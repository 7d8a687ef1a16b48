"""Numbered versions of a stored result. Readers only see complete versions."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from shelfspark.storage import files

_VERSION_PATTERN = re.compile(r"v(\d{8})")
_STARTED_MARKER = "_STARTED"
_COMPLETE_MARKER = "_COMPLETE"


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest complete version in ``folder``, or ``None``."""
    return next(_iter_complete_versions(spark, folder), None)


def find_previous_version(spark: SparkSession, version_path: str) -> str | None:
    """Return the path of the latest complete version before ``version_path``, or ``None``."""
    version_path = version_path.rstrip("/")
    return next(
        (
            path
            for path in _iter_complete_versions(spark, version_path.rpartition("/")[0])
            if path < version_path
        ),
        None,
    )


def is_complete(spark: SparkSession, version_path: str) -> bool:
    """Return whether the version has a completion marker."""
    return files.exists(spark, f"{version_path}/{_COMPLETE_MARKER}")


@contextmanager
def new_version(
    spark: SparkSession, folder: str, *, resume: bool = False
) -> Iterator[str]:
    """Reserve and yield the next version's path, and mark the version complete if the block succeeds.

    Earlier versions are never modified, so a failed run leaves the last complete one in use. With ``resume``, the
    latest version is reused if it is incomplete.
    """
    latest_number = max(_list_version_numbers(spark, folder), default=0)
    path = _version_path(folder, latest_number)
    if not resume or latest_number == 0 or is_complete(spark, path):
        path = _version_path(folder, latest_number + 1)
        files.create_text_file(spark, f"{path}/{_STARTED_MARKER}", "")
    yield path
    files.create_text_file(spark, f"{path}/{_COMPLETE_MARKER}", "")


def _list_version_numbers(spark: SparkSession, folder: str) -> list[int]:
    return [
        int(match[1])
        for name in files.list_folder(spark, folder)
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/v{number:08d}"


def _iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    paths = (
        _version_path(folder, number)
        for number in reversed(_list_version_numbers(spark, folder))
    )
    return (path for path in paths if is_complete(spark, path))
