"""Write lines of text as a directory of part files or as a single file."""

import re

from pyspark.sql import DataFrame, SparkSession

from shelfspark.sinks.joining import join_pieces
from shelfspark.storage import files

# Keeps each part file small enough for a consumer to load or re-download individually.
RECORDS_PER_PIECE = 250_000
# Name prefixes of the entries that Spark leaves in an output directory after a completed or interrupted write.
_SPARK_OUTPUT_PREFIXES = ("part-", "_", ".spark-staging-")


def validate_filename_part(value: str, label: str) -> str:
    """Return ``value`` if it is safe to use in a file name; otherwise raise ``ValueError``."""
    if not re.fullmatch(r"\w[\w .-]*", value or ""):
        raise ValueError(
            f"the {label} must consist of letters, digits, spaces, '.', '_' and '-', not {value!r}"
        )
    return value


def validate_output_path(spark: SparkSession, path: str, *, single_file: bool) -> None:
    """Refuse a path that holds anything but an earlier delivery of the same form, which a new one may replace."""
    if not files.exists(spark, path):
        return
    if files.is_folder(spark, path) == single_file:
        actual, expected = (
            ("a folder", "a single file")
            if single_file
            else ("a single file", "a folder of pieces")
        )
        raise FileExistsError(
            f"{path} is {actual}, but {expected} is asked for; move it away or keep to its form"
        )
    unexpected_files = (
        []
        if single_file
        else [
            name
            for name in files.list_folder(spark, path)
            if not name.startswith(_SPARK_OUTPUT_PREFIXES)
        ]
    )
    if unexpected_files:
        raise FileExistsError(
            f"{path} holds {unexpected_files[0]}, which is no piece of an earlier run"
        )


def write_pieces(lines: DataFrame, folder: str, **options: str) -> None:
    """Write the ``line`` column as part files that form the complete output when concatenated in order.

    Overwrites part files from a previous run. Raises ``FileExistsError`` if the path contains anything else.
    """
    validate_output_path(lines.sparkSession, folder, single_file=False)
    lines.select("line").write.mode("overwrite").options(
        maxRecordsPerFile=RECORDS_PER_PIECE, **options
    ).text(folder)


def write_file(lines: DataFrame, path: str, **options: str) -> None:
    """Write the ``line`` column as a single file, preserving row order.

    Executors write and compress the part files in parallel; concatenated gzip files form a valid gzip file.
    The file is published to ``path`` only once it is complete.
    """
    spark = lines.sparkSession
    validate_output_path(spark, path, single_file=True)
    with files.working_folder(spark, path.rpartition("/")[0]) as staging_dir:
        write_pieces(lines, f"{staging_dir}/pieces", **options)
        join_pieces(spark, f"{staging_dir}/pieces", path)
