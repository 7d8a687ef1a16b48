"""Read text files with line numbers assigned during the scan.

Each task reads one *block* (input split) of one file and numbers its lines in order. Only multi-block files need an
extra pass first, to compute each block's line offset. No text is shuffled as long as the offsets are small enough to
broadcast.

By default, Spark packs small files into one partition and recomputes the splits for every scan from the cores
available at the time, so losing an executor would invalidate the offsets. The files are therefore read in a separate
session whose configuration pins the splits for the lifetime of the DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators.tables import empty_table, summarise
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_LINE_NO_IN_BLOCK_SQL = f"(monotonically_increasing_id() & {(1 << 33) - 1}) + 1"


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each ``line`` and its file ``uri`` from the files matching a glob pattern. LF is the only line separator."""
    return _scan_text_files(spark, pattern).select("uri", "line")


def read_numbered_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Like :func:`read_lines`, with a 1-based ``line_no`` per file. Files may grow while the DataFrame is in use."""
    block_bytes = spark._jconf.filesMaxPartitionBytes()
    scanned = _scan_text_files(_session_with_block_size(spark, block_bytes), pattern)
    # A union belongs to the session of its first DataFrame, while each scan keeps its own session's configuration.
    lines = empty_table(spark, scanned.schema).union(scanned)
    offsets = broadcast_if_small(
        materialise(_compute_block_line_offsets(lines, block_bytes), "line-offsets")
    )
    numbered_in_block = lines.selectExpr(
        "uri", "block", "line", f"{_LINE_NO_IN_BLOCK_SQL} AS place"
    )
    return numbered_in_block.join(offsets, ["uri", "block"], "left").selectExpr(
        "uri", "coalesce(earlier, 0) + place AS line_no", "line"
    )


def _scan_text_files(spark: SparkSession, pattern: str) -> DataFrame:
    return spark.read.text(pattern, lineSep="\n").selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def _session_with_block_size(spark: SparkSession, block_bytes: int) -> SparkSession:
    """Create a session with the same configuration, except that each task reads one fixed-size block of one file."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Skip application-level settings, which cannot be set again and already apply.
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _compute_block_line_offsets(lines: DataFrame, block_bytes: int) -> DataFrame:
    """For every block except a file's first, count the lines that start before it, as the column ``earlier``.

    Lines in a file's last block are not counted, since it may still grow. A block that falls entirely within one long
    line has no rows and gets the same offset as the next block.
    """
    full_block_lines = lines.filter(f"size > {block_bytes}").filter(
        f"block + {block_bytes} < size"
    )
    file_window = "OVER (PARTITION BY uri ORDER BY block)"
    running_totals = summarise(
        full_block_lines, "uri", "size", "block", count="count(*)"
    ).selectExpr(
        "uri",
        "block",
        f"sum(count) {file_window} AS earlier",
        f"coalesce(lead(block) {file_window}, size - 1) AS until",
    )
    next_blocks_sql = (
        f"explode(sequence(block + {block_bytes}, until, {block_bytes}L)) AS block"
    )
    return running_totals.selectExpr("uri", next_blocks_sql, "earlier")
