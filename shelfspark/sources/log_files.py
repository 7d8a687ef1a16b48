"""Read hourly text logs, laid out as ``<relay>/yyyy/MM/dd/<family>.HH.log``, as the ``log_lines`` table.

An hourly log may also be a folder of part files.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.dates import Period
from shelfspark.operators.tables import empty_table
from shelfspark.sources.text_lines import read_lines, read_numbered_lines
from shelfspark.storage import files

_RELATIVE_PATH_PATTERN = r"((?:[^/]+/){4}[^/]+\.\d\d\.log(?:/[^/]+)?)$"
_LOG_PATH_SQL = r"regexp_replace(file, r'(?<=\.\d\d\.log)/[^/]+$', '')"
# Extracts the log family from the path in the ``file`` column.
FAMILY_SQL = f"substring_index(substring_index({_LOG_PATH_SQL}, '/', -1), '.', 1)"
_HOUR_SQL = r"regexp_replace(regexp_extract(file, r'\d{4}/\d\d/\d\d/[^/]+\.\d\d(?=\.log)', 0), r'/[^/]+\.|/', '')"


def line_seq_sql(line_no_expr: str) -> str:
    """Return SQL for the ``seq`` of line ``line_no_expr`` in ``file``, such as ``2024061310 <file> 000000000007``.

    The value combines the hour, file and line number, so it is unique, deterministic across reads, and sorts in
    archive order.
    """
    return f"concat_ws(' ', {_HOUR_SQL}, file, lpad({line_no_expr}, 12, '0'))"


def log_day_sql(path_col: str) -> str:
    """Return SQL that extracts the date from a log path, or null if the log is not in a date folder."""
    return rf"try_to_date(regexp_extract({path_col}, r'(\d{{4}}/\d\d/\d\d)(/[^/]+){{1,2}}$'), 'yyyy/MM/dd')"


def read_log_files(
    spark: SparkSession,
    root: str,
    families: Sequence[str],
    days: Period | None = None,
    *,
    numbered: bool = True,
) -> DataFrame:
    """Read the given log families under ``root``. With ``days``, only those date folders are listed and read.

    ``seq`` is the string built by :func:`line_seq_sql`. It costs one task per file and a second pass over very large
    files, so jobs that only count lines can pass ``numbered=False``. Returns an empty DataFrame if no files match.
    """
    date_glob = (
        "*/*/*"
        if days is None
        else _glob_alternation(f"{day:%Y/%m/%d}" for day in days.days())
    )
    pattern = f"{root}/*/{date_glob}/{_glob_alternation(validate_families(families))}.[0-9][0-9].log"
    if not files.glob_exists(spark, pattern):
        if not files.exists(spark, root):
            raise FileNotFoundError(f"there is no log folder {root}")
        empty_df = empty_table(spark, "seq string, file string, line string")
        return to_log_lines(empty_df if numbered else empty_df.drop("seq"))
    lines = (
        read_numbered_lines(spark, pattern) if numbered else read_lines(spark, pattern)
    )
    with_file = lines.selectExpr(
        "*",
        f"regexp_extract(url_decode(replace(uri, '+', '%2B')), r'{_RELATIVE_PATH_PATTERN}') AS file",
    )
    return to_log_lines(
        with_file.selectExpr("*", f"{line_seq_sql('line_no')} AS seq")
        if numbered
        else with_file
    )


def filter_by_log_day(lines: DataFrame, days: Period | None) -> DataFrame:
    """Filter ``log_lines`` to rows from the given days' folders. Returns all rows if ``days`` is ``None``."""
    return lines if days is None else lines.filter(days.covers(log_day_sql("log_path")))


def to_log_lines(lines: DataFrame) -> DataFrame:
    """Convert rows of ``file``, ``line`` and an optional ``seq`` to the columns of the ``log_lines`` table."""
    seq_cols = ["seq"] if "seq" in lines.columns else []
    return lines.selectExpr(
        *seq_cols, f"{FAMILY_SQL} AS family", f"{_LOG_PATH_SQL} AS log_path", "line"
    )


def validate_families(families: Sequence[str]) -> Sequence[str]:
    """Reject an empty list of families, or a bare string, which would be iterated character by character."""
    if isinstance(families, str) or not families:
        raise ValueError("a list of one or more log families is required")
    return families


def _glob_alternation(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"
