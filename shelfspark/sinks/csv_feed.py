"""Write CSV feeds in the dialects that downstream consumers expect.

Spark's CSV writer quotes only when necessary. These formats quote any string with characters other than ASCII letters
and digits, so records are serialised with column expressions and written as plain text.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.sinks.text_files import write_file, write_pieces
from shelfspark.storage.scratch import materialise, observe_metrics


@dataclass(frozen=True)
class CsvDialect:
    """CSV formatting options.

    ``protected`` lists the string columns eligible for quoting (default: all). If ``tidy_ends`` is set, they are first
    stripped of the trailing slash and whitespace that cataloguing rules leave at the end of a title.
    """

    line_end: str = "\n"
    tidy_ends: bool = False
    protected: Collection[str] | None = None


def csv_lines(rows: DataFrame, dialect: CsvDialect) -> DataFrame:
    """Serialise each row to a CSV ``line``. Nulls become empty fields; numbers and dates are unquoted."""
    string_cols = {name for name, dtype in rows.dtypes if dtype == "string"}
    quoted_cols = (
        string_cols
        if dialect.protected is None
        else string_cols.intersection(dialect.protected)
    )
    if dialect.tidy_ends:
        rows = rows.selectExpr(
            *(
                f"{_trim_trailing_sql(name)} AS {name}" if name in quoted_cols else name
                for name in rows.columns
            )
        )
    fields = (
        _quote_csv_field(name) if name in quoted_cols else f"string({name})"
        for name in rows.columns
    )
    return rows.selectExpr(f"array_join(array({', '.join(fields)}), ',', '') AS line")


def write_csv_feed(
    rows: DataFrame,
    path: str,
    header: str,
    dialect: CsvDialect,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write the header followed by the rows to ``path``, as a single file or a directory of part files.

    Returns one row with the ``file_name`` and the ``record_count`` and ``byte_count`` observed during the write.
    """
    lines, observation = observe_metrics(
        csv_lines(rows, dialect),
        record_count="count(*)",
        byte_count=f"coalesce(sum(octet_length(line) + {len(dialect.line_end)}), 0)",
    )
    _write_lines(lines, path, header, dialect, single_file)
    counts = (F.expr(f"{count}L AS {name}") for name, count in observation.get.items())
    return rows.sparkSession.range(1, numPartitions=1).select(_file_name(path), *counts)


def write_listed_csv_feed(
    rows: DataFrame,
    path: str,
    header: str,
    dialect: CsvDialect,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Like :func:`write_csv_feed`, but return every written record as ``(file_name, is_header, line)``.

    Embedded newlines make record boundaries ambiguous, so records are staged in a table, not read back from the output.
    """
    records = _write_lines(
        materialise(csv_lines(rows, dialect), "csv-records"),
        path,
        header,
        dialect,
        single_file,
    )
    return records.select(_file_name(path), "is_header", "line")


def _write_lines(
    lines: DataFrame, path: str, header: str, dialect: CsvDialect, single_file: bool
) -> DataFrame:
    header_df = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(True), F.lit(header)
    )
    records = header_df.toDF("is_header", "line").unionByName(
        lines.selectExpr("false AS is_header", "line")
    )
    (write_file if single_file else write_pieces)(
        records, path, lineSep=dialect.line_end
    )
    return records


def _file_name(path: str) -> Column:
    return F.lit(path.rpartition("/")[2]).alias("file_name")


def _trim_trailing_sql(column: str) -> str:
    without_slash = f"if(endswith({column}, '/'), substr({column}, 1, length({column}) - 1), {column})"
    return rf"trim(TRAILING ' \t\n\r\u000b\u000c' FROM {without_slash})"


def _quote_csv_field(column: str) -> str:
    return f"""if({column} RLIKE '[^A-Za-z0-9]', concat('"', replace({column}, '"', '""'), '"'), {column})"""
