"""Record format of the stock export: comma-separated, with strings enclosed in markers instead of quotes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MARKER = "##"
BLANK = "''"


def text(expr: str) -> str:
    """Build SQL that encloses ``expr`` in text markers, without escaping. Null or empty values give a blank field."""
    return f"concat('{TEXT_MARKER}', nullif(string({expr}), ''), '{TEXT_MARKER}')"


def day(expr: str) -> str:
    """Build SQL that formats a date as ``yyyyMMdd``, enclosed in text markers."""
    return text(f"date_format({expr}, 'yyyyMMdd')")


def number_field(expr: str) -> str:
    """Build SQL that formats a number without text markers."""
    return f"string({expr})"


def build_tagged_line(fields: Sequence[str]) -> Column:
    """Concatenate the fields, in order, into a comma-separated ``line`` column."""
    return F.expr(f"array_join(array({', '.join(fields)}), ',', '') AS line")
