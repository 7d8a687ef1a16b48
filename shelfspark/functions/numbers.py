"""Exact arithmetic for money, percentages and alert levels."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity levels match the exit codes of monitoring plugins.
OK, WARNING, CRITICAL = 0, 1, 2
SEVERITY_NAMES = ("OK", "WARN", "CRIT")


class AlertThresholds(NamedTuple):
    """Warning and critical thresholds for a count-based alert."""

    warning: int
    critical: int

    def reached_by(self, count: str) -> Column:
        """Return the severity of ``count`` using inclusive thresholds (``>=``)."""
        return self._grade(f"{count} >=")

    def exceeded_by(self, count: str) -> Column:
        """Return the severity of ``count`` using exclusive thresholds (``>``)."""
        return self._grade(f"{count} >")

    def _grade(self, comparison: str) -> Column:
        return F.expr(
            f"CASE WHEN {comparison} {self.critical:d} THEN {CRITICAL} WHEN {comparison} {self.warning:d} THEN {WARNING} "
            f"ELSE {OK} END"
        )


def cents(amount: Column | str) -> Column:
    """Convert a monetary amount to its absolute value in integer cents."""
    return (F.abs(amount) * 100).cast("bigint")


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half up to two decimal places, or null if ``total`` is 0.

    Both must be non-negative integers. Integer division avoids floating-point errors that would misround some ties.
    """
    numerator = f"CAST({part} AS decimal(20,0))"
    denominator = f"CAST(nullif({total}, 0) AS decimal(20,0))"
    return F.expr(
        f"CAST((({numerator} * 20000 + {denominator}) div ({denominator} * 2)) * 0.01 AS decimal(18,2))"
    )
