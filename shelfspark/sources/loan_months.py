"""Monthly loan fingerprints, used to detect which months have changed.

A fingerprint is a month's loan count and the XOR of its row hashes, so it is independent of row order and file layout,
and computing it shuffles no loan rows. Fingerprints are computed once, when a snapshot is written. Later jobs compare
the stored values and skip the files of unchanged months.
"""

import json
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.loans import LOAN_TOTALS_INPUT_COLUMNS
from shelfspark.operators.tables import row_hash_sql, summarise
from shelfspark.sources.catalog import Catalog
from shelfspark.storage import files

# Month key for loans with no start date.
UNDATED = "undated"
FINGERPRINTS_FILE = "_LOAN_MONTHS.json"

# Maps each month that has loans to a value that changes when one of them is inserted, updated or deleted.
Fingerprints = Mapping[str, str]


class _StoredFingerprints(NamedTuple):
    """A snapshot's fingerprints over all loan columns (``whole``) and over those that affect copy usage (``usage``)."""

    whole: Fingerprints
    usage: Fingerprints


def store_fingerprints(snapshot: Catalog) -> None:
    """Compute the fingerprints in one scan of the stored loans and write them alongside the tables."""
    loans = snapshot.dated_loans
    fingerprints = _StoredFingerprints(
        *_compute_fingerprints(
            loans, row_hash_sql(snapshot.circulations.schema), _usage_digest_sql(loans)
        )
    )
    files.create_text_file(
        snapshot.spark,
        f"{snapshot.location}/{FINGERPRINTS_FILE}",
        json.dumps(fingerprints._asdict()),
    )


def get_usage_fingerprints(catalog: Catalog) -> Fingerprints:
    """Return the fingerprints of the columns that affect copy usage, scanning the loans if none are stored."""
    if stored := _stored(catalog):
        return stored.usage
    return _compute_fingerprints(
        catalog.dated_loans, _usage_digest_sql(catalog.dated_loans)
    )[0]


def find_changed_months(old: Catalog, new: Catalog) -> set[str] | None:
    """Return the months that differ between two snapshots, or ``None`` if either lacks fingerprints. Scans no loans."""
    before, after = _stored(old), _stored(new)
    return (
        {month for month, _ in before.whole.items() ^ after.whole.items()}
        if before and after
        else None
    )


def month_name_sql(date_col: str) -> str:
    """Return SQL for the ``yyyy-MM`` month key of ``date_col``, or ``UNDATED`` if it is null."""
    return f"coalesce(date_format({date_col}, 'yyyy-MM'), '{UNDATED}')"


def filter_loans_by_month(loans: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter dated loans to the given months. On a snapshot, the files of other months are pruned."""
    in_months = F.col("start_month").isin(
        [F.lit(month).cast("date") for month in sorted(months) if month != UNDATED]
    )
    return loans.filter(
        in_months | F.isnull("start_month") if UNDATED in months else in_months
    )


def _usage_digest_sql(loans: DataFrame) -> str:
    return f"if(target_copy IS NULL, NULL, {row_hash_sql(loans.select(LOAN_TOTALS_INPUT_COLUMNS).schema)})"


def _compute_fingerprints(loans: DataFrame, *digest_exprs: str) -> list[Fingerprints]:
    """Compute monthly fingerprints for each SQL digest expression, ignoring loans with a null digest."""
    digest_cols = [f"digest_{index}" for index in range(len(digest_exprs))]
    hashed = loans.selectExpr("start_month", *digest_exprs).toDF("month", *digest_cols)
    monthly = summarise(
        hashed,
        "month",
        **{
            name: f"count({name}) || ':' || hex(bit_xor({name}))"
            for name in digest_cols
        },
    )
    rows = monthly.selectExpr(
        f"{month_name_sql('month')} AS month", *digest_cols
    ).collect()
    return [
        {row["month"]: row[name] for row in rows if row[name]} for name in digest_cols
    ]


def _stored(catalog: Catalog) -> _StoredFingerprints | None:
    path = f"{catalog.location}/{FINGERPRINTS_FILE}"
    if not (catalog.location and files.exists(catalog.spark, path)):
        return None
    return _StoredFingerprints(**json.loads(files.read_text(catalog.spark, path)))
