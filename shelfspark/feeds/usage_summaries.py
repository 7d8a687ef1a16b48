"""Monthly usage aggregates per copy, persisted between runs so the feeds need not aggregate the full loan history.

The store is partitioned by loan start month, with one row per copy and lending library. Each version's manifest maps
a month to its partition and the fingerprint of its source loans. Only months whose fingerprint has changed are
recomputed and rewritten. Snapshots include precomputed fingerprints, so their unchanged months are not read at all.
"""

import json
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.loans import (
    LOAN_TOTALS_AGGREGATES,
    loan_totals,
    get_partial_months,
)
from shelfspark.operators.tables import empty_table, summarise, union_all
from shelfspark.sinks.partitions import repartition_for_write
from shelfspark.sources.catalog import Catalog
from shelfspark.sources.loan_months import (
    filter_loans_by_month,
    month_name_sql,
    get_usage_fingerprints,
)
from shelfspark.storage import files
from shelfspark.storage.versions import find_latest_version, new_version

_SCHEMA = """
    copy_id bigint, circ_lib bigint, loans bigint, checkouts bigint, renewals bigint, last_start timestamp_ntz,
    last_checkin timestamp_ntz, last_due timestamp_ntz, last_live struct<xact_start: timestamp_ntz, loan_id: bigint>"""
_COUNTS = ("loans", "checkouts", "renewals")
_TIMES = ("last_start", "last_checkin", "last_due")


class _MonthManifest(NamedTuple):
    """Manifest entry for a month: the fingerprint of its source loans and the version containing its partition."""

    fingerprint: str
    version: str


def refresh_usage(loans: DataFrame | Catalog, folder: str) -> DataFrame:
    """Refresh the usage store in ``folder`` from a loans DataFrame or a catalog, and return usage by copy and month.

    Each row has this run's ``outcome``: ``added``, ``changed`` or ``kept``. Rows with no remaining loans are dropped.
    Changes go to a new version, so an interrupted run leaves the previous one in use. A no-op run writes nothing.
    """
    catalog = (
        loans
        if isinstance(loans, Catalog)
        else Catalog(loans.sparkSession, {"circulations": loans}.get)
    )
    spark = catalog.spark
    old_manifest = _read_manifest(catalog.spark, folder)
    new_manifest = _refresh(catalog, folder, old_manifest)
    # Flag unchanged months as both old and new so they are read only once.
    unchanged = {
        month: entry
        for month, entry in new_manifest.items()
        if old_manifest.get(month) == entry
    }
    month_groups = [
        (unchanged, True, True),
        (_exclude_months(new_manifest, unchanged), True, False),
        (_exclude_months(old_manifest, unchanged), False, True),
    ]
    combined = union_all(
        _stored(spark, folder, months).withColumns(
            {"is_new": F.lit(is_new), "is_old": F.lit(is_old)}
        )
        for months, is_new, is_old in month_groups
    )

    def build_metrics_sql(flag_col: str) -> str:
        return f"struct({', '.join(f'{LOAN_TOTALS_AGGREGATES[name]} FILTER (WHERE {flag_col}) {name}' for name in _COUNTS + _TIMES)})"

    monthly = combined.selectExpr("*", "date_format(last_start, 'yyyy-MM') AS month")
    comparison = summarise(
        monthly,
        "copy_id",
        "month",
        new=build_metrics_sql("is_new"),
        old=build_metrics_sql("is_old"),
    )
    return comparison.filter("new.loans > 0").selectExpr(
        "copy_id",
        "month",
        *(f"new.{count_col}" for count_col in _COUNTS),
        *(f"timestamp(new.{time_col}) AS {time_col}" for time_col in _TIMES),
        "CASE WHEN old.loans IS NULL THEN 'added' WHEN new = old THEN 'kept' ELSE 'changed' END AS outcome",
    )


def current_totals(
    catalog: Catalog, folder: str | None, run_date: date | None = None
) -> DataFrame:
    """Return totals equivalent to the full loan history for a run date's feeds, or one row per loan without ``folder``.

    The store is refreshed first. Only months split by a reporting window boundary for that date are returned per loan.
    """
    if folder is None:
        return loan_totals(catalog.circulations)
    manifest = _refresh(catalog, folder, _read_manifest(catalog.spark, folder))
    partial_months = manifest.keys() & get_partial_months(run_date)
    per_loan = loan_totals(filter_loans_by_month(catalog.dated_loans, partial_months))
    return _stored(
        catalog.spark, folder, _exclude_months(manifest, partial_months)
    ).unionByName(per_loan)


def _refresh(
    catalog: Catalog, folder: str, old_manifest: Mapping[str, _MonthManifest]
) -> Mapping[str, _MonthManifest]:
    """Rewrite any months whose fingerprint differs from ``old_manifest`` and return the current manifest."""
    fingerprints = get_usage_fingerprints(catalog)
    if fingerprints == {
        month: entry.fingerprint for month, entry in old_manifest.items()
    }:
        return old_manifest
    unchanged = {
        month: entry
        for month, entry in old_manifest.items()
        if fingerprints.get(month) == entry.fingerprint
    }
    with new_version(catalog.spark, folder) as version:
        if stale_months := fingerprints.keys() - unchanged.keys():
            per_loan = loan_totals(
                filter_loans_by_month(catalog.dated_loans, stale_months)
            )
            loans_with_month = per_loan.selectExpr(
                "*", "trunc(date(last_start), 'month') AS month"
            )
            totals = summarise(
                loans_with_month,
                "month",
                "copy_id",
                "circ_lib",
                **LOAN_TOTALS_AGGREGATES,
            )
            formatted = totals.withColumn("month", F.expr(month_name_sql("month")))
            repartition_for_write(formatted, "month").write.partitionBy(
                "month"
            ).parquet(f"{version}/months")
        new_manifest = {
            month: unchanged.get(
                month, _MonthManifest(fingerprints[month], version.rpartition("/")[2])
            )
            for month in sorted(fingerprints)
        }
        files.create_text_file(
            catalog.spark, f"{version}/manifest.json", json.dumps(new_manifest)
        )
    return new_manifest


def _read_manifest(spark: SparkSession, folder: str) -> dict[str, _MonthManifest]:
    version = find_latest_version(spark, folder)
    entries = (
        json.loads(files.read_text(spark, f"{version}/manifest.json"))
        if version
        else {}
    )
    return {month: _MonthManifest(*entry) for month, entry in entries.items()}


def _exclude_months(
    manifest: Mapping[str, _MonthManifest], excluded: Collection[str]
) -> dict[str, _MonthManifest]:
    return {month: entry for month, entry in manifest.items() if month not in excluded}


def _stored(
    spark: SparkSession, folder: str, manifest: Mapping[str, _MonthManifest]
) -> DataFrame:
    paths = [
        f"{folder}/{entry.version}/months/month={month}"
        for month, entry in manifest.items()
    ]
    return (
        spark.read.schema(_SCHEMA).parquet(*paths)
        if paths
        else empty_table(spark, _SCHEMA)
    )
