"""Change data capture: store the inserts, updates and deletes between two snapshots for incremental processing.

Each row is first reduced to its key and a row hash, and only those are shuffled. That is enough to identify deletes.
Inserted rows are then fetched from the new snapshot, and updated rows from both for a column-by-column comparison.
For loans, only months whose fingerprints differ are scanned. The probability that a hash collision hides a change is
about 2**-64.
"""

import json
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.operators.tables import row_hash_sql, union_all
from shelfspark.session import run_concurrently
from shelfspark.sources.catalog import Catalog, read_catalog, table_path
from shelfspark.sources.layout import LOAN_DATE_COLUMNS
from shelfspark.sources.loan_months import find_changed_months, filter_loans_by_month
from shelfspark.sources.schemas import LIBRARY_TABLES, get_key_columns
from shelfspark.sources.snapshot import CatalogError
from shelfspark.storage import files
from shelfspark.storage.scratch import materialise, observe_metrics, write_with_metrics
from shelfspark.storage.sizes import is_broadcastable
from shelfspark.storage.versions import (
    is_complete,
    find_latest_version,
    new_version,
    find_previous_version,
)

_CHANGE_TYPE_SQL = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change"


@dataclass(frozen=True)
class ChangeSet:
    """Stored changes from snapshot ``old`` to snapshot ``new``, with change ``counts`` per compared table."""

    spark: SparkSession
    path: str
    old: str
    new: str
    counts: Mapping[str, int]

    def rows(self, table: str) -> DataFrame:
        """Return a table's changed rows with their new values. Deleted rows contain only their key.

        ``change`` is ``insert``, ``update`` or ``delete``. Updates list their ``changed_columns`` in ascending order.
        """
        if table not in self.counts:
            raise CatalogError(f"table {table} was not compared")
        schema = (
            f"{LIBRARY_TABLES[table]}, change string, changed_columns array<string>"
        )
        return self.spark.read.schema(schema).parquet(table_path(self.path, table))

    def listing(self) -> DataFrame:
        """Return one row per change. If ids are scoped by kind, the table name includes it, as in ``lookups.fund``."""

        def list_changes(table: str) -> DataFrame:
            name_sql = " || '.' || ".join([f"'{table}'", *get_key_columns(table)[:-1]])
            columns_sql = "array_join(changed_columns, ',') AS changed_columns"
            return self.rows(table).selectExpr(
                f"{name_sql} AS table_name", "id AS row_id", "change", columns_sql
            )

        return union_all(map(list_changes, self.counts))

    def applied_to(self, old: Catalog) -> Catalog:
        """Return the ``old`` catalog with these changes applied, so the compared tables match the new snapshot."""

        def apply_changes(table: str) -> DataFrame:
            old_df = old.table(table)
            changes = _with_key_column(self.rows(table), table)
            unchanged = bloom_filter_join(
                _with_key_column(old_df, table),
                changes.select("key"),
                "key",
                "left_anti",
            )
            return unchanged.select(old_df.columns).union(
                changes.filter("change <> 'delete'").select(old_df.columns)
            )

        return old.with_tables(
            **{
                table: apply_changes(table)
                for table, count in self.counts.items()
                if count
            }
        )

    def history(self, limit: int) -> Iterator["ChangeSet"]:
        """Yield this change set and its contiguous predecessors, newest first, checking at most ``limit`` versions."""
        version, expected_snapshot = self.path, self.new
        while version and limit > 0:
            if (
                change_set := _load_change_set(self.spark, version)
            ).new == expected_snapshot:
                yield change_set
                expected_snapshot = change_set.old
            version = find_previous_version(self.spark, version)
            limit = limit - 1


def store_changes(
    spark: SparkSession,
    old: str,
    new: str,
    folder: str,
    tables: Collection[str] = tuple(LIBRARY_TABLES),
) -> ChangeSet:
    """Compare the tables of two snapshots, and store the changes as a new version in ``folder``.

    Comparison is null-safe, distinguishes nulls from empty values, and is sensitive to case, whitespace and array
    order. All inputs are validated before anything is written, and an interrupted run is never marked complete.
    """
    if isinstance(tables, str) or not tables or not set(tables) <= set(LIBRARY_TABLES):
        raise ValueError(
            f"choose one or more of the tables {', '.join(LIBRARY_TABLES)}, not {tables!r}"
        )
    tables = [table for table in LIBRARY_TABLES if table in tables]
    for snapshot in (old, new):
        if not is_complete(spark, snapshot):
            raise CatalogError(f"{snapshot} is not a complete snapshot")
    run_concurrently(
        spark,
        lambda table: [
            _validate_columns(spark, snapshot, table) for snapshot in (old, new)
        ],
        tables,
    )

    with new_version(spark, folder) as version:

        def write_changes(table: str) -> int:
            old_df, new_df = _rows_to_compare(
                read_catalog(spark, old), read_catalog(spark, new), table
            )
            return write_with_metrics(
                _compute_changes(old_df, new_df, table),
                table_path(version, table),
                rows="count(*)",
            )["rows"]

        counts = dict(zip(tables, run_concurrently(spark, write_changes, tables)))
        manifest = {
            "old": files.qualify_path(spark, old),
            "new": files.qualify_path(spark, new),
            "counts": counts,
        }
        files.create_text_file(spark, f"{version}/manifest.json", json.dumps(manifest))
    return ChangeSet(spark, version, **manifest)


def read_latest_changes(spark: SparkSession, folder: str) -> ChangeSet | None:
    """Return the latest complete change set in ``folder``, if there is one."""
    version = find_latest_version(spark, folder)
    return version and _load_change_set(spark, version)


def _load_change_set(spark: SparkSession, version: str) -> ChangeSet:
    return ChangeSet(
        spark, version, **json.loads(files.read_text(spark, f"{version}/manifest.json"))
    )


def _rows_to_compare(old: Catalog, new: Catalog, table: str) -> list[DataFrame]:
    """Return each side's candidate rows. A loan moved between months changes both, so it is detected as an update."""
    if table != "circulations":
        return [old.table(table), new.table(table)]
    months = find_changed_months(old, new)
    return [
        (
            catalog.dated_loans
            if months is None
            else filter_loans_by_month(catalog.dated_loans, months)
        )
        for catalog in (old, new)
    ]


def _compute_changes(old_df: DataFrame, new_df: DataFrame, table: str) -> DataFrame:
    columns = new_df.drop(*LOAN_DATE_COLUMNS).columns
    changed_keys, metrics = _find_changed_keys(old_df, new_df, table)
    upsert_keys, can_broadcast = changed_keys.filter("change <> 'delete'").select(
        "key"
    ), is_broadcastable(changed_keys)
    # Every upsert key has a row on the new side, so the metrics give the key count without another scan.
    key_count, _, _ = metrics["new"]
    if metrics["deleted"] and not can_broadcast:
        # A key set too large to broadcast is scanned several times, so materialise it without the deleted keys.
        upsert_keys = materialise(upsert_keys, "wanted-keys")

    def fetch_changed_rows(rows: DataFrame, side: str) -> DataFrame:
        count, lower_bound, upper_bound = metrics[side]
        pruning_col = F.col(_get_pruning_column(table))
        rows = _with_key_column(
            rows.filter(
                pruning_col.between(lower_bound, upper_bound) | pruning_col.isNull()
            ),
            table,
        )
        matched = (
            bloom_filter_join(
                rows,
                upsert_keys,
                "key",
                "left_semi",
                broadcast=can_broadcast,
                size=key_count,
            )
            if count
            else rows.limit(0)
        )
        return matched.select("key", F.struct(columns).alias(side))

    old = fetch_changed_rows(old_df, "old")
    new = fetch_changed_rows(new_df, "new")
    column_diffs_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in sorted(columns)
    )
    upserts = new.join(old, "key", "left").selectExpr(
        "new.*",
        _CHANGE_TYPE_SQL,
        f"if(old IS NULL, NULL, array_compact(array({column_diffs_sql}))) AS changed_columns",
    )
    deletes = changed_keys.filter("change = 'delete'").select("key.*", "change")
    return (
        upserts.unionByName(deletes, allowMissingColumns=True)
        if metrics["deleted"]
        else upserts
    )


def _find_changed_keys(
    old_df: DataFrame, new_df: DataFrame, table: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the ``key`` and ``change`` of rows whose hashes differ, and return them with observed metrics.

    The metrics are the ``deleted`` count and, for ``old`` and ``new``, the number of rows to fetch and the min and max
    of the pruning column. The bounds cover both sides of an update, so no row with a duplicate key is missed.
    """
    hash_sql = row_hash_sql(new_df.drop(*LOAN_DATE_COLUMNS).schema)
    pruning_col = _get_pruning_column(table)
    old = old_df.selectExpr("*", f"{hash_sql} AS old").alias("earlier")
    new = new_df.selectExpr("*", f"{hash_sql} AS new").alias("later")
    join_condition = " AND ".join(
        f"earlier.{name} <=> later.{name}" for name in get_key_columns(table)
    )
    key_sql = ", ".join(
        f"coalesce(earlier.{name}, later.{name}) AS {name}"
        for name in get_key_columns(table)
    )
    diff_df = old.join(new, F.expr(join_condition), "full").filter("NOT old <=> new")
    bounds = (
        f"least(earlier.{pruning_col}, later.{pruning_col}) AS low",
        f"greatest(earlier.{pruning_col}, later.{pruning_col}) AS high",
    )

    def build_stats_sql(condition: str) -> str:
        min_sql = f"min(if({condition}, low, NULL))"
        max_sql = f"max(if({condition}, high, NULL))"
        return f"struct(count_if({condition}), string({min_sql}), string({max_sql}))"

    changed_keys, observation = observe_metrics(
        diff_df.selectExpr(f"struct({key_sql}) AS key", _CHANGE_TYPE_SQL, *bounds),
        deleted="count_if(change = 'delete')",
        old=build_stats_sql("change = 'update'"),
        new=build_stats_sql("change <> 'delete'"),
    )
    return (
        materialise(changed_keys.select("key", "change"), "changed-keys"),
        observation.get,
    )


def _get_pruning_column(table: str) -> str:
    """Return the column used to prune files when scanning the table."""
    return "start_month" if table == "circulations" else "id"


def _with_key_column(rows: DataFrame, table: str) -> DataFrame:
    return rows.selectExpr("*", f"struct({', '.join(get_key_columns(table))}) AS key")


def _validate_columns(spark: SparkSession, snapshot: str, table: str) -> None:
    """Raise ``CatalogError`` if the table is missing or its columns do not match the declared schema."""
    if not files.exists(spark, table_path(snapshot, table)):
        raise CatalogError(f"table {table} is missing from {snapshot}")
    try:
        actual_schema = (
            spark.read.parquet(table_path(snapshot, table))
            .drop(*LOAN_DATE_COLUMNS)
            .schema
        )
    except AnalysisException as error:
        # An empty partitioned table has no data files to infer a schema from.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return
    expected_schema = StructType.fromDDL(LIBRARY_TABLES[table])
    if mismatched := {field.simpleString() for field in actual_schema} ^ {
        field.simpleString() for field in expected_schema
    }:
        raise CatalogError(
            f"table {table} in {snapshot} differs in the columns {', '.join(sorted(mismatched))}"
        )
