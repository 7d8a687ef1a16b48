"""Common DataFrame helpers: optional filters, id-to-name lookups and aggregations."""

from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from shelfspark.sources.catalog import Catalog

# Values for a list filter parameter. ``None`` matches all values; an empty list matches none.
Ids = Collection[int] | None
Names = Collection[str] | None


def is_one_of(column: str, values: Collection[int] | Collection[str]) -> Column:
    """Build an ``IN`` predicate for a column. A bare string is rejected, as it would be split into characters."""
    if isinstance(values, str):
        raise TypeError(
            f"the values for {column} must be a list, not the text {values!r}"
        )
    return F.col(column).isin(list(values))


def filter_by_values(rows: DataFrame, /, **allowed: Ids | Names) -> DataFrame:
    """Keep the rows in which each named column has one of its allowed values."""
    for column, values in allowed.items():
        if values is not None:
            rows = rows.filter(is_one_of(column, values))
    return rows


def with_unit_name(
    rows: DataFrame, catalog: Catalog, column: str, alias: str, how: str = "inner"
) -> DataFrame:
    """Add the full name of the unit whose id is in ``column``. Unmatched rows are dropped by default."""
    return rows.join(
        catalog.units.selectExpr(f"id AS {column}", f"name AS {alias}"), column, how
    )


def with_unit_code(
    rows: DataFrame, catalog: Catalog, column: str, alias: str, how: str = "inner"
) -> DataFrame:
    """Add the short name of the unit whose id is in ``column``. Unmatched rows are dropped by default."""
    return rows.join(
        catalog.units.selectExpr(f"id AS {column}", f"shortname AS {alias}"),
        column,
        how,
    )


def filter_by_libraries(
    rows: DataFrame, catalog: Catalog, column: str, libraries: Ids
) -> DataFrame:
    """Keep rows whose ``column`` is one of the libraries (not their descendants) and add its name as ``library``."""
    return with_unit_name(
        filter_by_values(rows, **{column: libraries}), catalog, column, "library"
    )


def with_code_name(
    rows: DataFrame, catalog: Catalog, kind: str, how: str = "inner"
) -> DataFrame:
    """Add the name of the code in ``<kind>_id`` as the column ``<kind>``. Unmatched rows are dropped by default."""
    return rows.join(
        catalog.codes(kind).selectExpr(f"id AS {kind}_id", f"name AS {kind}"),
        f"{kind}_id",
        how,
    )


def summarise(rows: DataFrame, /, *keys: str, **aggregates: str) -> DataFrame:
    """Group by the key columns and compute the named SQL aggregates, if any."""
    if not aggregates:
        return rows.select(*keys).distinct()
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def summarise_monthly(
    rows: DataFrame, time_column: str, /, *keys: str, **aggregates: str
) -> DataFrame:
    """Like :func:`summarise`, with the key ``month`` derived from ``time_column`` and formatted as ``yyyy-MM``.

    Months are grouped as dates and only formatted afterwards, once per result row.
    """
    totals = summarise(
        rows.selectExpr("*", f"trunc(date({time_column}), 'month') AS month"),
        *keys,
        **aggregates,
    )
    return totals.withColumn("month", F.date_format("month", "yyyy-MM"))


def distinct_sorted(
    rows: DataFrame, *columns: str, few_repeats: bool = False
) -> DataFrame:
    """Return the distinct values of the columns, sorted left to right with nulls last.

    Sorting by every column lets rows that share a skewed first value be split across tasks.

    By default, rows are deduplicated in a separate shuffle before the sort. With ``few_repeats`` they are deduplicated
    within the sort's range partitions, which saves that shuffle but sends all duplicates of a row to one task.
    """
    rows = rows.select(*columns)
    if not few_repeats:
        return rows.distinct().orderBy(*map(F.asc_nulls_last, columns))
    # A window sorts its keys nulls first. A null flag before each key puts nulls last, which avoids a second sort.
    null_flags = {
        unique_column_name(rows, f"_no_{column}"): F.isnull(column)
        for column in columns
    }
    order = [name for pair in zip(null_flags, columns) for name in pair]
    rank_column = unique_column_name(rows, "_place")
    partitioned = rows.withColumns(null_flags).repartitionByRange(*order)
    ranked = partitioned.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*order).orderBy(order[-1]))
    )
    return ranked.filter(f"{rank_column} = 1").orderBy(*order).select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def row_hash_sql(schema: StructType) -> str:
    """Build SQL for a 64-bit hash of the schema's columns.

    Spark's hash skips nulls, so a value could move to an adjacent column or field without changing the hash. Null
    positions are therefore hashed as well.
    """
    nulls = (
        (
            f"isnull({c.name})"
            if isinstance(c.dataType, AtomicType)
            else f"to_json({c.name})"
        )
        for c in schema
    )
    return f"xxhash64({', '.join([*schema.names, *nulls])})"


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)
