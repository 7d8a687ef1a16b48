"""Load the library tables from the live system into the validated snapshot that feeds and reports run on."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfspark.operators.tables import union_all
from shelfspark.session import run_concurrently
from shelfspark.sources.catalog import Catalog, read_catalog, table_path
from shelfspark.sources.id_ranges import build_id_range_predicates
from shelfspark.sources.layout import LAYOUT_MARKER_FILE, write_with_layout
from shelfspark.sources.loan_months import store_fingerprints
from shelfspark.sources.schemas import LIBRARY_TABLES
from shelfspark.storage import files
from shelfspark.storage.versions import find_latest_version, new_version


class CatalogError(ValueError):
    """Raised when the source is missing a table or column, or a column has the wrong type."""


@dataclass(frozen=True)
class Database:
    """A JDBC source with a table or view for each library table, with arrays and structs encoded as JSON strings.

    Each table is read over ``connections`` parallel connections, each with an equal share of the rows. They do not
    share a transaction, so for a consistent snapshot load from a paused replica or a restored backup.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


def load_snapshot(spark: SparkSession, source: str | Database, target: str) -> str:
    """Validate the ten library tables in a folder or database, write them as a new version, and return its path.

    All schemas are validated before anything is written. The version is committed only after all ten tables are
    written, so a failed load leaves the previous snapshot in use and is safe to rerun.
    """
    table_names = list(LIBRARY_TABLES)
    read_table = (
        _read_database_table if isinstance(source, Database) else _read_file_table
    )
    tables = run_concurrently(
        spark, lambda name: read_table(spark, source, name), table_names
    )
    return store_snapshot(spark, dict(zip(table_names, tables)), target)


def store_snapshot(
    spark: SparkSession, tables: Mapping[str, DataFrame], target: str
) -> str:
    """Write tables that already match their declared schemas as a new version, and return its path."""
    with new_version(spark, target) as snapshot_path:
        run_concurrently(
            spark,
            lambda name: write_with_layout(
                name, tables[name], table_path(snapshot_path, name)
            ),
            list(tables),
        )
        files.create_text_file(spark, f"{snapshot_path}/{LAYOUT_MARKER_FILE}", "")
        if "circulations" in tables:
            store_fingerprints(read_catalog(spark, snapshot_path))
    return snapshot_path


def read_snapshot(spark: SparkSession, target: str) -> Catalog:
    """Read the latest complete snapshot in ``target``."""
    snapshot_path = find_latest_version(spark, target)
    if snapshot_path is None:
        raise CatalogError(f"{target} holds no complete snapshot")
    return read_catalog(spark, snapshot_path)


def profile_tables(catalog: Catalog) -> DataFrame:
    """Return row and null counts for every column of the library tables, in one pass over each table."""

    def profile_table(name: str) -> DataFrame:
        df = catalog.table(name)
        null_counts_sql = ", ".join(
            f"'{column}', count_if({column} IS NULL)" for column in df.columns
        )
        return (
            df.selectExpr("count(*) AS row_count", f"map({null_counts_sql}) AS nulls")
            .selectExpr("row_count", "explode(nulls) AS (column_name, null_count)")
            .selectExpr(
                f"'{name}' AS table_name", "column_name", "row_count", "null_count"
            )
        )

    return union_all(map(profile_table, LIBRARY_TABLES))


def _read_file_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    try:
        source_df = spark.read.option("mergeSchema", "true").parquet(
            table_path(folder, name)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise CatalogError(
            f"table {name} is missing from {folder} or cannot be read"
        ) from error
    return source_df.select(
        _resolve_declared_columns(name, source_df.schema, database=False)
    )


def _read_database_table(
    spark: SparkSession, database: Database, name: str
) -> DataFrame:
    properties = {
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        **database.properties,
    }
    try:
        schema = spark.read.jdbc(database.url, name, properties=properties).schema
    except (PySparkException, Py4JJavaError) as error:
        raise CatalogError(
            f"table {name} is missing from the database or cannot be read"
        ) from error
    columns = _resolve_declared_columns(name, schema, database=True)

    def run_query(query: str) -> list[Row]:
        return spark.read.jdbc(
            database.url, f"({query}) answer", properties=properties
        ).collect()

    predicates = build_id_range_predicates(run_query, name, database.connections)
    return spark.read.jdbc(
        database.url, name, predicates=predicates, properties=properties
    ).select(columns)


def _resolve_declared_columns(
    table: str, schema: StructType, *, database: bool
) -> list[Column]:
    """Validate the source schema and return the table's declared columns. Extra source columns are dropped."""
    source_types = {column.name.lower(): column.dataType for column in schema}
    columns, errors = [], []
    for declared_field in StructType.fromDDL(LIBRARY_TABLES[table]):
        name = declared_field.name
        if name not in source_types:
            errors.append(f"column {name} is missing")
        elif (
            column := _cast_to_declared_type(
                declared_field, source_types[name], database
            )
        ) is None:
            errors.append(
                f"column {name} is {source_types[name].simpleString()}, not {declared_field.dataType.simpleString()}"
            )
        else:
            columns.append(column.alias(name))
    if errors:
        raise CatalogError(f"table {table}: {'; '.join(errors)}")
    return columns


def _cast_to_declared_type(
    declared_field: StructField, source_type: DataType, database: bool
) -> Column | None:
    """Cast a column to its declared type, or return ``None`` if the source type is incompatible.

    Zoned timestamps are converted using the session time zone. Database sources may also use narrower integer types,
    and JSON strings for nested values.
    """
    name = declared_field.name
    target_type = declared_field.dataType
    if source_type.simpleString() == target_type.simpleString():
        return F.expr(name)
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, TimestampType
    ):
        return F.col(name).cast(target_type)
    if (
        database
        and isinstance(target_type, IntegralType)
        and isinstance(source_type, IntegralType)
    ):
        return F.col(name).cast(target_type)
    if (
        database
        and isinstance(target_type, ArrayType | StructType)
        and isinstance(source_type, StringType)
    ):
        return F.from_json(name, target_type, {"mode": "FAILFAST"})
    return None
