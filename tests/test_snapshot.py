"""Tests for loading snapshots of the library tables from Parquet files and over JDBC."""

import shutil
from decimal import Decimal
from unittest.mock import Mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.cli import JOBS
from shelfspark.plans.feeds import catalog_load
from shelfspark.plans.settings import EXAMPLE_SETTINGS
from shelfspark.session import configured, run_concurrently
from shelfspark.sources.id_ranges import build_id_range_predicates
from shelfspark.sources.schemas import LIBRARY_TABLES
from shelfspark.sources.snapshot import (
    CatalogError,
    Database,
    load_snapshot,
    read_snapshot,
)
from tests.support import at, copy, collect_in_order, loan, patron, rows, title


@pytest.fixture
def source(data_root, tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    for name in LIBRARY_TABLES:
        shutil.copyfile(
            data_root / "sf0.001" / f"{name}.parquet", source_dir / f"{name}.parquet"
        )
    return source_dir


def test_snapshot_preserves_values_and_reports_null_counts(spark, folders, tmp_path):
    source = folders["rough"]
    profile = catalog_load(
        spark, str(source), EXAMPLE_SETTINGS.updated({"output": tmp_path})
    )
    source_tables = {
        name: pq.read_table(source / f"{name}.parquet") for name in LIBRARY_TABLES
    }
    assert rows(profile) == sorted(
        (name, column, len(table), table[column].null_count)
        for name, table in source_tables.items()
        for column in table.column_names
    )
    for name, expected in source_tables.items():
        actual = pq.read_table(
            tmp_path / "snapshots" / "v00000001" / f"{name}.parquet",
            columns=expected.column_names,
        )
        assert sorted(map(repr, actual.to_pylist())) == sorted(
            map(repr, expected.to_pylist())
        )


def test_snapshot_prunes_daily_feed_scan_and_preserves_job_results(
    spark, data_root, tmp_path
):
    source = str(data_root / "sf0.1")
    snapshot = load_snapshot(spark, source, str(tmp_path))
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        feed = JOBS["daily_transactions_feed"](spark, snapshot)
        feed.collect()
    leaves = feed._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        scan
        for scan in map(leaves.apply, range(leaves.size()))
        if "xact_start" in scan.schema().simpleString()
    ]
    rows_scanned = sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
    assert (
        0
        < rows_scanned
        < 0.2 * pq.read_metadata(f"{source}/circulations.parquet").num_rows
    )

    def assert_job_matches(job):
        assert rows(JOBS[job](spark, snapshot)) == rows(JOBS[job](spark, source))

    run_concurrently(
        spark,
        assert_job_matches,
        [
            "daily_transactions_feed",
            "circs_by_hour",
            "loan_activity_stream",
            "in_house_counts",
        ],
    )


def test_database_credentials_come_from_settings(spark, monkeypatch, data_root):
    # These are dummy test credentials.
    settings = EXAMPLE_SETTINGS.updated(
        {
            "database_user": "reader",
            "database_password": "sesame",
            "database_connections": 3,
        }
    )
    mock_load = Mock(return_value=str(data_root / "sf0.001"))
    monkeypatch.setattr("shelfspark.plans.feeds.load_snapshot", mock_load)
    catalog_load(spark, "jdbc:example", settings)
    assert mock_load.call_args.args[1] == Database(
        "jdbc:example", {"user": "reader", "password": "sesame"}, 3
    )
    assert "sesame" not in repr((settings, mock_load.call_args))


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (
            lambda table: table.drop_columns("barcode"),
            "table copies: column barcode is missing",
        ),
        (
            lambda table: table.set_column(0, "id", table["id"].cast(pa.string())),
            "column id is string, not bigint",
        ),
    ],
)
def test_schema_mismatch_fails_load_before_writing(
    spark, source, tmp_path, damage, message
):
    pq.write_table(
        damage(pq.read_table(source / "copies.parquet")), source / "copies.parquet"
    )
    with pytest.raises(CatalogError, match=message):
        load_snapshot(spark, str(source), str(tmp_path / "snapshots"))
    assert not (tmp_path / "snapshots").exists()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(CatalogError, match="table org_units is missing"):
        load_snapshot(spark, str(tmp_path), str(tmp_path / "snapshots"))


def test_failed_load_is_not_marked_complete(spark, source, tmp_path):
    target = str(tmp_path / "snapshots")
    original_bytes = (source / "copies.parquet").read_bytes()
    # Deliberately zero out the first data pages. The footer stays readable, so schema validation passes.
    (source / "copies.parquet").write_bytes(
        original_bytes[:4] + bytes(2000) + original_bytes[2004:]
    )
    with pytest.raises(Exception, match="copies.parquet"):
        load_snapshot(spark, str(source), target)
    with pytest.raises(CatalogError, match="no complete snapshot"):
        read_snapshot(spark, target)

    (source / "copies.parquet").write_bytes(original_bytes)
    load_snapshot(spark, str(source), target)
    assert (
        read_snapshot(spark, target).copies.count()
        == pq.read_metadata(source / "copies.parquet").num_rows
    )


def test_jdbc_tables_are_cast_to_declared_schemas(spark, library, tmp_path):
    # Derby runs embedded and in memory in the test JVM, so it starts no server and opens no port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    original = library(
        bib_records=[
            title(1, simple_record=dict(title='Émile, "or"', isbn=["1", None])),
            title(2, simple_record=None),
        ],
        copies=[
            copy(id, price=Decimal("12.50"), notes=[dict(title="a")])
            for id in [*range(-1, 28), 2**31 - 1]
        ],
        patrons=[patron(1, open_balances=[Decimal("-0.25"), None], cards=[])],
        circulations=[
            loan(1, 1, "2018-03-25 02:30:00.000001", due_date=at("2018-04-15"))
        ],
    )
    for name in LIBRARY_TABLES:
        df = original.table(name)
        json_cols = {
            column: F.to_json(column)
            for column, dtype in df.dtypes
            if dtype.startswith(("array", "struct"))
        }
        flat_df = df.withColumns(json_cols | {"id": F.col("id").cast("int")}).toDF(
            *map(str.upper, df.columns)
        )
        flat_df.coalesce(1).write.jdbc(url, name)

    load_snapshot(spark, Database(url, connections=3), str(tmp_path / "snapshots"))
    loaded = read_snapshot(spark, str(tmp_path / "snapshots"))

    def assert_table_matches(name):
        assert sorted(map(repr, collect_in_order(loaded.table(name)))) == sorted(
            map(repr, collect_in_order(original.table(name)))
        )

    run_concurrently(spark, assert_table_matches, list(LIBRARY_TABLES))
    part_files = tmp_path.glob("snapshots/*/copies.parquet/*.parquet")
    assert [pq.read_metadata(part_file).num_rows for part_file in part_files] == [
        10,
        10,
        10,
    ]


@pytest.mark.parametrize(
    "ids",
    [
        range(8000),
        [-(2**62), *range(7998), 2**62],
        [*range(-4000, 0), *range(10**12, 10**12 + 4000 * 7, 7)],
        [i**4 for i in range(8000)],
    ],
    ids=["dense", "outliers", "two eras", "thinning"],
)
def test_id_ranges_are_balanced_regardless_of_id_distribution(ids):
    with duckdb.connect() as conn:
        conn.register("loans", pa.table({"id": [*ids, None]}))
        run_query = Mock(wraps=lambda query: conn.sql(query).fetchall())
        predicates = build_id_range_predicates(run_query, "loans", 8)
        assert len(predicates) == 8 and run_query.call_count <= 12
        counts = [
            run_query(f"SELECT count(*) FROM loans WHERE {predicate}")[0][0]
            for predicate in predicates
        ]
    assert sum(counts) == 8001 and 900 <= min(counts) <= max(counts) <= 1101


@pytest.mark.parametrize(
    ("ids", "count"), [([], 1), ([5], 1), ([5, 5, 5], 1), ([5, 6], 2)]
)
def test_low_cardinality_ids_produce_fewer_ranges(ids, count):
    with duckdb.connect() as conn:
        conn.register("loans", pa.table({"id": pa.array(ids, pa.int64())}))
        assert (
            len(
                build_id_range_predicates(
                    lambda query: conn.sql(query).fetchall(), "loans", 8
                )
            )
            == count
        )
