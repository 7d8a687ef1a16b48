"""Tests for invariants that apply to every job at any scale: efficient query plans, skew handling and empty inputs."""

import re
import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from shelfspark.cli import JOBS
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.session import configured, run_concurrently
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.sources.snapshot import load_snapshot
from shelfspark.storage import sizes
from tests.support import ORG_UNITS, append_parquet_file, physical_plan, written_frames

# Disable automatic broadcast joins to simulate large tables, and print plans without truncation.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.debug.maxToStringFields": "1000",
    "spark.sql.maxMetadataStringLength": "5000",
}
# These jobs still return rows when every table except org_units is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "catalog_load": 118,
    "daily_export_run": 6,
    "all_time_export_run": 6,
    "weekly_export_run": 5,
    "weekly_branch_feed": 3,
    "stock_bundle_export": 2,
    "org_closure": 12,
    "org_scope": 5,
    "holding_branches": 3,
    "org_subtree_summary": 6,
    "pending_job_backlog": 1,
    "monitoring_status_run": 25,
    "service_health": 48,
    "service_health_stream": 48,
}


@pytest.fixture(scope="module")
def runs_without_data(spark, tmp_path_factory) -> tuple[dict[str, int], list[str]]:
    """Return each job's row count on empty tables and the physical plans of all returned and written DataFrames."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        append_parquet_file(data_dir, name, ORG_UNITS if name == "org_units" else [])
    snapshots = [
        load_snapshot(spark, str(data_dir), str(data_dir / "snapshots"))
        for _ in range(2)
    ]
    sources = dict.fromkeys(JOBS, str(data_dir)) | {"catalog_changes": snapshots[-1]}

    with configured(spark, LARGE_TABLE_SETTINGS), ThreadPoolExecutor(
        8
    ) as pool, written_frames() as written_dfs:
        results = list(pool.map(lambda name: JOBS[name](spark, sources[name]), JOBS))
        plans = list(pool.map(physical_plan, results + written_dfs))
        return dict(zip(JOBS, pool.map(lambda df: len(df.collect()), results))), plans


@pytest.fixture(scope="module")
def plans(spark, data_root, runs_without_data) -> list[str]:
    """Return the empty-input plans plus the iterative and streaming plans that only non-empty input produces."""
    jobs = [
        job
        for name, job in JOBS.items()
        if re.search("_stream$|^trace_|_chains$|_clusters$|_sessions$", name)
    ]
    with configured(spark, LARGE_TABLE_SETTINGS), written_frames() as written_dfs:
        run_concurrently(
            spark, lambda job: job(spark, str(data_root / "sf0.001")), jobs
        )
        return runs_without_data[1] + [physical_plan(df) for df in written_dfs]


def test_every_job_runs_on_empty_tables(runs_without_data):
    assert {
        job: count for job, count in runs_without_data[0].items() if count
    } == EMPTY_INPUT_ROW_COUNTS


@pytest.mark.parametrize(
    "operator",
    ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "CollectLimit"],
)
def test_no_job_uses_cross_joins_limits_or_row_wise_python_udfs(plans, operator):
    assert [plan for plan in plans if operator in plan] == []


def test_only_global_aggregates_shuffle_to_single_partition(plans):
    single_partition_pattern = re.compile(
        r"Exchange SinglePartition, ENSURE_REQUIREMENTS.*\n(?!.*Aggregate\(keys=\[\])"
    )
    assert [plan for plan in plans if single_partition_pattern.search(plan)] == []


def test_no_job_parses_a_record_twice(plans):
    assert max(plan.count("from_xml(") for plan in plans) == 1


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("purchase_alerts", dict(copies=2, call_numbers=2, bib_records=2)),
        ("unmet_title_demand", dict(copies=3, call_numbers=3, bib_records=2)),
        ("stock_items_feed", dict(copies=1, call_numbers=1, bib_records=1)),
        ("titles_feed", dict(copies=1, call_numbers=1, bib_records=1)),
    ],
)
def test_large_tables_have_expected_scan_counts(spark, data_root, job, scans):
    with configured(spark, LARGE_TABLE_SETTINGS), written_frames() as written_dfs:
        plan = "".join(
            map(
                physical_plan,
                [JOBS[job](spark, str(data_root / "sf0.001")), *written_dfs],
            )
        )
    assert {name: plan.count(f"/{name}.parquet") for name in scans} == scans


@pytest.mark.parametrize("job", ["titles_feed", "stock_items_feed"])
def test_large_catalog_is_not_shuffled_before_xml_parsing(
    spark, data_root, monkeypatch, job
):
    monkeypatch.setattr(sizes, "SCAN_TASK_BYTES", 1)
    with configured(spark, LARGE_TABLE_SETTINGS):
        plan = physical_plan(JOBS[job](spark, str(data_root / "sf0.001")))
    assert "Exchange" not in plan.partition("from_xml(")[2].partition("FileScan")[0]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_root):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = physical_plan(
            JOBS["daily_items_feed"](spark, str(data_root / "sf0.001"))
        )
    scans = {
        match[1]: match[0]
        for match in re.finditer(r"FileScan.*/(\w+)\.parquet.*", plan)
    }
    assert (
        "In(circ_lib, " in scans["copies"]
        and "LessThan(create_date," in scans["copies"]
    )
    assert scans["bib_records"].endswith(
        "ReadSchema: struct<id:bigint,simple_record:struct<isbn:array<string>>>"
    )


@pytest.mark.parametrize("job", ["isbn_title_clusters", "trace_related_lines"])
def test_arrow_udfs_unpickle_on_executor_without_shelfspark(
    spark, data_root, monkeypatch, job
):
    dataframe_cls, udfs = type(spark.range(1)), []
    map_in_arrow = dataframe_cls.mapInArrow
    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: udfs.append(func) or map_in_arrow(df, func, schema),
    )
    JOBS[job](spark, str(data_root / "sf0.001"))
    executor_script = "import pickle, sys; sys.modules['shelfspark'] = None; assert pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=cloudpickle.dumps(udfs),
        check=True,
    )


def test_lookup_join_matches_keys_of_different_integer_types(spark):
    int_df = spark.range(3).selectExpr("int(id) AS key")
    bigint_df = spark.range(1, 2**33, 2**32).toDF("key")
    assert (
        lookup_join(int_df, bigint_df, "key", "inner").count()
        == lookup_join(bigint_df, int_df, "key", "inner").count()
        == 1
    )


@pytest.mark.parametrize(
    ("join", "split"), [(lookup_join, True), (DataFrame.join, False)]
)
def test_skewed_partition_is_split_by_lookup_join_but_not_plain_join(
    spark, join, split
):
    facts_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha(string(id)) AS value"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with configured(spark, skew_settings):
        joined_df = join(
            facts_df, summarise(facts_df, "key", total="count(*)"), "key", "left"
        )
        totals_df = joined_df.selectExpr("count(value)", "max(total)", "max(value)")
        assert totals_df.collect()[0][:2] == (60_000, 20_000)
    assert ("skew=true" in physical_plan(totals_df)) == split
