"""Tests that salted joins match plain joins and distribute hot keys without adaptive query execution."""

import pytest

from shelfspark.cli import JOBS
from shelfspark.monitoring.sessions import log_sessions
from shelfspark.operators import skew
from shelfspark.operators.skew import JoinChain, lookup_join, salted_join
from shelfspark.reports.collection import inventory_detailed
from shelfspark.session import configured
from shelfspark.storage import sizes
from tests.support import (
    assert_same_rows,
    copy,
    collect_in_order,
    physical_plan,
    rows,
    title,
    volume,
    written_frames,
)

STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
}


def force_salting(monkeypatch, rows_per_salt: int) -> None:
    """Treat every table as too large to broadcast, and every key with over ``rows_per_salt`` rows as hot."""
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    monkeypatch.setattr(skew, "SAMPLED_PER_SALT", min(rows_per_salt, 20))


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where a third of the rows have key -5 and a sixth have a null key."""
    key_expr = "int(CASE WHEN id % 3 = 0 THEN -5 WHEN id % 6 <> 1 THEN id END) AS key"
    return spark.range(num_rows, numPartitions=4).selectExpr(
        key_expr, "id", "'own' AS _salt", "'own' AS _route"
    )


def max_partition_rows(df) -> int:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


@pytest.mark.parametrize("most_keys", [1, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, monkeypatch, how, most_keys):
    force_salting(monkeypatch, 40)
    monkeypatch.setattr(skew, "MAX_SALTED_KEYS", most_keys)
    facts = make_skewed_df(spark, 900)
    lookup = spark.range(-20, 600).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS found"
    )
    salted = salted_join(facts, lookup, "key", how, by="id")
    plain = facts.join(lookup, "key", how)
    assert "_salt_" in physical_plan(salted) and salted.columns == plain.columns
    assert_same_rows(collect_in_order(salted), collect_in_order(plain))


def test_salted_join_distributes_hot_and_null_keys_across_partitions(
    spark, monkeypatch
):
    force_salting(monkeypatch, 200)
    facts = make_skewed_df(spark, 60_000)
    lookup = spark.range(-5, 60_000).selectExpr("id AS key", "id AS found")
    with configured(spark, STATIC_PLAN_SETTINGS):
        assert max_partition_rows(lookup_join(facts, lookup, "key")) >= 20_000
        assert (
            max_partition_rows(salted_join(facts, lookup, "key", by="id"))
            < 2 * 60_000 / 32
        )


def test_join_chain_handles_skew_introduced_by_earlier_joins(spark, monkeypatch):
    force_salting(monkeypatch, 200)
    holds = spark.range(60_000, numPartitions=4).selectExpr("id", "id div 2 AS copy")
    copies = spark.range(29_000).selectExpr(
        "id AS copy", "if(id % 3 = 0, -1, id) AS volume"
    )
    volumes = spark.range(-1, 28_000).selectExpr(
        "id AS volume", "if(id % 2 = 0, 0, id) AS title"
    )
    titles = spark.range(-1, 30_000).selectExpr("id AS title", "string(id) AS name")
    with configured(spark, STATIC_PLAN_SETTINGS):
        with_volumes = (
            JoinChain(holds, by="id").join(copies, "copy").join(volumes, "volume")
        )
        with_titles = with_volumes.transform(lambda df: df.filter("id % 10 > 0")).join(
            titles, "title", "inner"
        )
        assert (
            max(max_partition_rows(chain.rows) for chain in (with_volumes, with_titles))
            < 2 * 60_000 / 32
        )
    plain = (
        holds.join(copies, "copy", "left")
        .join(volumes, "volume", "left")
        .join(titles, "title")
    )
    assert_same_rows(
        collect_in_order(with_titles.rows),
        collect_in_order(plain.filter("id % 10 > 0")),
    )


def test_log_sessions_distributes_hot_token_across_partitions(spark, monkeypatch):
    force_salting(monkeypatch, 100)
    # The tokens are synthetic test data.
    line_expr = "concat('[then] svc [INFO:1:File.pm:0:', id, '] ', md5(string(if(id % 3 = 0, 0, id)))) AS line"
    with configured(spark, STATIC_PLAN_SETTINGS), written_frames() as written_dfs:
        sessions = log_sessions(
            spark.range(9000, numPartitions=4).selectExpr("id AS seq", line_expr)
        )
        (links,) = [
            df for df in written_dfs if {"token_pair", "node"} <= set(df.columns)
        ]
        assert "_salt" in physical_plan(links) and max_partition_rows(links) < 900
    assert rows(
        sessions.filter("line_count > 1"), "line_count", "request_count", "token_count"
    ) == [(3000, 3000, 1)]


@pytest.mark.parametrize(
    ("hot", "lines", "merged_first"),
    [({}, 3000, False), ({"barcode": None}, 2001, True)],
)
def test_inventory_salts_hot_title_and_preaggregates_hot_line(
    spark, library, monkeypatch, hot, lines, merged_first
):
    force_salting(monkeypatch, 40)
    catalog = library(
        bib_records=[title(1)],
        call_numbers=[volume(id, 1, label="A") for id in range(500)],
        copies=[
            copy(id, call_number=id % 500, **({} if id % 3 else hot))
            for id in range(3000)
        ],
    )
    with configured(spark, STATIC_PLAN_SETTINGS):
        inventory = inventory_detailed(catalog, ("A", "Z"))
        assert (
            "Aggregate" in physical_plan(inventory).partition("rangepartitioning")[2]
        ) == merged_first
        assert (
            len(collect_in_order(inventory)) == lines
            and max_partition_rows(inventory) < 2 * lines / 32
        )


def test_salted_join_handles_empty_inputs(spark, monkeypatch):
    force_salting(monkeypatch, 1)
    assert (
        salted_join(
            make_skewed_df(spark, 0), spark.range(0).toDF("key"), "key", by="id"
        ).count()
        == 0
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(
            make_skewed_df(spark, 1), spark.range(1).toDF("key"), "key", "full", by="id"
        )


@pytest.mark.parametrize(
    "job",
    [
        *(
            "isbn_title_clusters",
            "double_scans",
            "open_loans",
            "all_time_transactions_feed",
        ),
        *("holds_shelf", "inventory_list", "renewal_chains", "trace_related_lines"),
    ],
)
def test_salting_does_not_change_job_results(spark, data_root, monkeypatch, job):
    expected = collect_in_order(JOBS[job](spark, str(data_root / "sf0.001")))
    force_salting(monkeypatch, 1)
    assert_same_rows(
        collect_in_order(JOBS[job](spark, str(data_root / "sf0.001"))), expected
    )
