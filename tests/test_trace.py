"""Tests that tracing matches a single sequential pass over the log. All log lines and tokens are synthetic."""

import random
import re
from collections import defaultdict
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from shelfspark.monitoring import trace
from shelfspark.plans import monitoring
from shelfspark.session import configured
from shelfspark.storage import sizes
from shelfspark.storage.scratch import materialise
from tests.support import (
    collect_in_order,
    log_records,
    physical_plan,
    table,
    written_frames,
)

PATTERNS = dict(
    follow_processes=trace.PROCESS_ID_PATTERN,
    follow_sessions=trace.SESSION_TOKEN_PATTERN,
    follow_traces=trace.TRACE_ID_PATTERN,
)


def reference_trace(
    records, search, include_errors=False, per_file=False, **follow_options
):
    terms_by_file = defaultdict(
        lambda: {search, "[ERR"} if include_errors else {search}
    )
    related = []
    for record in sorted(records, key=lambda record: record["seq"]):
        terms = terms_by_file[record["log_path"] if per_file else None]
        if any(term in record["line"] for term in terms):
            related.append((record["seq"], record["line"]))
            terms.update(
                match[1]
                for option in follow_options
                if (match := re.search(PATTERNS[option], record["line"]))
            )
    return related


def log_entry(process_id, trace_id, message, level="INFO"):
    return f"[then] svc [{level}:{process_id}:File.pm:0:{trace_id}] {message}"


@pytest.fixture(scope="module")
def tangled_log():
    rng = random.Random(11)
    tokens = [f"{rng.getrandbits(128):032x}" for _ in range(150)] + ["1" * 32]
    records = []
    for seq in sorted(rng.sample(range(600), 300)):
        message = rng.choice(
            ["{} replaces {}", "key=ab{}cd", "{}", "done", "done"]
        ).format(*rng.sample(tokens, 2))
        level = "ERR" if rng.random() < 0.02 else "INFO"
        line = log_entry(
            rng.randrange(90, 400), rng.randrange(9950, 10100), message, level
        )
        line = rng.choices([line, line + " needle", line[:22], ""], [90, 2, 5, 3])[0]
        records += log_records(
            "trace", [line], seq, rng.choice(["a.log", "a.log", "b.log"])
        )
    rng.shuffle(records)
    return records


@pytest.mark.parametrize(
    ("stretch", "options"),
    [
        (70, dict(follow_sessions=True, follow_traces=True)),
        (140, dict(follow_traces=True)),
        (40, dict(follow_processes=True, follow_sessions=True, follow_traces=True)),
        (120, dict(follow_processes=True, include_errors=True, per_file=True)),
        (1000, dict(follow_processes=True, follow_sessions=True, follow_traces=True)),
        (1000, dict(include_errors=True)),
    ],
)
def test_trace_matches_reference_for_any_chunk_size(
    spark, tangled_log, monkeypatch, stretch, options
):
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", stretch)
    expected = reference_trace(tangled_log, "needle", **options)
    assert 5 < len(expected) < len(tangled_log)
    traced = trace.trace_lines(
        table(spark, "log_lines", tangled_log), "needle", **options
    )
    assert collect_in_order(traced, "seq", "line") == expected


def test_hundreds_of_random_webs_of_tokens_across_the_same_stretches(
    spark, monkeypatch
):
    rng, records = random.Random(2), []
    tokens = [f"{rng.getrandbits(128):032x}" for _ in range(25)]
    for seq in range(9000):
        token_window = tokens[seq // 450 :][:6]
        words = rng.sample(token_window, rng.choice([1, 1, 2, 2, 5])) + ["needle"] * (
            rng.random() < 0.02
        )
        records += log_records(
            "trace", [" ".join(words)], seq, f"{rng.randrange(250)}.log"
        )
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", 2250)
    options = dict(follow_sessions=True, per_file=True)
    traced = trace.trace_lines(table(spark, "log_lines", records), "needle", **options)
    assert collect_in_order(traced, "seq", "line") == reference_trace(
        records, "needle", **options
    )


def test_random_token_graphs_match_reference_when_every_file_is_chunked(
    spark, monkeypatch
):
    monkeypatch.setattr(
        trace,
        "_follow_files",
        lambda marked_lines, columns, seen: trace._find_related_lines(
            marked_lines.selectExpr(*columns), seen
        ),
    )
    test_hundreds_of_random_webs_of_tokens_across_the_same_stretches(spark, monkeypatch)


def verify_trace_and_get_plans(spark, records) -> tuple[str, str]:
    """Check the trace against the per-file reference and return the intermediate and result physical plans."""
    options = dict(follow_processes=True, include_errors=True, per_file=True)
    lines = materialise(table(spark, "log_lines", records), "log")
    with written_frames() as frames:
        traced = trace.trace_lines(lines, "needle", **options)
    plans = "".join(map(physical_plan, frames)), physical_plan(traced)
    assert collect_in_order(traced, "seq", "line") == reference_trace(
        records, "needle", **options
    )
    return plans


def test_terms_that_are_only_small_when_compressed_are_not_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", 1000)
    lines = [
        log_entry(50_000 + n, 7, f"called by {50_000 + n - 2}", "INFO" if n else "ERR")
        for n in range(3000)
    ]
    log_path = "relay/" * 500 + "a.log"
    assert len(lines) * len(log_path) > sizes.BROADCAST_LIMIT_BYTES
    intermediate_plans, _ = verify_trace_and_get_plans(
        spark,
        log_records("trace", lines, 1, log_path)
        + log_records("trace", lines[:9], 4000, "b.log"),
    )
    assert not re.search(
        r"BroadcastHashJoin \[(term|origin|root)#\d+, _route", intermediate_plans
    )
    assert all(
        f"SortMergeJoin [{key}#" in intermediate_plans
        for key in ("term", "origin", "root")
    )


def test_single_chunk_files_are_traced_without_explode_or_join(
    spark, tangled_log, monkeypatch
):
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", 250)
    intermediate_plans, _ = verify_trace_and_get_plans(spark, tangled_log)
    assert "Generate" not in intermediate_plans and "Join" not in intermediate_plans


def test_related_lines_over_size_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", 200_000)
    _, result_plan = verify_trace_and_get_plans(
        spark,
        log_records(
            "trace",
            [log_entry(123, 7, "failed", "ERR"), *[log_entry(123, 7, "done")] * 8000],
        ),
    )
    assert (
        "SortMergeJoin [seq#" in result_plan
        and "BroadcastHashJoin [seq#" not in result_plan
    )


@pytest.mark.parametrize("stretch", [4, 1000])
def test_keeps_duplicates_and_does_not_propagate_terms_for_null_log_paths(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", stretch)
    lines = [log_entry(123, 7, "needle"), None, "bill 91234"]
    records = (
        log_records("trace", lines) * 2
        + log_records("trace", lines, 4, None)
        + log_records("trace", lines[1:], 7, "b.log")
    )
    traced = trace.trace_lines(
        table(spark, "log_lines", records),
        "needle",
        follow_processes=True,
        per_file=True,
    )
    assert collect_in_order(traced, "seq") == [(1,), (1,), (3,), (3,), (4,)]


def measure_chain_trace(
    spark, monkeypatch, num_chunks: int, noise_template: str
) -> tuple[int, int]:
    """Trace a 600-token chain interleaved with unrelated lines and return the number of passes and tables written."""
    chain_tokens, noise_tokens = (
        [f"{n:032x}" for n in random.Random(seed).sample(range(16**15), 700)]
        for seed in (4, 5)
    )
    chain = [
        f"needle {chain_tokens[0]}",
        *(f"{chain_tokens[n]} replaces {chain_tokens[n - 1]}" for n in range(1, 600)),
    ]
    template_args = (
        dict(
            old=noise_tokens[n],
            new=noise_tokens[n + 1],
            soon=chain_tokens[n + 50],
            future=chain_tokens[n + 100],
        )
        for n in range(600)
    )
    noise_lines = map(noise_template.format_map, template_args)
    lines = "\n".join(
        f"{link}\n{lines}" for link, lines in zip(chain, noise_lines)
    ).splitlines()
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", len(lines) // num_chunks)
    monkeypatch.setattr(
        trace, "_read_stretches", read_spy := Mock(wraps=trace._read_stretches)
    )
    with written_frames() as frames:
        traced = trace.trace_lines(
            table(spark, "log_lines", log_records("trace", lines)),
            "needle",
            follow_sessions=True,
        )
    assert collect_in_order(traced, "line") == [(link,) for link in chain]
    return read_spy.call_count, len(frames)


@pytest.mark.parametrize(
    ("stretches", "passes", "tables"), [(1, 1, 2), (15, 2, 11), (75, 2, 13)]
)
def test_chain_trace_steps_grow_logarithmically_with_chunk_count(
    spark, monkeypatch, stretches, passes, tables
):
    counts = measure_chain_trace(spark, monkeypatch, stretches, "{new} replaces {old}")
    assert counts[0] <= passes and counts[1] <= tables


@pytest.mark.parametrize(
    ("beside", "passes"),
    [
        ("{future} starts\n{soon} goes on", 2),
        ("{new} replaces {old}\n{future} is reserved by {new}", 3),
    ],
    ids=["in use before", "offered by another chain"],
)
def test_earlier_uses_of_chain_tokens_do_not_require_a_pass_per_chunk(
    spark, monkeypatch, beside, passes
):
    assert measure_chain_trace(spark, monkeypatch, 30, beside)[0] <= passes


def test_log_text_is_scanned_twice_and_never_materialised_or_sent_to_python(
    spark, data_root
):
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "5000"}
    ), written_frames() as frames:
        traced = monitoring.trace_related_lines(spark, str(data_root / "sf0.01"))
        plans = "".join(map(physical_plan, [*frames, traced]))
    arrow_nodes = re.findall("MapInArrow.*", plans)
    assert (
        arrow_nodes
        and "line#" not in str(arrow_nodes)
        and not any("line" in frame.columns for frame in frames)
    )
    assert plans.count("/log_lines.parquet") == 2


def test_term_matches_later_lines_only_including_inside_longer_numbers(
    spark, monkeypatch
):
    monkeypatch.setattr(trace, "LINES_PER_STRETCH", 1)
    lines = table(
        spark,
        "log_lines",
        log_records(
            "trace",
            [log_entry(123, 7, "a"), log_entry(123, 7, "needle"), "bill 91234", "12 3"],
        ),
    )
    assert collect_in_order(
        trace.trace_lines(lines, "needle", follow_processes=True), "seq"
    ) == [(2,), (3,)]


@pytest.mark.parametrize(("search", "count"), [("", 300), ("nowhere", 0)])
def test_empty_search_matches_all_lines_and_absent_term_matches_none(
    spark, tangled_log, search, count
):
    assert (
        trace.trace_lines(
            table(spark, "log_lines", tangled_log), search, follow_traces=True
        ).count()
        == count
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (
            monitoring.trace_related_lines,
            dict(follow_sessions=True, follow_traces=True),
        ),
        (
            monitoring.trace_error_processes,
            dict(follow_processes=True, include_errors=True, per_file=True),
        ),
    ],
)
def test_jobs_match_reference_on_sample_logs(spark, data_root, job, options):
    records = pq.read_table(
        data_root / "sf0.1" / "log_lines.parquet", filters=[("family", "=", "trace")]
    ).to_pylist()
    traced = job(spark, str(data_root / "sf0.1"))
    assert collect_in_order(traced, "seq", "line") == reference_trace(
        records, "payment declined", **options
    )
