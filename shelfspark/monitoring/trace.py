"""Trace an incident through the application logs.

A line is related if it contains the search text (a direct match), or a term from an earlier related line: that line's
process id, session token or trace id. Terms match as substrings, even inside a longer number, and only in later lines.

The rule is sequential, but it only depends on the position at which each term is first confirmed (``learned``):

1. One scan extracts each line's own terms and its digit runs. A join finds the terms that occur in those runs.
2. The lines are range-partitioned into segments, which are processed in parallel, each in order. A line is marked
   related, dropped, or left undecided because it depends on *origins*: terms that an earlier segment may yet confirm.
3. The origins summarise a segment: they map terms confirmed on entry to the terms confirmed as a result. Pointer jumping
   composes the summaries, so a chain across any number of segments is resolved in a logarithmic number of steps.
4. Steps 2 and 3 repeat on the undecided lines until no more can be related. A second scan fetches the line text.

Only the first undecided path to each term is composed, which keeps a summary no larger than its segment. If that path
fails, the next pass tries another; in the worst case, a pass resolves one segment. Terms and line lists are broadcast
based on row count and value length, because they compress too well for file size to be a reliable estimate.

When terms are scoped per file, a file of at most ``LINES_PER_STRETCH`` lines forms its own segment. It cannot depend on
any other segment, so it is resolved in a single pass without the join.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.graph import find_roots
from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import summarise, union_all
from shelfspark.session import run_concurrently
from shelfspark.storage.scratch import materialise, materialise_with_metrics
from shelfspark.storage.sizes import (
    apply_join_hint,
    broadcast_if_small,
    rows_fit_broadcast,
    is_broadcastable,
    spread,
)

# Lines per segment. One task processes a segment in order, so this also bounds the terms it holds in memory.
LINES_PER_STRETCH = 1_000_000

ERROR_MARKER = "[ERR"
# Patterns that extract terms from a line of the form "[time] service [LEVEL:process id:file:line:trace id] text".
PROCESS_ID_PATTERN = r"^\[.+?\] \S+ \[.+?:(\d+):.+"
SESSION_TOKEN_PATTERN = r"([0-9a-f]{32})"
TRACE_ID_PATTERN = r"^\[.+?\] \S+ \[.+?:\d+:.+?:\d+:(\d+)\]"

_RESULT_COLUMNS = ("seq", "log_path", "line")
# The hex and decimal digit runs in a line, which are the only places a term can occur.
_CANDIDATE_RUNS_SQL = "array_join(array_distinct(regexp_extract_all(line, '[0-9a-f]{32,}|[0-9]+', 0)), ' ')"
# A term's shape is its length, negated if it contains letters. Terms with the same shape share one search pattern.
_TERM_SHAPE_SQL = "length({0}) * if({0} RLIKE '[a-f]', -1, 1)"
# Three origins are enough to tell whether a term has zero, one or several origins other than itself.
_MAX_ORIGINS = 3
# Sentinel root for a valid dependency chain. It cannot collide with a term, since terms are never empty.
_HOLDS = "''"


def term_of_line(pattern: str) -> str:
    """Build SQL that extracts the term matching ``pattern`` from ``line``, or null if there is no match."""
    return f"nullif(regexp_extract(line, r'(?d){pattern}'), '')"


def trace_lines(
    lines: DataFrame,
    search: str,
    *,
    include_errors: bool = False,
    follow_processes: bool = False,
    follow_sessions: bool = False,
    follow_traces: bool = False,
    per_file: bool = False,
) -> DataFrame:
    """Return the lines related to the search text, ordered by ``seq``. An empty string matches every line.

    ``include_errors`` also treats every error line as a direct match. ``per_file`` scopes terms to their ``log_path``,
    which suits process ids because they are reused across hosts and over time.
    """
    is_match = F.col("line").contains(search)
    if include_errors:
        is_match |= F.col("line").contains(ERROR_MARKER)
    pattern_flags = {
        PROCESS_ID_PATTERN: follow_processes,
        SESSION_TOKEN_PATTERN: follow_sessions,
        TRACE_ID_PATTERN: follow_traces,
    }
    term_exprs = [
        term_of_line(pattern) for pattern, enabled in pattern_flags.items() if enabled
    ]
    if not search or not term_exprs:
        return lines.filter(is_match).select(*_RESULT_COLUMNS).orderBy("seq")

    scope_prefix = "log_path || ' ' || " if per_file else ""
    term_refs = [f"terms[{i}]" for i in range(len(term_exprs))]
    parsed, stats = materialise_with_metrics(
        spread(lines, "seq").select(
            *(["seq", "log_path"] if per_file else ["seq"]),
            F.expr(f"array({', '.join(term_exprs)}) AS terms"),
            F.expr(f"{_CANDIDATE_RUNS_SQL} AS runs"),
            is_match.alias("hit"),
        ),
        "trace-marks",
        shapes=" || ".join(
            f"collect_set({_TERM_SHAPE_SQL.format(term)})" for term in term_refs
        ),
        start="min(if(hit, seq, NULL))",
        hits="count_if(hit)",
        lines="count(*)",
        terms=" + ".join(
            f"approx_count_distinct({scope_prefix}{term})" for term in term_refs
        ),
        term_bytes=f"greatest(0, {', '.join(f'max(octet_length({scope_prefix}{term}))' for term in term_refs)})",
        seq_bytes="greatest(0, max(octet_length(string(seq))))",
    )
    scope_template = (
        f"transform({{}}, term -> {scope_prefix}term)" if per_file else "{}"
    )
    terms, mentions = map(
        scope_template.format,
        ("array_except(terms, array(NULL))", _candidate_terms_sql(stats["shapes"])),
    )
    projection = "seq", "hit", f"{terms} AS terms", f"{mentions} AS mentions"
    related, count = (
        _follow_files(parsed, projection, stats)
        if per_file
        else _find_related_lines(parsed.selectExpr(*projection), stats)
    )
    result_keys = union_all([parsed.filter("hit").select("seq"), *related])
    if not is_broadcastable(result_keys):
        # The keys are far smaller than their source tables. Materialising exposes that and avoids shuffling the log.
        result_keys = materialise(result_keys, "trace-result")
    can_broadcast = rows_fit_broadcast(stats["hits"] + count, stats["seq_bytes"])
    result = bloom_filter_join(
        lines.select(*_RESULT_COLUMNS),
        result_keys,
        "seq",
        "left_semi",
        broadcast=can_broadcast,
    )
    # A global sort samples its input. Repartition first so that sampling does not rescan the log.
    return result.repartition(_segment_count(stats["hits"] + count), "seq").orderBy(
        "seq"
    )


def _follow_files(
    parsed: DataFrame, projection: Sequence[str], stats: dict[str, Any]
) -> tuple[list[DataFrame], int]:
    """Trace each file separately. Files too long for one task go through ``projection`` to :func:`_find_related_lines`."""
    parsed = parsed.dropna(subset=["seq", "log_path", "hit"])
    related = []
    count = 0
    if stats["lines"] > LINES_PER_STRETCH:
        line_counts = summarise(parsed, "log_path", lines="count(*)").filter(
            F.col("lines") > LINES_PER_STRETCH
        )
        line_counts, long_stats = materialise_with_metrics(
            line_counts, "trace-files", lines="sum(lines)"
        )
        if long_stats["lines"]:
            long_files = broadcast_if_small(line_counts.select("log_path"))
            related, count = _find_related_lines(
                parsed.join(long_files, "log_path", "left_semi").selectExpr(
                    *projection
                ),
                stats | long_stats,
            )
            parsed = parsed.join(long_files, "log_path", "left_anti")
    num_partitions = max(
        _segment_count(stats["lines"]),
        parsed.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = parsed.repartition(num_partitions, "log_path").sortWithinPartitions(
        "log_path", "seq"
    )
    traced = partitioned.mapInArrow(
        lambda batches: _trace_files(batches, stats["shapes"]),
        parsed.select("seq").schema,
    )
    traced, metrics = materialise_with_metrics(traced, "trace-lines", new="count(*)")
    return [*related, traced], count + metrics["new"]


def _trace_files(
    batches: Iterator[pa.RecordBatch], shapes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Trace whole files one at a time and yield the ``seq`` of related lines, excluding direct matches."""
    lengths = set(map(abs, shapes))
    char_class = "0-9a-f" if min(shapes, default=0) < 0 else "0-9"
    find_runs = re.compile(f"[{char_class}]{{{min(lengths, default=1)},}}").findall
    current_path = current_seq = None
    for batch in batches:
        mask = []
        columns = batch.select(["seq", "log_path", "terms", "runs", "hit"]).columns
        for seq, path, terms, runs, is_match in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        ):
            if path != current_path:
                confirmed_terms, pending_terms = set(), []
            elif pending_terms and seq != current_seq:
                confirmed_terms.update(pending_terms)
                pending_terms = []
            current_path, current_seq = path, seq
            substrings = (
                run[i : i + n]
                for run in find_runs(runs)
                for n in lengths
                for i in range(len(run) - n + 1)
            )
            is_related = (
                is_match
                or bool(confirmed_terms)
                and not confirmed_terms.isdisjoint(substrings)
            )
            if is_related:
                pending_terms += filter(None, terms)
            mask.append(is_related and not is_match)
        yield batch.select(["seq"]).filter(pa.array(mask, pa.bool_()))


def _find_related_lines(
    parsed: DataFrame, stats: dict[str, Any]
) -> tuple[list[DataFrame], int]:
    """Return the ``seq`` of the related lines from each pass and their total count, excluding direct matches."""
    occurrences = parsed.selectExpr("seq", "hit", "explode(terms) AS term")
    terms = summarise(
        occurrences, "term", learned="min(if(hit, seq, NULL))", offered="min(seq)"
    )
    undecided = parsed.filter("NOT hit").filter(F.col("seq") > stats["start"])
    count = stats["lines"]
    # Each lookup table has at most one row per term, and each row at most two terms and two line numbers.
    can_broadcast = rows_fit_broadcast(
        stats["terms"], 2 * (stats["term_bytes"] + stats["seq_bytes"])
    )
    related, total = [], 0
    while True:
        metric_exprs = dict(new="count_if(related)", open="count_if(NOT related)")
        traced = _read_stretches(
            undecided, apply_join_hint(terms, can_broadcast), count
        )
        results, metrics = materialise_with_metrics(
            traced, "trace-lines", **metric_exprs
        )
        related.append(results.filter("related").select("seq"))
        total += metrics["new"]
        if not (
            metrics["new"]
            and metrics["open"]
            and _needs_another_pass(results, can_broadcast)
        ):
            return related, total
        undecided = results.filter("NOT related")
        count = metrics["open"]
        terms = _propagate_terms(terms, results, can_broadcast)


def _candidate_terms_sql(shapes: Sequence[int]) -> str:
    """Build SQL that extracts every substring of ``runs`` with a term's shape, so the search can be an equi-join."""
    patterns = [
        f"[0-9]{{{shape}}}" if shape > 0 else f"[0-9a-f]{{{-shape}}}"
        for shape in sorted(set(shapes))
    ]
    substrings_sql = (
        ", ".join(
            f"regexp_extract_all(runs, '(?=({pattern}))')" for pattern in patterns
        )
        or "terms"
    )
    return f"array_distinct(concat({substrings_sql}))"


def _segment_count(lines: int) -> int:
    return max(math.ceil(lines / LINES_PER_STRETCH), 1)


def _read_stretches(undecided: DataFrame, terms: DataFrame, count: int) -> DataFrame:
    """Run one pass and return the newly ``related`` lines, plus those still undecided with their ``origins``.

    In ``terms``, ``learned`` is the ``seq`` by which a term is confirmed and ``offered`` its first undecided occurrence.
    """
    # With a plain explode, the optimiser would repeat the regex extraction just to filter out empty arrays.
    mentions = undecided.selectExpr("seq", "terms", "explode_outer(mentions) AS term")
    candidates = salted_join(mentions, terms, "term", "inner", by="seq")
    segments = candidates.filter("least(learned, offered) < seq").repartitionByRange(
        _segment_count(count), "seq"
    )
    sources_sql = "collect_list(struct(term, least(offered, seq) AS offered))"
    lines = summarise(
        segments,
        "seq",
        terms="first(terms)",
        related="any(learned < seq) IS TRUE",
        sources=sources_sql,
    )
    # The first segment has no predecessor, so all of its lines are resolved in this pass.
    offered_sql = "if(spark_partition_id() = 0, array_repeat(seq, size(sources)), sources.offered) AS offered"
    base_columns = "seq", "terms", "sources.term AS mentions", "related"
    origins_sql = f"cast(NULL AS array<struct<origin: string, needed_by: {dict(lines.dtypes)['seq']}>>) AS origins"
    ordered = lines.sortWithinPartitions("seq").selectExpr(*base_columns, offered_sql)
    return ordered.mapInArrow(
        _trace_segment, lines.selectExpr(*base_columns, origins_sql).schema
    )


def _trace_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trace one segment. An undecided line is related if one of its origins is confirmed before ``needed_by``."""
    start_seq = None
    confirmed_terms = set()
    origins_by_term = {}
    for batch in batches:
        related_flags, line_origins = [], []
        for seq, terms, mentions, is_related, first_seqs in zip(
            *batch.to_pydict().values()
        ):
            start_seq = seq if start_seq is None else start_seq
            is_related = is_related or not confirmed_terms.isdisjoint(mentions)
            origins = {}
            if is_related:
                confirmed_terms.update(terms)
            elif origins_by_term or min(first_seqs) < start_seq:
                for term, first_seq in zip(mentions, first_seqs):
                    origins |= origins_by_term.get(term, {}) | (
                        {term: seq} if first_seq < start_seq else {}
                    )
            for term in terms if origins else ():
                origins_by_term[term] = dict(
                    islice(
                        (origins_by_term.get(term, {}) | origins).items(), _MAX_ORIGINS
                    )
                )
            related_flags.append(is_related if is_related or origins else None)
            line_origins.append(list(islice(origins.items(), _MAX_ORIGINS)))
        origin_type = pa.struct({"origin": pa.string(), "needed_by": batch["seq"].type})
        result_arrays = [
            pa.array(related_flags, pa.bool_()),
            pa.array(line_origins, pa.list_(origin_type)),
        ]
        results = pa.record_batch(
            [*batch.columns[:3], *result_arrays], [*batch.schema.names[:4], "origins"]
        )
        yield results.filter(results["related"].is_valid())


def _needs_another_pass(results: DataFrame, broadcast: bool) -> bool:
    """Check whether an undecided line mentions a term just confirmed on an earlier line. If not, none can be related."""
    confirmed = results.filter("related").selectExpr("explode(terms) AS term", "seq")
    first_confirmed = apply_join_hint(
        summarise(confirmed, "term", learned="min(seq)"), broadcast
    )
    undecided = results.filter("NOT related").selectExpr(
        "explode(mentions) AS term", "seq"
    )
    return (
        not summarise(undecided, "term", last="max(seq)")
        .join(first_confirmed, "term")
        .filter("learned < last")
        .isEmpty()
    )


def _propagate_terms(
    terms: DataFrame, results: DataFrame, broadcast: bool
) -> DataFrame:
    """Update the terms after a pass by composing the segment summaries.

    A term is confirmed at its first undecided occurrence if its chain of first origins starts at a term confirmed in time.
    It is ruled out if it and each of its ancestors have a single origin, ending at a term with no remaining occurrence.
    """
    summaries = materialise(_summarise_terms(terms, results), "trace-summaries")
    parents = apply_join_hint(
        summaries.selectExpr(
            "term AS origin", "struct(learned, offered, sole) AS behind"
        ),
        broadcast,
    )
    edges = salted_join(
        summaries.filter("origin IS NOT NULL"), parents, "origin", by="term"
    )
    forests = [
        edges.filter(edge_filter).selectExpr(
            "term AS node", f"if({root_condition}, {_HOLDS}, origin) AS parent"
        )
        for edge_filter, root_condition in [
            (
                "least(behind.learned, behind.offered) < needed_by",
                "behind.learned < needed_by",
            ),
            ("sole", "NOT behind.sole"),
        ]
    ]
    forest_roots = run_concurrently(
        terms.sparkSession,
        lambda forest: find_roots(forest, broadcast=broadcast),
        forests,
    )
    for name, roots in zip(("certain", "possible"), forest_roots):
        summaries = summaries.join(
            roots.selectExpr("node AS term", f"root <=> {_HOLDS} AS {name}"),
            "term",
            "left",
        )
    seq_exprs = (
        "least(learned, if(certain, offered, NULL)) AS learned",
        "if(NOT possible, NULL, offered) AS offered",
    )
    return materialise(summaries.selectExpr("term", *seq_exprs), "trace-terms")


def _summarise_terms(terms: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each term's ``learned`` and ``offered`` positions, first ``origin`` and whether that is its ``sole`` one.

    Self-dependencies are ignored: a line that depends only on the term itself, as in a long session, is not a candidate.
    """
    occurrences = results.selectExpr(
        "seq", "related", "origins", "explode(terms) AS term"
    )
    other_origins_sql = "inline_outer(filter(origins, way -> way.origin <> term))"
    candidates = occurrences.selectExpr(
        "term", "seq", "if(related, seq, NULL) AS learned", other_origins_sql
    )
    return summarise(
        candidates.unionByName(
            terms.filter("learned IS NOT NULL").select("term", "learned"),
            allowMissingColumns=True,
        ),
        "term",
        learned="min(learned)",
        sole="min(learned) IS NULL AND min(origin) = max(origin)",
        offer="min(struct(seq AS offered, needed_by, origin)) FILTER (WHERE origin IS NOT NULL)",
    ).select("term", "learned", "sole", "offer.*")
