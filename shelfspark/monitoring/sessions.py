"""Sessionise the full application log to find user sessions with errors, without requiring a search string."""

from pyspark.sql import DataFrame

from shelfspark.monitoring.trace import (
    ERROR_MARKER,
    SESSION_TOKEN_PATTERN,
    TRACE_ID_PATTERN,
    term_of_line,
)
from shelfspark.operators.graph import connected_components
from shelfspark.operators.skew import JoinChain, salted_join
from shelfspark.operators.tables import summarise
from shelfspark.storage.scratch import materialise

_TIMESTAMP_PATTERN = r"^\[((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)\]"


def log_sessions(lines: DataFrame) -> DataFrame:
    """Return one row per session, defined as a connected component of lines that share session tokens or trace ids.

    Lines with neither are dropped. To limit skew, lines are pre-aggregated by (token, trace id) pair and each token and
    trace id is mapped to a representative pair, so even a very large session produces no more edges than requests.
    """
    parsed = lines.selectExpr(
        "seq",
        f"{term_of_line(SESSION_TOKEN_PATTERN)} AS token",
        f"{term_of_line(TRACE_ID_PATTERN)} AS request",
        f"try_cast(regexp_extract(line, r'{_TIMESTAMP_PATTERN}') AS timestamp) AS ts",
        f"contains(line, '{ERROR_MARKER}') AS failed",
    )
    aggregates = dict(
        first_seq="min(seq)",
        last_seq="max(seq)",
        lines="count(*)",
        errors="count_if(failed)",
    )
    pairs = summarise(
        parsed, "token", "request", **aggregates, first_ts="min(ts)", last_ts="max(ts)"
    )
    pairs = materialise(
        pairs.selectExpr("*", "monotonically_increasing_id() AS pair"), "session-pairs"
    )
    chain = JoinChain(
        pairs.filter("token IS NOT NULL OR request IS NOT NULL"), by="pair"
    )
    for key in ("token", "request"):
        chain = chain.join(
            summarise(
                pairs.filter(f"{key} IS NOT NULL"), key, **{f"{key}_pair": "min(pair)"}
            ),
            key,
        )
    edge_exprs = (
        "least(token_pair, request_pair) AS node",
        "greatest(token_pair, request_pair) AS high",
    )
    edges = materialise(
        chain.rows.selectExpr("* EXCEPT (token, request)", *edge_exprs), "session-links"
    )
    components = connected_components(
        edges.filter("high > node").selectExpr("high", "node AS low")
    )
    return summarise(
        salted_join(edges, components, "node", by="pair").selectExpr(
            "*", "coalesce(component, node) AS session"
        ),
        "session",
        first_seq="min(first_seq)",
        last_seq="max(last_seq)",
        line_count="sum(lines)",
        request_count="count_if(pair = request_pair)",
        token_count="count_if(pair = token_pair)",
        error_lines="sum(errors)",
        first_ts="min(first_ts)",
        last_ts="max(last_ts)",
    ).drop("session")
