"""Parse server log lines into timestamp, host and message, and detect known error messages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

SERVER_FAMILIES = ("gateway", "system", "stats")
# Process roles that every service needs in order to run.
REQUIRED_ROLES = ("listener", "master", "controller")

# SQL predicates that match known server error messages.
DISCONNECT = "family = 'system' AND contains(line, 'IS NOT CONNECTED TO THE NETWORK')"
NULL_RESPONSE = "family = 'gateway' AND contains(line, 'Returning NULL')"
LOST_ROLE = {role: f"contains(line, '{role} count: 0')" for role in REQUIRED_ROLES}
LOST_PROCESS = f"family = 'stats' AND ({' OR '.join(LOST_ROLE.values())})"

_TIME_AND_HOST_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [^ ]+ "
_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss")
_WORKER_COUNT_PATTERN = r"(?i)drone count: (\d+/\d+)"
_MAX_WORKER_COUNT_DIGITS = 9


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``ts``, ``host`` and ``message`` parsed from ``yyyy-MM-dd HH:mm:ss host message``, or nulls if malformed."""
    timestamped = lines.selectExpr(
        "*",
        f"if(line RLIKE r'{_TIME_AND_HOST_PATTERN}', try_cast(substr(line, 1, {_TIME_WIDTH}) AS timestamp), NULL) AS ts",
    )
    body_sql = f"if(ts IS NULL, NULL, substr(line, {_TIME_WIDTH + 2}))"
    return timestamped.selectExpr(
        "*",
        f"substring_index({body_sql}, ' ', 1) AS host",
        f"substr({body_sql}, instr({body_sql}, ' ') + 1) AS message",
    )


def parse_lines_with_hour(lines: DataFrame) -> DataFrame:
    """Parse log lines, drop malformed ones and add ``hour_start``, the timestamp truncated to the hour."""
    return (
        parse_lines(lines)
        .filter("ts IS NOT NULL")
        .selectExpr("*", "date_trunc('hour', ts) AS hour_start")
    )


def time_range_predicate(start: datetime, end: datetime) -> str:
    """Build a SQL predicate for lines in an inclusive time range. Comparing strings allows predicate pushdown."""
    return f"line >= '{start}' AND line < '{end.replace(microsecond=0) + timedelta(seconds=1)}'"


def filter_server_lines(lines: DataFrame) -> DataFrame:
    """Keep only lines from the gateway, system and statistics logs."""
    return lines.filter(f"family IN {SERVER_FAMILIES}")


def with_worker_load(lines: DataFrame) -> DataFrame:
    """Add the ``used`` and ``maximum`` worker counts from service statistics lines; both are null for other lines."""
    is_service_stats = "family = 'stats' AND contains(line, 'SERVICE')"
    pools = lines.selectExpr(
        "*",
        f"if({is_service_stats}, regexp_extract(line, r'{_WORKER_COUNT_PATTERN}'), NULL) AS pool",
    )

    def worker_count_sql(index: int) -> str:
        digits = f"substring_index(pool, '/', {index})"
        return f"if(length({digits}) <= {_MAX_WORKER_COUNT_DIGITS}, try_cast({digits} AS bigint), NULL)"

    return pools.selectExpr(
        "* EXCEPT (pool)",
        f"{worker_count_sql(1)} AS used",
        f"nullif({worker_count_sql(-1)}, 0) AS maximum",
    )
