"""Memory, process and log error metrics for each host in the fleet."""

from pyspark.sql import DataFrame

from shelfspark.functions.numbers import percentage
from shelfspark.monitoring.logs import (
    DISCONNECT,
    LOST_PROCESS,
    NULL_RESPONSE,
    parse_lines_with_hour,
    filter_server_lines,
    with_worker_load,
)
from shelfspark.operators.tables import Names, filter_by_values, summarise
from shelfspark.sources.catalog import Catalog

# Maps each output column to the /proc/meminfo field it is parsed from.
GAUGES = {
    "total_kb": "MemTotal",
    "free_kb": "MemFree",
    "buffers_kb": "Buffers",
    "cached_kb": "Cached",
}
_MAX_GAUGE_DIGITS = 12
# Matches a service process in a process list; the group captures its role and service name.
_SERVICE_PROCESS_PATTERN = r"AppBus (\w+ \[[^\]]+)\]"


def memory_readings(host_samples: DataFrame) -> DataFrame:
    """Parse and deduplicate the memory gauges of each sample, in kB. Available memory is free + buffers + cached."""

    def last_value_sql(gauge: str) -> str:
        return rf"try_element_at(regexp_extract_all(meminfo, r'(?dm)^{gauge}:[^\S\n]+(\d+)'), -1)"

    raw = host_samples.selectExpr(
        "host",
        "ts",
        *(f"{last_value_sql(field)} AS {name}" for name, field in GAUGES.items()),
    )
    cast_exprs = (
        f"if(length({name}) <= {_MAX_GAUGE_DIGITS}, bigint({name}), NULL) AS {name}"
        for name in GAUGES
    )
    readings = raw.selectExpr("host", "timestamp(ts) AS ts", *cast_exprs).distinct()
    return readings.selectExpr("*", "free_kb + buffers_kb + cached_kb AS available_kb")


def memory_utilisation(host_samples: DataFrame) -> DataFrame:
    """Return free, buffered, cached and available memory per sample, in kB and as percentages of the total."""
    kinds = ("free", "buffers", "cached", "available")
    pct_columns = {
        f"{kind}_pct": percentage(f"{kind}_kb", "total_kb") for kind in kinds
    }
    return memory_readings(host_samples).withColumns(pct_columns)


def service_census(catalog: Catalog, services: Names = None) -> DataFrame:
    """Count each service's listeners and workers in every process list, and include its worker limit.

    ``services`` selects configured services by name and defaults to the active ones. Stopped services get zero counts.
    Services come from the fixed-size lookup table, so counts are computed within each sample row without a join.
    """
    configured = catalog.lookups.filter("kind = 'service'")
    selected = (
        configured.filter("active")
        if services is None
        else filter_by_values(configured, name=services)
    )
    service_array = selected.selectExpr(
        "collect_list(struct(id, name, max_children))"
    ).scalar()

    def running_services_sql(role: str) -> str:
        return f"transform(filter(found, p -> p RLIKE '^(?i){role} '), p -> substr(p, {len(role + ' [') + 1}))"

    def process_count_sql(column: str) -> str:
        return f"bigint(if(name IS NULL, 0, size({column}) - size(array_remove({column}, name)))) AS {column}"

    return (
        catalog.host_samples.filter("processes IS NOT NULL")
        .selectExpr(
            "host",
            "ts",
            f"transform(processes, p -> regexp_extract(p, r'{_SERVICE_PROCESS_PATTERN}')) AS found",
        )
        .selectExpr(
            "host",
            "ts",
            f"{running_services_sql('listener')} AS listeners",
            f"{running_services_sql('drone')} AS drones",
        )
        .distinct()
        .withColumn("services", service_array)
        .selectExpr("*", "inline(services)")
        .selectExpr(
            "host",
            "timestamp(ts) AS ts",
            "id AS service_id",
            "name AS service",
            process_count_sql("listeners"),
            process_count_sql("drones"),
            "max_children",
        )
    )


def hourly_host_metrics(catalog: Catalog) -> DataFrame:
    """Aggregate minimum available memory, error counts and peak worker load per host and hour with samples or logs."""
    memory_metrics = summarise(
        memory_readings(catalog.host_samples).selectExpr(
            "*", "date_trunc('hour', ts) AS hour_start"
        ),
        "host",
        "hour_start",
        samples="count(*)",
        min_available_kb="min(available_kb)",
        memory_used_pct="max(100 - try_divide(100 * available_kb, total_kb))",
    )
    log_metrics = summarise(
        with_worker_load(parse_lines_with_hour(filter_server_lines(catalog.log_lines))),
        "host",
        "hour_start",
        disconnects=f"count_if({DISCONNECT})",
        null_responses=f"count_if({NULL_RESPONSE})",
        lost_lines=f"count_if({LOST_PROCESS})",
        worker_load_pct="max(100 * used / maximum)",
    )
    count_columns = ["samples", "disconnects", "null_responses", "lost_lines"]
    return memory_metrics.join(log_metrics, ["host", "hour_start"], "full").fillna(
        0, count_columns
    )


def fleet_hourly_health(catalog: Catalog) -> DataFrame:
    """Return each host's hourly minimum available memory and its disconnect, null response and lost process counts."""
    return hourly_host_metrics(catalog).drop("memory_used_pct", "worker_load_pct")
