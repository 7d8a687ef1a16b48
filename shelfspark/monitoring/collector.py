"""Convert the fleet's raw host samples into the hourly stats logs that the health checks read."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from shelfspark.monitoring.alerts import with_line_severity
from shelfspark.monitoring.cpu import cpu_utilisation
from shelfspark.monitoring.hosts import memory_utilisation, service_census
from shelfspark.operators.tables import Names, union_all
from shelfspark.sinks.partitions import repartition_for_write
from shelfspark.sources.catalog import Catalog
from shelfspark.storage import files
from shelfspark.storage.scratch import materialise_with_metrics

# Message template for each kind of line. Placeholders in braces are column names.
MESSAGES = {
    "CPU": "CPU : user:{user_pct}, idle:{idle_pct}, iow:{iowait_pct}, steal:{steal_pct}",
    "SERVICE": "SERVICE ({service}) : listener count: {listeners}, drone count: {drones}/{max_children}",
    "RAM": "RAM : total:{total_kb} kB, free:{free_kb} kB, buffers:{buffers_kb} kB, cached:{cached_kb} kB, "
    "available:{available_kb} kB, free%:{free_pct}, buffers%:{buffers_pct}, cached%:{cached_pct}, "
    "available%:{available_pct}",
}


def stats_lines(
    catalog: Catalog,
    kinds: Collection[str] = tuple(MESSAGES),
    services: Names = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return log lines of the given kinds for every sample, each with its hourly ``log_path`` and its ``severity``.

    ``services`` selects configured services by name and defaults to the active ones. Incomplete readings are skipped.
    ``earlier`` holds the ``host``, ``ts`` and ``proc_stat`` of other samples, used only as the start of CPU intervals.
    """
    if isinstance(kinds, str) or not kinds or not set(kinds) <= set(MESSAGES):
        raise ValueError(
            f"choose one or more of the kinds {', '.join(MESSAGES)}, not {kinds!r}"
        )
    metric_loaders = {
        "CPU": lambda: _cpu_readings(catalog.host_samples, earlier),
        "SERVICE": lambda: service_census(catalog, services),
        "RAM": lambda: memory_utilisation(catalog.host_samples),
    }

    def format_lines(kind: str) -> DataFrame:
        message = MESSAGES[kind].replace("{", "', string(").replace("}", "), '")
        concat_args = (
            f"date_format(ts, 'yyyy-MM-dd HH:mm:ss'), ' ', host, ' stats: {message}'"
        )
        # Nulls are left blank in SERVICE lines; other lines with a null are dropped. Use explode instead of a filter,
        # which the optimiser would push down to the scan, re-parsing each reading for every value in the line.
        line_expr = (
            f"concat_ws('', {concat_args})"
            if kind == "SERVICE"
            else f"explode(array_compact(array(concat({concat_args}))))"
        )
        path_expr = """date_format(ts, "yyyy/MM/dd/'stats'.HH.'log'") AS log_path"""
        columns = (
            path_expr,
            "host",
            "ts",
            f"'{kind}' AS kind",
            f"{line_expr} AS line",
            "'stats' AS family",
        )
        return metric_loaders[kind]().selectExpr(*columns)

    return with_line_severity(
        union_all(format_lines(kind) for kind in MESSAGES if kind in kinds)
    ).drop("family")


def write_stats_logs(
    catalog: Catalog,
    output_dir: str,
    kinds: Collection[str] = tuple(MESSAGES),
    services: Names = None,
) -> DataFrame:
    """Write :func:`stats_lines` to hourly logs under ``output_dir``, which log readers treat as one relay's directory.

    Each log is a directory of part files, renamed to its final path only once complete. Logs are never overwritten: if
    any of the hours already has one, nothing is written. Returns the lines.
    """
    spark = catalog.spark
    lines, metrics = materialise_with_metrics(
        stats_lines(catalog, kinds, services), "stats", paths="collect_set(log_path)"
    )
    if existing_paths := sorted(
        path for path in metrics["paths"] if files.exists(spark, f"{output_dir}/{path}")
    ):
        raise FileExistsError(f"{output_dir} already has the log {existing_paths[0]}")
    with files.working_folder(spark, output_dir) as staging_dir:
        write_hourly_partitions(lines, f"{staging_dir}/_hours")
        for path in metrics["paths"]:
            files.publish(
                spark,
                f"{staging_dir}/_hours/hour={path.replace('/', '-')}",
                f"{output_dir}/{path}",
            )
    return lines


def write_hourly_partitions(lines: DataFrame, output_dir: str) -> None:
    """Write the lines as text files partitioned by ``hour=<log_path>``, with slashes replaced by hyphens."""
    partitioned_df = repartition_for_write(
        lines.selectExpr("replace(log_path, '/', '-') AS hour", "line"), "hour"
    )
    partitioned_df.write.partitionBy("hour").text(output_dir)


def _cpu_readings(samples: DataFrame, earlier: DataFrame | None) -> DataFrame:
    if earlier is None:
        return cpu_utilisation(samples)
    intervals = cpu_utilisation(samples.select(earlier.columns).union(earlier))
    return intervals.join(
        samples.selectExpr("host", "timestamp(ts) AS ts").distinct(), ["host", "ts"]
    )
