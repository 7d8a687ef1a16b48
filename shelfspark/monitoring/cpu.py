"""CPU utilisation from the cumulative counters that each host reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.numbers import percentage
from shelfspark.operators.tables import summarise

# The counters on the first line of /proc/stat, in order, and those that are reported as percentages.
COUNTERS = ("user", "nice", "system", "idle", "iowait", "irq", "softirq", "steal")
REPORTED_COUNTERS = ("user", "idle", "iowait", "steal")
# Samples are sorted within time slices of this length, so that a high-volume host is spread over many tasks.
SLICE_SECONDS = 600

_CPU_LINE_PATTERN = rf"^\s*cpu((?:\s+\d{{1,18}}){{{len(COUNTERS)}}})(?!\S)"
HAS_COUNTERS = f"proc_stat RLIKE r'{_CPU_LINE_PATTERN}'"
_SUM_COLUMNS = ("intervals", "total", *(f"{name}_ticks" for name in REPORTED_COUNTERS))


def cpu_samples(host_samples: DataFrame) -> DataFrame:
    """Parse samples into ``(host, ts, counters)``, keeping only those with all eight counters."""
    split_df = host_samples.selectExpr(
        "host",
        "ts",
        rf"split(regexp_extract(proc_stat, r'{_CPU_LINE_PATTERN}'), r'\s+') AS parts",
    )
    counters_sql = ", ".join(
        f"bigint(parts[{index}]) AS {name}" for index, name in enumerate(COUNTERS, 1)
    )
    return split_df.filter(HAS_COUNTERS).selectExpr(
        "host", "timestamp(ts) AS ts", f"struct({counters_sql}) AS counters"
    )


def cpu_utilisation(host_samples: DataFrame) -> DataFrame:
    """Compute user, idle, I/O wait and steal percentages between each host's consecutive samples.

    The percentages are null if no counter increased or any counter decreased, as happens after a reboot.
    """
    sample_pairs = _with_previous_sample(cpu_samples(host_samples), "host").filter(
        "previous IS NOT NULL"
    )
    return _with_tick_deltas(sample_pairs).select(
        "host",
        "sample.ts",
        F.expr("previous.ts AS previous_ts"),
        *(
            percentage(f"{name}_ticks", "total").alias(f"{name}_pct")
            for name in REPORTED_COUNTERS
        ),
    )


def summarise_cpu_hours(samples: DataFrame) -> DataFrame:
    """Sum the tick deltas within each host and hour, and keep the hour's first and last sample.

    Each hour is aggregated independently, so a late-arriving sample only requires recomputing its own hour.
    """
    hourly_samples = samples.selectExpr(
        "host", "date_trunc('hour', ts) AS hour_start", "ts", "counters"
    )
    intervals = _with_tick_deltas(
        _with_previous_sample(hourly_samples, "host", "hour_start")
    )
    sum_exprs = {name: f"sum(CAST({name} AS decimal(20,0)))" for name in _SUM_COLUMNS}
    return summarise(
        intervals,
        "host",
        "hour_start",
        opening="min(sample)",
        closing="max(sample)",
        **sum_exprs,
    )


def utilisation_from_hourly_summaries(hourly_summaries: DataFrame) -> DataFrame:
    """Compute utilisation from hourly summaries, adding each interval that spans hours to the hour in which it ends."""
    lagged_df = hourly_summaries.selectExpr(
        "host",
        "hour_start",
        f"struct({', '.join(_SUM_COLUMNS)}) AS inside",
        "opening AS sample",
        "lag(closing) OVER (PARTITION BY host ORDER BY hour_start) AS previous",
    )
    totals = _with_tick_deltas(lagged_df).selectExpr(
        "host",
        "hour_start",
        *(f"inside.{name} + {name} AS {name}" for name in _SUM_COLUMNS),
    )
    pct_exprs = (
        f"100 * double({name}_ticks) / double(total) AS {name}_pct"
        for name in REPORTED_COUNTERS
    )
    return totals.filter("intervals > 0").selectExpr(
        "host", "hour_start", "bigint(intervals) AS intervals", *pct_exprs
    )


def hourly_cpu_utilisation(host_samples: DataFrame) -> DataFrame:
    """Compute utilisation per host and hour over the intervals that end in that hour and have increasing counters."""
    return utilisation_from_hourly_summaries(
        summarise_cpu_hours(cpu_samples(host_samples))
    )


def _with_previous_sample(samples: DataFrame, *partition_columns: str) -> DataFrame:
    """Pair each distinct ``sample`` with the ``previous`` one in its partition, or null if there is none.

    Most pairs are resolved within a time slice. Only each slice's first and last sample enter the window over the whole
    partition, so its size is bounded by the time range and not by the host's sampling rate.
    """
    partition_keys = ", ".join(partition_columns)
    distinct_samples = samples.selectExpr(
        *partition_columns, "struct(ts, counters) AS sample"
    ).distinct()
    slice_window = f"OVER (PARTITION BY {partition_keys}, unix_seconds(sample.ts) div {SLICE_SECONDS} ORDER BY sample.ts)"
    lagged_df = distinct_samples.selectExpr(
        "*",
        f"lag(sample) {slice_window} AS previous",
        f"lead(false, 1, true) {slice_window} AS closes",
    )
    slice_boundaries = lagged_df.filter("previous IS NULL OR closes").selectExpr(
        "*",
        f"lag(sample) OVER (PARTITION BY {partition_keys} ORDER BY sample.ts) AS before",
    )
    slice_starts = slice_boundaries.filter("previous IS NULL").selectExpr(
        *partition_columns, "sample", "before AS previous"
    )
    return (
        lagged_df.filter("previous IS NOT NULL")
        .drop("closes")
        .unionByName(slice_starts)
    )


def _with_tick_deltas(sample_pairs: DataFrame) -> DataFrame:
    """Add the tick deltas from ``previous`` to ``sample``. All are 0 unless a counter increased and none decreased."""
    delta_exprs = {
        name: f"(sample.counters.{name} - previous.counters.{name})"
        for name in COUNTERS
    }
    deltas_sql = ", ".join(delta_exprs.values())
    return sample_pairs.selectExpr(
        "*", f"least({deltas_sql}) >= 0 AND greatest({deltas_sql}) > 0 AS rose"
    ).selectExpr(
        "*",
        "if(rose, 1, 0) AS intervals",
        f"if(rose, {' + '.join(delta_exprs.values())}, 0) AS total",
        *(
            f"if(rose, {delta_exprs[name]}, 0) AS {name}_ticks"
            for name in REPORTED_COUNTERS
        ),
    )
