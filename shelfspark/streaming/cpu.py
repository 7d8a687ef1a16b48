"""Hourly CPU utilisation per host, updated incrementally from samples that may arrive out of order."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.monitoring.cpu import (
    cpu_samples,
    utilisation_from_hourly_summaries,
    summarise_cpu_hours,
)
from shelfspark.operators.tables import summarise
from shelfspark.sinks.partitions import (
    repartition_for_write,
    overwrite_partitions,
    overwrite_partition_range,
)
from shelfspark.storage import files
from shelfspark.streaming.jobs import HOUR_FORMAT, IncrementalAggregationJob

# Multiplier applied to the search radius when a host's neighbouring hours are not found within it.
_SEARCH_GROWTH_FACTOR = 4


class CpuUtilisation(IncrementalAggregationJob):
    """Maintains CPU utilisation per host and hour.

    A late sample splits an interval that was already aggregated, so the raw samples are retained. Only the hours
    affected by a batch are re-aggregated. Those hours, and each host's next hour with samples, are then linked to the
    preceding hours. This lets intervals span batches, restarts and gaps of any length between samples.
    """

    def __init__(self, host_samples: DataFrame, folder: str):
        super().__init__(
            host_samples.select("host", "ts", "proc_stat"),
            folder,
            reduce=lambda batch_df: cpu_samples(batch_df).selectExpr(
                "*", "date_trunc('hour', ts) AS hour_start"
            ),
            counts=(),
            finish=lambda samples: utilisation_from_hourly_summaries(
                summarise_cpu_hours(samples)
            ),
            time="hour_start",
            grain=HOUR_FORMAT,
        )
        self._hours_path, self._hosts_path = (
            f"{self.position_path}/hours",
            f"{self.position_path}/hosts",
        )

    def _refresh(
        self, partials: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        updated_df = summarise_cpu_hours(partials)
        overwrite_partitions(
            repartition_for_write(updated_df.selectExpr("*", self._period), "period"),
            self._hours_path,
            "period",
        )
        stored_periods = [
            name.partition("=")[2]
            for name in files.list_folder(self.spark, self._hours_path)
            if "=" in name
        ]

        def read_summaries(selected_periods: Sequence[str]) -> DataFrame:
            paths = (
                f"{self._hours_path}/period={period}" for period in selected_periods
            )
            return (
                self.spark.read.schema(updated_df.schema)
                .parquet(*paths)
                .selectExpr("*", self._period)
            )

        host_spans_df = self._host_spans(read_summaries(periods), batch_id)
        for radius in (_SEARCH_GROWTH_FACTOR**attempt for attempt in count()):
            period_groups = _group_nearby_periods(periods, stored_periods, radius)
            hourly_df = read_summaries(list(period_groups))
            stale_periods = (
                periods
                if len(periods) == len(stored_periods)
                else _find_periods_to_recompute(
                    hourly_df, host_spans_df, period_groups, periods
                )
            )
            if stale_periods is not None:
                utilisation_df = (
                    utilisation_from_hourly_summaries(hourly_df)
                    .selectExpr("*", self._period)
                    .filter(F.col("period").isin(stale_periods))
                )
                return overwrite_partition_range(
                    utilisation_df, self.result_path, "period", stale_periods
                )
            if len(period_groups) == len(stored_periods):
                raise RuntimeError(
                    f"hour summaries are missing from {self._hours_path}"
                )

    def _host_spans(self, updated_df: DataFrame, batch_id: int) -> DataFrame:
        """Update and return each host's first and last hour, which bound the search for neighbouring hours."""
        spans_df = updated_df.selectExpr(
            "host", "hour_start AS first_hour", "hour_start AS last_hour"
        )
        previous_batch_ids = [
            int(name)
            for name in files.list_folder(self.spark, self._hosts_path)
            if int(name) < batch_id
        ]
        if previous_batch_ids:
            spans_df = spans_df.union(
                self.spark.read.schema(spans_df.schema).parquet(
                    f"{self._hosts_path}/{max(previous_batch_ids)}"
                )
            )
        merged_df = summarise(
            spans_df, "host", first_hour="min(first_hour)", last_hour="max(last_hour)"
        )
        merged_df.write.mode("overwrite").parquet(f"{self._hosts_path}/{batch_id}")
        return self.spark.read.schema(merged_df.schema).parquet(
            f"{self._hosts_path}/{batch_id}"
        )


def _group_nearby_periods(
    affected_periods: Sequence[str], stored_periods: Sequence[str], radius: int
) -> dict[str, int]:
    """Map stored periods within ``radius`` positions of an affected one to group IDs. Consecutive ones share an ID."""
    affected_indices = {
        index
        for index, period in enumerate(stored_periods)
        if period in affected_periods
    }
    nearby_indices = {
        index + offset
        for index in affected_indices
        for offset in range(-radius, radius + 1)
    }.intersection(range(len(stored_periods)))
    return {
        stored_periods[index]: index - rank
        for rank, index in enumerate(sorted(nearby_indices))
    }


def _find_periods_to_recompute(
    hourly_df: DataFrame,
    host_spans_df: DataFrame,
    period_groups: dict[str, int],
    affected_periods: Sequence[str],
) -> list[str] | None:
    """Return the affected periods and those of their hosts' next hours, or ``None`` if a neighbour is outside its group."""
    group_id_map = F.map_from_arrays(
        F.lit(list(period_groups)), F.lit(list(period_groups.values()))
    )
    labelled_df = hourly_df.withColumns(
        {
            "stretch": group_id_map[F.col("period")],
            "touched": F.col("period").isin(affected_periods),
        }
    )
    window_sql = "OVER (PARTITION BY host, stretch ORDER BY hour_start)"
    neighbours_df = labelled_df.join(host_spans_df, "host").selectExpr(
        "period",
        f"touched OR lag(touched, 1, false) {window_sql} AS due",
        f"lag(hour_start) {window_sql} IS NULL AND hour_start > first_hour AS lacks_previous",
        f"touched AND lead(hour_start) {window_sql} IS NULL AND hour_start < last_hour AS lacks_next",
    )
    period_flags_df = summarise(
        neighbours_df,
        "period",
        due="any(due)",
        lacking="any(lacks_previous OR lacks_next)",
    )
    stale_rows = period_flags_df.filter("due").collect()
    return (
        None
        if any(row.lacking for row in stale_rows)
        else [row.period for row in stale_rows]
    )
