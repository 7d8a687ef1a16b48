"""Scheduled statistics collector that appends incrementally to a persistent log root read by the health checks.

Each run first commits its new samples and the resulting log part files with a single atomic rename. Only then are the
part files moved into their hourly logs. Anything an interrupted run leaves staged is published by the next run, so no
line is lost or duplicated.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.monitoring.collector import (
    MESSAGES,
    stats_lines,
    write_hourly_partitions,
)
from shelfspark.monitoring.cpu import HAS_COUNTERS
from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.operators.skew import salted_join
from shelfspark.operators.tables import Names, empty_table, summarise
from shelfspark.sinks.partitions import repartition_for_write
from shelfspark.sources.catalog import Catalog
from shelfspark.storage import files
from shelfspark.storage.journal import Journal
from shelfspark.storage.scratch import materialise, materialise_with_metrics
from shelfspark.storage.sizes import broadcast_if_small

# Columns stored for every sample: the deduplication key and the counters needed to start a CPU interval.
_SAMPLE_SCHEMA = "host string, ts timestamp_ntz, proc_stat string"
_DAY_SQL = "string(date(ts))"


class LiveCollector:
    """Maintains the statistics logs for relay ``name`` under ``root``, with collector state in a hidden subfolder."""

    def __init__(self, spark: SparkSession, root: str, name: str = "collector"):
        self.spark = spark
        self._logs = f"{root}/{name}"
        self._records = f"{root}/{name}/_records"

    def run(
        self,
        catalog: Catalog,
        kinds: Collection[str] = tuple(MESSAGES),
        services: Names = None,
    ) -> DataFrame:
        """Append and return the :func:`stats_lines` for ``host_samples`` that no previous run has processed.

        The table may hold the full history or only the latest samples; stored samples are read only for the days it
        covers. A CPU interval starts at the host's previous sample, regardless of which run processed it. Lines for a
        late-arriving sample go to the log for that sample's hour, and existing lines are never updated. If there are no
        new samples, nothing under the root changes.
        """
        # The state holds the last CPU sample per host and day, which starts the first interval of a later day.
        journal = Journal(
            self.spark, self._records, f"{_SAMPLE_SCHEMA}, day string", "host", "day"
        )
        self._deliver(journal)
        new_keys, days = self._new_keys(catalog.host_samples)
        if not days:
            return empty_table(self.spark, stats_lines(catalog, kinds, services).schema)
        key_expr = "struct(host, ts) AS key"
        samples = bloom_filter_join(
            catalog.host_samples.selectExpr("*", key_expr),
            new_keys.selectExpr(key_expr),
            "key",
        ).drop("key")
        start_samples = _find_interval_start_samples(
            self._seen(days).unionByName(journal.entries().drop("day", "run")), new_keys
        )
        lines = materialise(
            stats_lines(
                catalog.with_tables(host_samples=samples),
                kinds,
                services,
                start_samples,
            ),
            "stats",
        )
        samples_to_store = samples.selectExpr(
            "host", "ts", "proc_stat", f"{_DAY_SQL} AS day"
        )
        with journal.new_run() as run_path:
            write_hourly_partitions(lines, f"{run_path}/pieces")
            repartition_for_write(samples_to_store, "day").write.partitionBy(
                "day"
            ).parquet(f"{run_path}/samples")
            journal.change_state(
                run_path,
                _find_newer_closing_samples(
                    samples_to_store, journal.state().filter(F.col("day").isin(days))
                ),
            )
        self._deliver(journal)
        return lines

    def _new_keys(self, samples: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the ``host`` and ``ts`` keys of unprocessed samples, and the days they cover.

        Stored samples outside the input's time range are filtered out before the shuffle.
        """
        keys = samples.select("host", "ts")
        input_days, min_ts, max_ts = keys.selectExpr(
            f"collect_set({_DAY_SQL})", "string(min(ts))", "string(max(ts))"
        ).first()
        in_time_range = F.col("ts").between(
            *(F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts))
        )
        new_keys = keys.join(
            self._seen(input_days).filter(in_time_range), keys.columns, "left_anti"
        ).distinct()
        new_keys, metrics = materialise_with_metrics(
            new_keys, "new-samples", days=f"collect_set({_DAY_SQL})"
        )
        return new_keys, metrics["days"]

    def _seen(self, days: Collection[str]) -> DataFrame:
        stored_days = sorted(
            set(days).intersection(
                files.list_folder(self.spark, f"{self._records}/seen")
            )
        )
        if not stored_days:
            return empty_table(self.spark, _SAMPLE_SCHEMA)
        folders = (f"{self._records}/seen/{day}" for day in stored_days)
        return self.spark.read.schema(_SAMPLE_SCHEMA).parquet(
            *folders, recursiveFileLookup=True
        )

    def _deliver(self, journal: Journal) -> None:
        """Publish the last run's remaining staged output: samples to daily folders and part files to hourly logs."""
        if not journal.last_run:
            return
        run_path = journal.path_of(journal.last_run)
        run_id = f"{journal.last_run:010d}"
        for day in files.partitions(self.spark, f"{run_path}/samples"):
            files.publish(
                self.spark,
                f"{run_path}/samples/day={day}",
                f"{self._records}/seen/{day}/{run_id}",
            )
        for hour in files.partitions(self.spark, f"{run_path}/pieces"):
            staging_path = f"{run_path}/pieces/hour={hour}"
            log_path = f"{self._logs}/{hour.replace('-', '/')}"
            for part_file in files.list_folder(self.spark, staging_path):
                files.publish(
                    self.spark,
                    f"{staging_path}/{part_file}",
                    f"{log_path}/{run_id}-{part_file}",
                )


def _find_interval_start_samples(
    previous_samples: DataFrame, unseen: DataFrame
) -> DataFrame:
    """Return the previously processed samples that can start a new sample's CPU interval.

    For each host, these are the last sample before its first new one, plus any that fall between its new samples
    because the new ones arrived late.
    """
    time_ranges = broadcast_if_small(
        summarise(unseen, "host", first="min(ts)", last="max(ts)")
    )
    candidates = salted_join(
        previous_samples.filter(HAS_COUNTERS), time_ranges, "host", "inner", by="ts"
    ).filter("ts < last")
    with_slots = candidates.selectExpr("*", "greatest(ts, first) AS slot")
    return summarise(
        with_slots, "host", "slot", start="max(struct(ts, proc_stat))"
    ).select("host", "start.*")


def _find_newer_closing_samples(
    samples: DataFrame, current_state: DataFrame
) -> DataFrame:
    """Return the latest CPU sample per host and day, if the state has no entry for that key or holds an older one."""
    latest_samples = summarise(
        samples.filter(HAS_COUNTERS), "host", "day", last="max(struct(ts, proc_stat))"
    )
    updates = latest_samples.join(current_state, ["host", "day"], "left").filter(
        "ts IS NULL OR last.ts > ts"
    )
    return updates.select("host", "last.*", "day")
