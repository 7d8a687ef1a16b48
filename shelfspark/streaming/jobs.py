"""Streaming jobs that either append each transformed micro-batch or maintain incremental aggregates.

Both write plain Parquet partitioned by batch, so a batch replayed after a restart overwrites its own rows.
Neither needs a watermark: the data affected by a late row is read from storage, so late rows are never dropped and no
state accumulates in memory.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfspark.operators.tables import empty_table, summarise
from shelfspark.sinks.partitions import repartition_for_write, overwrite_partitions
from shelfspark.storage import files

Transform = Callable[[DataFrame], DataFrame]

# Date patterns that set the partition granularity of aggregates. Each batch rewrites the partitions it affects.
HOUR_FORMAT = "yyyy-MM-dd-HH"
DAY_FORMAT = "yyyy-MM-dd"
MONTH_FORMAT = "yyyy-MM"
# A period's partial aggregates are compacted into a subtotal once there are more than this many.
BATCHES_PER_SUBTOTAL = 24


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def position_path(folder: str) -> str:
    """Return the checkpoint path of the job in ``folder``, which holds all of its progress state."""
    return f"{folder}/position"


class StreamJob(ABC):
    """Base class for streaming jobs that write to ``<folder>/result`` and checkpoint to ``<folder>/position``."""

    def __init__(self, source: DataFrame, folder: str):
        self.source = source
        self.spark = source.sparkSession
        self.position_path = position_path(folder)
        self.result_path = f"{folder}/result"

    def catch_up(self) -> DataFrame:
        """Process all new input since the last run, then stop and return the stored result."""
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new input every ``interval`` until the returned query is stopped."""
        return self._start(processingTime=interval)

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = self.source.writeStream.foreachBatch(self.store_batch)
        return (
            writer.option("checkpointLocation", self.position_path)
            .trigger(**trigger)
            .start()
        )


class AppendJob(StreamJob):
    """Appends ``transform(batch_df)`` to the result, which is partitioned by ``partition_by`` and batch ID."""

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        transform: Transform,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(source, folder)
        self._transform = transform
        self._partition_by = partition_by

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        output_df = self._transform(batch_df).selectExpr("*", f"{batch_id}L AS batch")
        overwrite_partitions(output_df, self.result_path, *self._partition_by, "batch")

    def result(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, self.result_path, self._transform(self.source).schema
        )

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        if files.exists(self.spark, self.result_path) and not files.exists(
            self.spark, self.position_path
        ):
            raise RuntimeError(
                f"{self.result_path} has rows but no reading position; starting over would repeat them"
            )
        return super()._start(**trigger)


class IncrementalAggregationJob(StreamJob):
    """Maintains ``finish(reduce(all input))`` as a table partitioned by the period of the ``time`` column.

    ``reduce`` turns a batch into partial aggregates whose ``counts`` columns are additive. These are persisted.
    ``finish`` merges any number of them into the result, and is rerun only for the periods that a batch affects.
    The partial aggregates are stored in the checkpoint folder, so deleting it makes the job reprocess all input.
    Do this when changing a job's parameters, since periods that no batch affects are never recomputed.
    """

    def __init__(
        self,
        source: DataFrame,
        folder: str,
        *,
        reduce: Transform,
        counts: Sequence[str],
        finish: Transform,
        time: str,
        grain: str = DAY_FORMAT,
    ):
        super().__init__(source, folder)
        self.time = time
        self._reduce = reduce
        self._counts = counts
        self._finish = finish
        self._period = f"date_format({time}, '{grain}') AS period"
        self._partials_path = f"{self.position_path}/partials"

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        partials = self._reduce(batch_df)
        labelled_df = partials.selectExpr("*", self._period, f"{batch_id}L AS batch")
        # Aggregation shuffles a period's rows across all tasks. Unaggregated rows are still in arrival order.
        output_df = (
            repartition_for_write(labelled_df, "period")
            if self._counts
            else labelled_df
        )
        periods = overwrite_partitions(
            output_df, self._partials_path, "period", "batch"
        )
        if periods:
            paths = [
                path
                for period in periods
                for path in self._partials_of(period, batch_id, partials.schema)
            ]
            self._refresh(
                self.spark.read.schema(partials.schema).parquet(*paths),
                periods,
                batch_id,
            )

    def result(self) -> DataFrame:
        return read_table_or_empty(
            self.spark, self.result_path, self._finish(self._reduce(self.source)).schema
        )

    def _refresh(
        self, partials: DataFrame, periods: Sequence[str], batch_id: int
    ) -> None:
        """Recompute and overwrite the result partitions for ``periods`` from all of their partial aggregates."""
        totals_df = self._finish(partials).selectExpr("*", self._period)
        overwrite_partitions(
            repartition_for_write(totals_df, "period"), self.result_path, "period"
        )

    def _partials_of(self, period: str, batch_id: int, schema: StructType) -> list[str]:
        """Return the paths of a period's partial aggregates: its latest subtotal and all later batches.

        More than ``BATCHES_PER_SUBTOTAL`` paths are compacted into a new subtotal, to limit how many a batch reads.
        """
        period_path = f"{self._partials_path}/period={period}"
        ids_by_prefix = defaultdict(list)
        for prefix, _, stored_id in (
            name.partition("=") for name in files.list_folder(self.spark, period_path)
        ):
            ids_by_prefix[prefix].append(int(stored_id))
        subtotal_ids = sorted(
            (
                stored_id
                for stored_id in ids_by_prefix["through"]
                if stored_id < batch_id
            ),
            reverse=True,
        )
        last_subtotal_id = next(
            (
                n
                for n in subtotal_ids
                if files.exists(self.spark, f"{period_path}/through={n}/_SUCCESS")
            ),
            -1,
        )
        paths = [
            f"{period_path}/batch={stored_id}"
            for stored_id in ids_by_prefix["batch"]
            if stored_id > last_subtotal_id
        ]
        if last_subtotal_id >= 0:
            paths.append(f"{period_path}/through={last_subtotal_id}")
        if len(paths) <= BATCHES_PER_SUBTOTAL:
            return paths
        group_keys = [name for name in schema.names if name not in self._counts]
        sum_exprs = {name: f"sum({name})" for name in self._counts}
        subtotal_df = summarise(
            self.spark.read.schema(schema).parquet(*paths), *group_keys, **sum_exprs
        )
        subtotal_df.write.mode("overwrite").parquet(f"{period_path}/through={batch_id}")
        return [f"{period_path}/through={batch_id}"]
