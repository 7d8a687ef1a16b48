"""Numbered run log and state store for a job that is scheduled every few minutes.

Each run is a folder committed by a single rename, so the file system must support atomic renames. The state is a keyed
table. A run writes only the rows it changes, except that the first run of each *epoch* writes a full checkpoint.
Finding the last run and reading the state therefore never touch earlier epochs.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.tables import empty_table, summarise
from shelfspark.storage import files

RUNS_PER_EPOCH = 32


class Journal:
    """The runs committed in ``folder`` as of construction. ``last_run`` is 0 if there are none."""

    def __init__(self, spark: SparkSession, folder: str, state_schema: str, *keys: str):
        self.spark = spark
        self._folder = folder
        self._schema = state_schema
        self._keys = keys
        epochs = reversed(files.list_folder(spark, f"{folder}/runs"))
        runs_desc = (
            run
            for epoch in epochs
            for run in reversed(files.list_folder(spark, f"{folder}/runs/{epoch}"))
        )
        self.last_run = int(next(runs_desc, 0))

    def path_of(self, run: int) -> str:
        """Return the path of a run's folder."""
        return f"{self._folder}/runs/{get_epoch_start_run(run):010d}/{run:010d}"

    def paths_from(self, run: int) -> str:
        """Return a glob matching all run folders from this run's epoch onward, including future runs."""
        return f"{self._folder}/runs/{files.from_onward(f'{get_epoch_start_run(run):010d}')}/*"

    def state(self) -> DataFrame:
        """Return the latest row for each key. Filters on the keys are pushed down below the shuffle."""
        entries = self.entries()
        columns = entries.drop("run").columns
        value_cols_sql = ", ".join(name for name in columns if name not in self._keys)
        latest = summarise(
            entries, *self._keys, newest=f"max_by(struct({value_cols_sql}), run)"
        )
        return latest.select(*self._keys, "newest.*").select(columns)

    def entries(self) -> DataFrame:
        """Return all rows written in the current epoch, including superseded ones, each with its ``run``."""
        schema = f"{self._schema}, run bigint"
        if not self.last_run:
            return empty_table(self.spark, schema)
        paths = [
            f"{self.path_of(run)}/state"
            for run in range(get_epoch_start_run(self.last_run), self.last_run + 1)
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def new_run(self) -> Iterator[str]:
        """Yield a staging folder, committed as the next run if the block succeeds and no concurrent run commits first.

        The block must call :meth:`change_state`.
        """
        with files.working_folder(self.spark, self._folder) as staging_path:
            yield f"{staging_path}/run"
            files.publish(
                self.spark, f"{staging_path}/run", self.path_of(self.last_run + 1)
            )
        self.last_run += 1

    def change_state(self, run_path: str, changes: DataFrame) -> None:
        """Upsert ``changes`` into the state as part of the run staged at ``run_path``."""
        run_number = self.last_run + 1
        if run_number == get_epoch_start_run(run_number) > 1:
            changes = changes.unionByName(
                self.state().join(changes, list(self._keys), "left_anti")
            )
        changes.withColumn("run", F.lit(run_number).cast("bigint")).write.parquet(
            f"{run_path}/state"
        )


def get_epoch_start_run(run: int) -> int:
    """Return the first run of the epoch that contains ``run``."""
    return run - (run - 1) % RUNS_PER_EPOCH
