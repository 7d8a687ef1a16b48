"""Catalog of the source tables shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfspark.functions.dates import Period
from shelfspark.sources.layout import (
    LAYOUT_MARKER_FILE,
    LOAN_DATE_COLUMNS,
    build_pruning_filter,
    with_loan_dates,
)
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.storage import files
from shelfspark.storage.sizes import broadcast_if_small

# Maximum files per micro-batch, so that a stream commits its progress while processing a backlog.
FILES_PER_BATCH = 5000


def _table_property(name: str) -> property:
    return property(lambda catalog: catalog.table(name), doc=f"The ``{name}`` table.")


class Catalog:
    """The tables of one library consortium, each loaded lazily by ``load_table(name)``.

    The loader can be any function that returns DataFrames with the declared schemas, such as ``spark.table``.
    ``location`` is the directory containing exactly these tables, if there is one.
    """

    org_units = _table_property("org_units")
    lookups = _table_property("lookups")
    bib_records = _table_property("bib_records")
    call_numbers = _table_property("call_numbers")
    copies = _table_property("copies")
    patrons = _table_property("patrons")
    circulations = _table_property("circulations")
    hold_requests = _table_property("hold_requests")
    acq_details = _table_property("acq_details")
    action_events = _table_property("action_events")
    log_lines = _table_property("log_lines")
    host_samples = _table_property("host_samples")

    def __init__(
        self,
        spark: SparkSession,
        load_table: Callable[[str], DataFrame],
        location: str | None = None,
    ):
        self.spark, self.location = spark, location
        self._stored = cache(load_table)

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared schema."""
        return (
            self._stored(name).drop(*LOAN_DATE_COLUMNS)
            if name == "circulations"
            else self._stored(name)
        )

    def loans_in(self, period: Period, *time_cols: str) -> DataFrame:
        """Return loans where any of ``time_cols`` (``xact_start`` or ``checkin_time``) falls in the period.

        On a snapshot, each column prunes different data, so each gets a separate scan.
        """
        loans = self._stored("circulations")
        predicates = [period.covers(time_col) for time_col in time_cols]
        if not set(LOAN_DATE_COLUMNS).issubset(loans.columns):
            return loans.filter(reduce(or_, predicates))
        scans = []
        for time_col, predicate in zip(time_cols, predicates):
            scans.append(
                loans.filter(build_pruning_filter(period, time_col) & predicate)
            )
            loans = loans.filter(~predicate.eqNullSafe(True))
        return reduce(DataFrame.union, scans).drop(*LOAN_DATE_COLUMNS)

    @property
    def dated_loans(self) -> DataFrame:
        """Loans with their derived date columns. Filtering on ``start_month`` prunes a snapshot's partitions."""
        return with_loan_dates(self._stored("circulations"))

    def with_tables(self, **overrides: DataFrame) -> Catalog:
        """Return a new catalog with the named tables replaced by the given DataFrames."""
        return Catalog(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._stored(name),
        )

    @cached_property
    def units(self) -> DataFrame:
        """The ``org_units`` table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(self.org_units)

    def codes(self, kind: str) -> DataFrame:
        """Return the ``lookups`` rows of the given kind, with a broadcast hint if the table is small enough."""
        return self._all_codes.filter(F.col("kind") == kind)

    @cached_property
    def _all_codes(self) -> DataFrame:
        return broadcast_if_small(self.lookups)


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path under ``base_dir``. It may be a single Parquet file or a directory of them."""
    return f"{base_dir}/{name}.parquet"


def read_catalog(spark: SparkSession, base_dir: str) -> Catalog:
    """Return a catalog backed by the Parquet tables in ``base_dir``."""

    def load_table(name: str) -> DataFrame:
        has_loan_dates = name == "circulations" and files.exists(
            spark, f"{base_dir}/{LAYOUT_MARKER_FILE}"
        )
        derived_fields = [
            f"{column} date" for column in LOAN_DATE_COLUMNS if has_loan_dates
        ]
        return spark.read.schema(", ".join([SCHEMAS[name], *derived_fields])).parquet(
            table_path(base_dir, name)
        )

    return Catalog(spark, load_table, str(base_dir))


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that picks up every new file, even one copied in with an old modification time.

    By default, Spark silently skips files more than a week older than the newest file it has seen.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_table_stream(
    spark: SparkSession,
    base_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table in ``base_dir`` as a stream that picks up new files as they arrive."""
    reader = file_stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The file source treats a plain path as a directory. Braces make it a glob, which can also match a single file.
    return reader.parquet(
        table_path(base_dir, "{" + name + "}"), recursiveFileLookup=True
    )
