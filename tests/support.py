"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfspark import Catalog
from shelfspark.sources.schemas import SCHEMAS
from shelfspark.streaming.jobs import StreamJob

Record = dict[str, Any]
CatalogFactory = Callable[..., Catalog]

# Default org units: a consortium with a two-branch system and a third branch, plus one unit outside the consortium.
ORG_UNITS = [
    dict(id=1, shortname="CONS", name="Consortium", can_have_vols=False),
    dict(id=2, parent_ou=1, shortname="SYS", name="System", can_have_vols=False),
    dict(id=11, parent_ou=2, shortname="BR1", name="North", can_have_vols=True),
    dict(id=12, parent_ou=2, shortname="BR2", name="South", can_have_vols=True),
    dict(id=13, parent_ou=1, shortname="BR3", name="East", can_have_vols=True),
    dict(id=90, shortname="GUEST", name="Guest", can_have_vols=True),
]
CODES = [
    dict(kind="location", id=1, name="Stacks", circulate=True, holdable=True),
    dict(kind="location", id=2, name="Display", circulate=False, holdable=False),
    dict(kind="status", id=0, name="Available", holdable=True),
    dict(kind="status", id=4, name="Missing", holdable=False),
    dict(kind="status", id=9, name="On order", holdable=True),
    dict(kind="patron_group", id=1, name="Adult"),
    dict(kind="patron_group", id=2, name="Child"),
    dict(kind="workstation", id=1, name="Front", owning_lib=11),
    dict(kind="workstation", id=2, name="Back", owning_lib=11),
]

_SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def copy(id: int, **values: Any) -> Record:
    """Build a copy record, defaulting to an available book of volume 1 in the first branch's stacks."""
    defaults = dict(
        call_number=1,
        barcode=f"C{id}",
        circ_lib=11,
        location=1,
        status=0,
        circ_modifier="BOOK",
    )
    return (
        dict(
            id=id,
            **defaults,
            circulate=True,
            holdable=True,
            deleted=False,
            create_date=at("2015-01-01"),
        )
        | values
    )


def volume(id: int, record: int | None, **values: Any) -> Record:
    return (
        dict(id=id, record=record, owning_lib=11, label=f"{id:03d}", deleted=False)
        | values
    )


def title(id: int, **values: Any) -> Record:
    return (
        dict(id=id, active=True, deleted=False, simple_record=dict(title=f"Title {id}"))
        | values
    )


def loan(id: int, target_copy: int | None, start: str | None, **values: Any) -> Record:
    flags = dict(
        aged=False, phone_renewal=False, desk_renewal=False, opac_renewal=False
    )
    return (
        dict(
            id=id,
            target_copy=target_copy,
            xact_start=start and at(start),
            circ_lib=11,
            **flags,
        )
        | values
    )


def hold(id: int, hold_type: str | None, target: int | None, **values: Any) -> Record:
    return (
        dict(
            id=id,
            hold_type=hold_type,
            target=target,
            pickup_lib=11,
            request_time=at("2018-01-01"),
        )
        | values
    )


def patron(id: int, **values: Any) -> Record:
    return (
        dict(
            id=id,
            home_ou=11,
            profile=1,
            active=True,
            deleted=False,
            create_date=at("2018-01-01"),
        )
        | values
    )


def log_records(
    family: str, lines: Iterable[str], first_seq: int = 1, log_path: str = "a.log"
) -> list[Record]:
    return [
        dict(seq=seq, family=family, log_path=log_path, line=line)
        for seq, line in enumerate(lines, first_seq)
    ]


def marc(*fields: tuple[str, ...]) -> str:
    """Build a MARCXML record from fields like ``("245", "aEmma", "ba novel")``; each subfield starts with its code."""

    def render_datafield(tag: str, *subfields: str) -> str:
        content = "".join(
            f'<subfield code="{text[0]}">{text[1:]}</subfield>' for text in subfields
        )
        return f'<datafield tag="{tag}">{content}</datafield>'

    return f"<record>{''.join(render_datafield(*field) for field in fields)}</record>"


@cache
def _arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    records = list(records)
    unknown_columns = {column for record in records for column in record}.difference(
        _arrow_schema(name).names
    )
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(records, _arrow_schema(name))


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(
        arrow_table(name, records), StructType.fromDDL(SCHEMAS[name])
    )


def append_parquet_file(data_dir: Path, name: str, records: Iterable[Record]) -> None:
    """Append a Parquet part file to a table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, records),
        table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
    )


def make_catalog(spark: SparkSession, **records: Iterable[Record]) -> Catalog:
    records = {"org_units": ORG_UNITS, "lookups": CODES} | records
    return Catalog(spark, lambda name: table(spark, name, records.get(name, [])))


def _normalise_value(value: Any) -> Any:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_in_order(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    collected = (result.select(*columns) if columns else result).toArrow()
    return list(
        zip(
            *(
                [_normalise_value(value) for value in column.to_pylist()]
                for column in collected.columns
            )
        )
    )


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        collect_in_order(result, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def values(result: DataFrame, column: str) -> list:
    """Collect the sorted values of one column."""
    return [value for (value,) in rows(result, column)]


def run_sql(
    sql: str, data_dir: Path | str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        relation = connection.sql(sql)
        types = [
            _SQL_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), [
            tuple(map(_normalise_value, row)) for row in relation.fetchall()
        ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(actual)
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} too many: {extra[:3]}; {len(missing)} lacking: {missing[:3]}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: Path | str) -> int:
    """Check a result's columns, types and rows against a SQL statement, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert result.dtypes == columns, f"{result.dtypes} instead of {columns}"
    assert_same_rows(collect_in_order(result), expected)
    return len(expected)


def simulate_crash_before_checkpoint(job: StreamJob) -> None:
    """Run one micro-batch and fail after its rows are written but before it is committed to the checkpoint."""
    original_store_batch = job.store_batch

    def store_then_fail(batch, batch_id):
        original_store_batch(batch, batch_id)
        raise OSError("the job was stopped")

    job.store_batch = store_then_fail
    with pytest.raises(StreamingQueryException, match="the job was stopped"):
        job.catch_up()


def get_file_stats(directory: Path) -> dict[str, tuple[int, int]]:
    """Return the size and modification time of a directory and everything under it, for detecting writes."""
    return {
        str(path): (path.stat().st_size, path.stat().st_mtime_ns)
        for path in [directory, *directory.rglob("*")]
    }


def physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame written within the block: intermediate tables, micro-batches and files."""
    written_dfs = []

    def wrap_write(write: Callable) -> Callable:
        return lambda writer, *args, **kwargs: written_dfs.append(writer._df) or write(
            writer, *args, **kwargs
        )

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield written_dfs
