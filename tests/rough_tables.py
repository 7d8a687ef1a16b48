"""Generate a fuzzed copy of the sample tables. All injected edge-case values are synthetic test data."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from shelfspark.sources.schemas import SCHEMAS
from tests.support import at

KEY_COLUMNS = {"id", "kind", "aged", "seq", "family", "log_path", "line", "host", "ts"}
# Simulate skew: about a third of the rows get the same value in each of these columns.
HOT_KEYS = {
    "call_number": 7,
    "record": 1,
    "target_copy": 5,
    "usr": 1,
    "requestor": 1,
    "target": 1,
    "metarecord": 1,
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "Twin",
    "Twin",
    "twin ",
    'a, "b" /',
    "two\nlines",
    "é",
    "e\u0301",
    "\U000201af",
]
# Cutoffs and period boundaries used by the example settings.
BOUNDARY_TIMESTAMPS = [
    at(timestamp)
    for timestamp in (
        "2022-01-01",
        "2023-06-15",
        "2023-06-16",
        "2024-01-01",
        "2024-05-16",
        "2024-06-10 00:30",
        "2024-06-14",
        "2024-06-15",
        "2024-06-17",
        "2024-07-01",
    )
]


def write_fuzzed_tables(source_dir: Path, target_dir: Path, seed: int) -> None:
    """Copy the tables, injecting nulls at any depth, duplicates, hot and dangling keys, cycles and boundary times."""
    for name in SCHEMAS:
        original = pq.read_table(source_dir / f"{name}.parquet")
        records = [_fuzz_record(record, seed) for record in original.to_pylist()]
        pq.write_table(
            pa.Table.from_pylist(records, original.schema),
            target_dir / f"{name}.parquet",
        )


def _fuzz_record(record: dict[str, Any], seed: int) -> dict[str, Any]:
    # Seed from the record's content so that duplicate rows stay identical.
    rng = random.Random(f"{seed} {record}")
    fuzzed = {
        name: _fuzz_value(value, rng)
        for name, value in record.items()
        if name not in KEY_COLUMNS and value != "CONS"
    }
    return (
        record
        | fuzzed
        | {
            name: hot_key
            for name, hot_key in HOT_KEYS.items()
            if name in record and rng.random() < 1 / 3
        }
    )


def _fuzz_value(value: Any, rng: random.Random) -> Any:
    if rng.random() < 0.04:
        return None
    should_mutate = rng.random() < 0.08
    match value:
        case list():
            items = [_fuzz_value(item, rng) for item in value]
            return (
                rng.choice([[], items * 2, [None, *items]]) if should_mutate else items
            )
        case dict():
            return {
                name: None if should_mutate else _fuzz_value(field, rng)
                for name, field in value.items()
            }
        case bool() if should_mutate:
            return not value
        case int() if should_mutate:
            return rng.choice([-1, 0, 1, 2, 3, 101, 10**12])
        case str() if should_mutate:
            return rng.choice(EDGE_CASE_TEXTS)
        case Decimal() if should_mutate:
            return -value
        case datetime() if should_mutate:
            return rng.choice(BOUNDARY_TIMESTAMPS) + timedelta(
                microseconds=rng.choice([-1, 0, 0, 1])
            )
    return value
