"""Combine part files into one S3 object with a multipart upload, which allows multiple concurrent writers.

Executors upload the parts in parallel, and a single request commits them. The object is created or replaced only on
commit. Requires ``boto3`` on every node.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from shelfspark.operators.tables import summarise

try:
    import boto3
except ImportError:
    boto3 = None

# S3 allows at most 10,000 parts, each at least 5 MB except the last. A task buffers one part at a time.
MAX_PARTS = 10_000
PART_BYTES = 64 << 20

# Creates a client that implements the S3 multipart upload API.
ConnectionFactory = Callable[[], Any]


def connector_for(uri: str) -> ConnectionFactory | None:
    """Return a client factory for ``uri``, or ``None`` if multipart upload is unavailable."""
    return (
        partial(boto3.client, "s3") if boto3 and urlsplit(uri).scheme == "s3" else None
    )


def upload_in_parts(
    pieces: DataFrame,
    total_bytes: int,
    source_uri: str,
    target_uri: str,
    client_factory: ConnectionFactory,
) -> None:
    """Upload the files in ``source_uri``, listed in ``pieces`` by ``name``, ``offset`` and ``size``, as one object.

    Upload parts are fixed-size byte ranges, regardless of the source file sizes. Task retries are idempotent: they send
    the same bytes with the same part number. On failure, the upload is aborted and any existing object is preserved.
    """
    part_size = max(PART_BYTES, math.ceil(total_bytes / MAX_PARTS))
    target = urlsplit(target_uri)
    client = client_factory()
    upload_args = {
        "Bucket": target.netloc,
        "Key": unquote(target.path).removeprefix("/"),
    }
    upload_args["UploadId"] = client.create_multipart_upload(**upload_args)["UploadId"]

    def upload_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_client = client_factory()
        for part in (record for batch in batches for record in batch.to_pylist()):
            start, part_number = part["part"] * part_size, part["part"] + 1
            body = b"".join(
                _read_byte_range(source_uri, piece, start, start + part_size)
                for piece in part["pieces"]
            )
            etag = task_client.upload_part(
                **upload_args, PartNumber=part_number, Body=body
            )["ETag"]
            yield pa.record_batch({"PartNumber": [part_number], "ETag": [etag]})

    last_part = max(total_bytes - 1, 0) // part_size
    part_range_sql = f"sequence(least(offset div {part_size}, {last_part}), least((offset + size) div {part_size}, {last_part}))"
    files_by_part = pieces.selectExpr(
        "*", f"explode({part_range_sql}) AS part"
    ).repartition(last_part + 1, "part")
    parts = summarise(
        files_by_part,
        "part",
        pieces="sort_array(collect_list(struct(offset, size, name)))",
    )
    try:
        uploaded_parts = (
            parts.mapInArrow(upload_partition, "PartNumber bigint, ETag string")
            .toArrow()
            .sort_by("PartNumber")
        )
        client.complete_multipart_upload(
            **upload_args, MultipartUpload={"Parts": uploaded_parts.to_pylist()}
        )
    except BaseException:
        client.abort_multipart_upload(**upload_args)
        raise


def _read_byte_range(
    source_uri: str, piece: dict[str, Any], start: int, end: int
) -> bytes:
    """Read the bytes of a part file that fall within the range ``[start, end)`` of the combined object."""
    file_start = max(start - piece["offset"], 0)
    file_end = min(end - piece["offset"], piece["size"])
    fs, source_dir = FileSystem.from_uri(source_uri)
    with fs.open_input_file(f"{source_dir}/{piece['name']}") as file:
        return file.read_at(file_end - file_start, file_start)
