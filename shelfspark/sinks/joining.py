"""Concatenate part files into a single file without passing their data through the driver."""

import re
import shutil
from collections.abc import Iterable
from itertools import accumulate

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Row, SparkSession

from shelfspark.sinks import uploads
from shelfspark.storage import files

_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")
# URI schemes of filesystems that are mounted on every node and support concurrent writes to one file.
_MOUNTED = ("file:",)


def join_pieces(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the part files in ``folder`` in partition order, publishing ``target`` only once it is complete.

    HDFS relinks the blocks without moving data. On a shared mount, executors copy the part files to their offsets in
    parallel, and on S3 they use a multipart upload. On any other filesystem, a single executor streams the part files
    sequentially.
    """
    sizes = files.sizes(spark, folder)
    names = sorted(
        filter(_PART_FILE_PATTERN.match, sizes),
        key=lambda name: [*map(int, _PART_FILE_PATTERN.match(name).groups())],
    )
    if files.can_concatenate(spark, folder) or not names:
        files.concatenate(
            spark, [f"{folder}/{name}" for name in names], f"{folder}/joined"
        )
        return files.publish(spark, f"{folder}/joined", target)
    part_sizes = [sizes[name] for name in names]
    *offsets, total_bytes = accumulate(part_sizes, initial=0)
    pieces = spark.createDataFrame(
        pa.table({"name": names, "offset": offsets, "size": part_sizes})
    )
    uri = files.uri(spark, folder)
    if client_factory := uploads.connector_for(uri):
        return uploads.upload_in_parts(
            pieces, total_bytes, uri, files.uri(spark, target), client_factory
        )
    if uri.startswith(_MOUNTED):
        pieces.foreachPartition(
            lambda partition: _copy_parts_at_offsets(uri, partition)
        )
    else:
        pieces.coalesce(1).foreachPartition(
            lambda partition: _copy_parts_sequentially(uri, partition)
        )
    return files.publish(spark, f"{folder}/joined", target)


def _copy_parts_at_offsets(uri: str, pieces: Iterable[Row]) -> None:
    _, folder = FileSystem.from_uri(uri)
    # Opening in append mode creates the file without truncating what other tasks have written.
    with open(f"{folder}/joined", "ab"), open(f"{folder}/joined", "r+b") as target:
        for name, offset, _ in pieces:
            target.seek(offset)
            with open(f"{folder}/{name}", "rb") as source:
                shutil.copyfileobj(source, target)


def _copy_parts_sequentially(uri: str, pieces: Iterable[Row]) -> None:
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_output_stream(f"{folder}/joined") as target:
        for name, *_ in sorted(pieces, key=lambda part_file: part_file["offset"]):
            with fs.open_input_file(f"{folder}/{name}") as source:
                shutil.copyfileobj(source, target, 8 << 20)
