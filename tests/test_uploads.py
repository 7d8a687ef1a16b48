"""Tests for concatenating part files by multipart upload, using a local fake S3 client that enforces S3's rules."""

import hashlib
import random
from functools import partial
from pathlib import Path

import pytest
from pyspark import TaskContext

from shelfspark.sinks import uploads
from shelfspark.sinks.joining import join_pieces

MIN_PART_BYTES = 100


@pytest.fixture
def parts(tmp_path, monkeypatch) -> Path:
    """Route uploads to a fake S3 client and return the directory where it stores parts as <part number>.<partition ID>."""

    class FakeS3Client:
        def __init__(self, parts_dir: Path):
            self._folder = parts_dir

        def create_multipart_upload(self, **request):
            return {"UploadId": "only"}

        def upload_part(self, **request):
            if (self._folder / f"refuse {request['PartNumber']}").exists():
                raise OSError("the part was refused")
            (
                self._folder
                / f"{request['PartNumber']}.{TaskContext.get().partitionId()}"
            ).write_bytes(request["Body"])
            return {"ETag": hashlib.md5(request["Body"]).hexdigest()}

        def complete_multipart_upload(self, **request):
            manifest = request["MultipartUpload"]["Parts"]
            bodies = [
                next(self._folder.glob(f"{part['PartNumber']}.*")).read_bytes()
                for part in manifest
            ]
            assert [part["PartNumber"] for part in manifest] == list(
                range(1, len(manifest) + 1)
            )
            assert [part["ETag"] for part in manifest] == [
                hashlib.md5(body).hexdigest() for body in bodies
            ]
            assert all(len(body) >= MIN_PART_BYTES for body in bodies[:-1])
            Path("/", request["Key"]).write_bytes(b"".join(bodies))

        def abort_multipart_upload(self, **request):
            (self._folder / "abandoned").touch()

    parts_dir = tmp_path / "parts"
    parts_dir.mkdir()
    monkeypatch.setattr(uploads, "PART_BYTES", MIN_PART_BYTES)
    monkeypatch.setattr(
        uploads, "connector_for", lambda uri: partial(FakeS3Client, parts_dir)
    )
    return parts_dir


def write_part_files(output_dir: Path, sizes: list[int]) -> bytes:
    payloads = [
        random.Random(index).randbytes(size) for index, size in enumerate(sizes)
    ]
    for index, payload in enumerate(payloads):
        (output_dir / f"part-{index}-x-c000.gz").write_bytes(payload)
    return b"".join(payloads)


@pytest.mark.parametrize(
    ("sizes", "most_parts", "count"),
    [
        ([3, 0, 1250, 7, 7, 33, 100, 0], 10_000, 14),
        ([1250, *[9] * 20], 4, 4),
        ([5], 10_000, 1),
        ([0, 0], 10_000, 1),
    ],
)
def test_tasks_upload_equal_parts_for_any_input_file_sizes(
    spark, tmp_path, parts, monkeypatch, sizes, most_parts, count
):
    monkeypatch.setattr(uploads, "MAX_PARTS", most_parts)
    expected_bytes = write_part_files(tmp_path, sizes)
    join_pieces(spark, str(tmp_path), str(tmp_path / "the whole"))
    assert (tmp_path / "the whole").read_bytes() == expected_bytes
    partition_ids = [part.suffix for part in parts.iterdir()]
    assert len(partition_ids) == count and len(set(partition_ids)) >= count / 2


def test_failed_upload_is_aborted_and_preserves_existing_file(spark, tmp_path, parts):
    write_part_files(tmp_path, [250])
    (tmp_path / "whole").write_text("an earlier delivery")
    (parts / "refuse 2").touch()
    with pytest.raises(Exception, match="the part was refused"):
        join_pieces(spark, str(tmp_path), str(tmp_path / "whole"))
    assert (parts / "abandoned").exists() and (
        tmp_path / "whole"
    ).read_text() == "an earlier delivery"
