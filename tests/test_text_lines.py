"""Tests for text file line numbering, compared against a pure Python reference implementation."""

import gzip
import random
from pathlib import Path

import pytest

from shelfspark.session import configured
from shelfspark.sources.text_lines import read_numbered_lines
from shelfspark.storage import sizes
from tests.support import physical_plan, rows, written_frames

SMALL_BLOCK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}


def reference_numbered_lines(input_dir: Path) -> list[tuple[str, int, str]]:
    numbered_lines = []
    for file in input_dir.iterdir():
        data = (
            gzip.decompress(file.read_bytes())
            if file.suffix == ".gz"
            else file.read_bytes()
        )
        lines = data.decode().removesuffix("\n").split("\n") if data else []
        numbered_lines += [
            (file.name, line_no, line) for line_no, line in enumerate(lines, 1)
        ]
    return sorted(numbered_lines)


def collect_with_filenames(lines) -> list[tuple]:
    return rows(lines.selectExpr("substring_index(uri, '/', -1)", "line_no", "line"))


@pytest.fixture
def texts(tmp_path) -> Path:
    rng = random.Random(3)
    random_text = "".join(
        "".join(rng.choices("aé😀 \r", k=rng.choice([0, 1, 30]))) + "\n"
        for _ in range(80)
    )
    contents = {
        "uneven": random_text,
        "ends-on-blocks": ("x" * 49 + "\n") * 12,
        "long-lines": f"a\n{'b' * 700}\nc\n{'d' * 500}\n",
        "one-byte-over": "y" * 199 + "\nz",
        "empty": "",
        **{f"small-{num_lines}": "same\n" * num_lines for num_lines in range(1, 5)},
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    (tmp_path / "packed.gz").write_bytes(gzip.compress(random_text.encode()))
    return tmp_path


@pytest.mark.parametrize("broadcast_limit", [sizes.BROADCAST_LIMIT_BYTES, 0])
def test_lines_are_numbered_per_file_across_split_boundaries(
    spark, texts, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    with configured(
        spark, SMALL_BLOCK_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert collect_with_filenames(
            read_numbered_lines(spark, str(texts))
        ) == reference_numbered_lines(texts)


def test_line_numbers_are_stable_when_split_size_changes_before_evaluation(
    spark, texts
):
    with configured(spark, SMALL_BLOCK_SETTINGS):
        lines = read_numbered_lines(spark, str(texts))
    assert (
        lines.sparkSession is spark
        and spark.conf.get("spark.sql.files.openCostInBytes") != "200"
    )
    for split_size in ("70", "1m"):
        with configured(
            spark,
            SMALL_BLOCK_SETTINGS | {"spark.sql.files.maxPartitionBytes": split_size},
        ):
            assert collect_with_filenames(lines) == reference_numbered_lines(texts)


def test_line_numbers_are_stable_when_files_grow_after_counting(spark, texts):
    with configured(spark, SMALL_BLOCK_SETTINGS):
        lines = read_numbered_lines(spark, str(texts))
    original_lines = reference_numbered_lines(texts)
    for name in ("uneven", "ends-on-blocks", "long-lines", "small-3"):
        with (texts / name).open("a") as file:
            file.write("later\n" * 3)
    assert (
        set(original_lines)
        <= set(collect_with_filenames(lines))
        <= set(reference_numbered_lines(texts))
    )


def test_numbering_avoids_shuffling_text_and_counts_only_multi_split_files(
    spark, texts
):
    with configured(spark, SMALL_BLOCK_SETTINGS), written_frames() as written_dfs:
        lines = read_numbered_lines(spark, str(texts))
    assert "Exchange" not in physical_plan(lines).replace("BroadcastExchange", "")
    for file in texts.glob("small-*"):
        file.unlink()
    (line_counts_df,) = written_dfs
    assert line_counts_df.count() > 0
