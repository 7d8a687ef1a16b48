"""Tests for shared scratch storage, single-file output, and broadcast size checks."""

from types import SimpleNamespace

import pytest

from shelfspark import read_catalog
from shelfspark.operators.tables import with_unit_name
from shelfspark.session import configured
from shelfspark.sinks import joining
from shelfspark.sinks.run_log import RunLog, read_run_log
from shelfspark.storage import files, scratch, sizes
from tests.support import rows


def session_without_checkpoint_folder(
    master: str, conf: dict[str, str]
) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = session_without_checkpoint_folder(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session_without_checkpoint_folder("yarn", {}))


def test_local_mode_creates_checkpoint_dir_once(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_checkpoint_folder("local[2]", {})
    assert (
        scratch.get_shared_folder(session)
        == scratch.get_shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )


def test_temporary_scratch_removes_only_its_own_tables(spark):
    retained_df = scratch.materialise(spark.range(3), "lasting")
    with scratch.temporary_scratch(spark):
        temp_df = scratch.materialise(spark.range(3), "passing")
        assert temp_df.count() == 3
    assert not files.exists(spark, temp_df.inputFiles()[0])
    assert retained_df.count() == 3


@pytest.mark.parametrize("store", ["mounted", "concatenating", "with one writer"])
def test_part_files_are_concatenated_in_numeric_order(
    spark, tmp_path, monkeypatch, store
):
    if store == "with one writer":
        monkeypatch.setattr(joining, "_MOUNTED", ())
    if store == "concatenating":
        raw_fs = files._file_system(spark, str(tmp_path)).getRawFileSystem()
        monkeypatch.setattr(files, "_file_system", lambda *_: raw_fs)
    part_files = {"99999-x-c999": "a", "99999-x-c1000": "b", "100000-x-c000": "c"}
    for name, text in part_files.items():
        (tmp_path / f"part-{name}.txt").write_text(text)
    (tmp_path / "_SUCCESS").write_text("not a piece")
    files.create_text_file(spark, str(tmp_path / "whole"), "an earlier delivery")
    joining.join_pieces(spark, str(tmp_path), str(tmp_path / "whole"))
    assert (
        (tmp_path / "whole").read_text()
        == files.read_text(spark, str(tmp_path / "whole"))
        == "abc"
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(sizes.BROADCAST_LIMIT_BYTES, "BroadcastHashJoin"), (100, "SortMergeJoin")],
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, data_root, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(sizes, "BROADCAST_LIMIT_BYTES", limit)
    catalog = read_catalog(spark, str(data_root / "sf0.001"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with_unit_name(catalog.copies, catalog, "circ_lib", "library").explain()
    assert join in capsys.readouterr().out


def test_run_log_is_readable_as_dataframe(spark, tmp_path):
    with pytest.raises(KeyError), RunLog(spark, str(tmp_path), "export") as log:
        log.append("wrote", "a.csv")
        raise KeyError("b")
    entries = read_run_log(spark, str(tmp_path)).filter("logged_at IS NOT NULL")
    assert rows(entries, "step", "job", "event", "detail") == [
        (1, "export", "started", ""),
        (2, "export", "wrote", "a.csv"),
        (3, "export", "failed", "KeyError('b')"),
    ]
