"""Tests that table updates are atomic and that unrelated data is never deleted."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tallyhouse.sources.scratch import materialise, get_checkpoint_dir, temp_workspace
from tallyhouse.sources.tables import TableArea
from tallyhouse.sources.upserts import upsert
from tests.comparison import rows, snapshot


@pytest.fixture
def area(spark, output):
    return TableArea(spark, output)


def create_keyed_df(spark, *records):
    return spark.createDataFrame(list(records), "id int, part string")


def test_replacing_table_from_itself_preserves_previous_version_for_readers(
    spark, area
):
    original_df = area.replace("numbers", spark.range(3))
    area.replace("numbers", original_df.selectExpr("id * 10 AS id"))
    assert snapshot(area) == {"numbers": [(0,), (10,), (20,)]}
    assert rows(original_df) == [(0,), (1,), (2,)]
    assert rows(spark.read.parquet(*area.folders("numbers"))) == [(0,), (10,), (20,)]
    assert rows(spark.read.parquet(*area.unused_folders("numbers"))) == rows(
        original_df
    )


def test_reading_table_root_directly_fails_instead_of_returning_duplicates(spark, area):
    for _ in range(2):
        area.replace("numbers", spark.range(3))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(f"{area.root}/numbers")


def test_compaction_merges_appended_files_and_preserves_rows_and_run_id(spark, area):
    area.replace("whole", spark.range(1))
    for batch_id in range(3):
        with area.update(f"batch-{batch_id}") as update:
            update.append("log", spark.range(batch_id))
    snapshot_before = snapshot(area)
    assert area.compact() == ["log"]
    assert len(area.tables()["log"].inputFiles()) == 1
    assert snapshot(area) == snapshot_before
    assert area.published_by("batch-2")
    assert area.compact() == []


def test_failed_write_aborts_entire_update(spark, area):
    area.replace("good", spark.range(1))
    with pytest.raises(PySparkException, match="disk full"), area.update() as update:
        update.replace("good", spark.range(5))
        update.replace(
            "bad", spark.range(5).selectExpr("string(raise_error('disk full')) AS x")
        )
    assert snapshot(area) == {"good": [(0,)]}


def test_audit_receives_written_rows_and_can_abort_update(spark, area):
    def fail_audit(df):
        raise ValueError(f"{df.count()} rows are too many")

    with pytest.raises(ValueError, match="5 rows"), area.update() as update:
        update.replace("numbers", spark.range(5), audit=fail_audit)
    assert snapshot(area) == {}


def test_concurrent_update_fails_on_commit_conflict(spark, area):
    with pytest.raises(FileExistsError), area.update() as stale_update:
        stale_update.replace("numbers", spark.range(5))
        area.replace("numbers", spark.range(1))
    assert snapshot(area) == {"numbers": [(0,)]}


def test_area_tracks_run_id_of_latest_update(spark, area):
    with area.update("march") as update:
        update.append("numbers", spark.range(1))
    assert area.published_by("march") and not area.published_by("april")
    with area.update() as update:
        update.append("numbers", spark.range(1))
    assert not area.published_by("march") and not area.published_by(None)
    assert snapshot(area) == {"numbers": [(0,), (0,)]}


def test_upsert_rewrites_only_affected_partitions(spark, area):
    with area.update() as update:
        update.replace(
            "t",
            create_keyed_df(spark, (1, "a=/%"), (2, "b"), (3, "b"), (4, "007")),
            "part",
        )
    paths_before = set(area.folders("t"))

    deletes_df = create_keyed_df(spark, (1, "a=/%"), (2, "b"))
    inserts_df = create_keyed_df(spark, (1, "new"))
    with area.update() as update:
        upsert(
            update,
            "t",
            deletes_df.select("id"),
            inserts_df,
            deletes_df.union(inserts_df).select("part"),
        )
    assert snapshot(area) == {"t": [(1, "new"), (3, "b"), (4, "007")]}
    assert [Path(path).name for path in paths_before & set(area.folders("t"))] == [
        "part=007"
    ]


def test_empty_partitioned_table_preserves_schema(spark, area):
    with area.update() as update:
        update.replace("t", create_keyed_df(spark), "part")
    assert area.tables()["t"].dtypes == [("id", "int"), ("part", "string")]
    assert snapshot(area) == {"t": []}


def test_temp_workspace_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    retained_df = materialise(spark.range(2))
    with pytest.raises(KeyError), temp_workspace(spark) as workspace_dir:
        materialise(spark.range(2), workspace_dir)
        raise KeyError
    assert workspace_dir.startswith(get_checkpoint_dir(spark))
    assert not TableArea(spark, workspace_dir).files.exists(workspace_dir)
    assert retained_df.count() == 2


def test_checkpoint_dir_defaults_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    fake_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert (
        Path(
            get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
        ).parent
        == tmp_path
    )


def test_checkpoint_dir_is_required_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
