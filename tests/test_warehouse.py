from pathlib import Path
from types import SimpleNamespace

import pytest

from saldoflow.scaling.scratch import new_scratch_folder
from saldoflow.schemas import Table
from saldoflow.sources.warehouse import ConcurrentWriteError, Warehouse

LEFT = Table.of("left_table", id="bigint")
RIGHT = Table.of("right_table", id="bigint")


def read_row_counts(warehouse):
    return [df.count() for df in warehouse.read_together(LEFT, RIGHT)]


def test_batch_becomes_visible_atomically_on_commit(spark, warehouse):
    with warehouse.begin("load") as batch:
        batch.append_all({LEFT: spark.range(2), RIGHT: spark.range(3)})
        assert read_row_counts(warehouse) == [0, 0] and not warehouse.is_committed(
            "load"
        )
    reopened = Warehouse(spark, warehouse.root)
    assert read_row_counts(reopened) == [2, 3] and reopened.is_committed("load")


def test_failed_write_leaves_entire_batch_uncommitted(spark, warehouse):
    failing_df = spark.range(3).selectExpr("bigint(raise_error('disk lost')) AS id")
    with pytest.raises(Exception, match="disk lost"), warehouse.begin("load") as batch:
        batch.append_all({LEFT: spark.range(2), RIGHT: failing_df})
    assert read_row_counts(warehouse) == [0, 0]
    assert any("/left_table/" in folder for folder in warehouse.obsolete_folders())


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, warehouse):
    with warehouse.begin("first") as batch:
        batch.append_all({LEFT: spark.range(2), RIGHT: spark.range(1)})
    snapshot_df = warehouse.read(LEFT)
    with warehouse.begin("second") as batch:
        batch.replace(LEFT, spark.range(5))
    assert snapshot_df.count() == 2 and read_row_counts(warehouse) == [5, 1]


def test_conflicting_commit_raises_concurrent_write_error(warehouse):
    stale_batch = warehouse.begin("slower")
    warehouse.begin("faster").commit()
    with pytest.raises(ConcurrentWriteError):
        stale_batch.commit()


def test_finds_latest_commit_among_many_steps(warehouse):
    for step in range(20):
        assert not warehouse.is_committed("stream", step)
        warehouse.begin("stream", step).commit()
        assert (
            warehouse.is_committed("stream", step)
            and warehouse.latest().number == step + 1
        )


def test_compaction_preserves_rows_and_does_not_delete_old_folders(spark, warehouse):
    for _ in range(3):
        with warehouse.begin("load") as batch:
            batch.append(LEFT, spark.range(2))
    old_folders = warehouse.latest().folders[LEFT.name]
    warehouse.compact(LEFT)
    assert (
        read_row_counts(warehouse) == [6, 0]
        and warehouse.obsolete_folders() == old_folders
    )
    assert all(Path(folder.removeprefix("file:")).exists() for folder in old_folders)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_folder(session, "test").startswith(
        "hdfs:///shared/saldoflow-app/test-"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_cluster_session({}), "test")
