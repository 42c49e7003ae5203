"""Tests that tables stay consistent when writes are interrupted or retried."""

from pathlib import Path
from unittest import mock

import pytest

from lakemart.sources import versions
from lakemart.sources.appends import AppendOnlyTable
from lakemart.sources.location import Location
from lakemart.sources.scratch import materialize, scratch_folder
from lakemart.sources.snapshots import IncompleteTableError, Snapshot
from lakemart.sources.versions import VersionedTable


@pytest.fixture
def load(spark):
    return spark.range(6).selectExpr("id", "id % 3 AS day")


def test_append_without_commit_marker_is_not_visible(lake, load):
    target = AppendOnlyTable(lake.root / "table", "day")
    target.append(load, "first")
    with mock.patch.object(Location, "create_json", side_effect=OSError), pytest.raises(
        OSError
    ):
        target.append(load, "second")
    assert target.read().count() == 6

    assert [target.append(load, "second") for _ in range(2)] == [6, 6]
    assert target.read().count() == 12


def test_partially_moved_load_is_recovered_on_next_read(lake, load):
    target = AppendOnlyTable(lake.root / "table", "day")
    original_move_to = Location.move_to

    def fail_on_second_partition(source, destination):
        if destination.name == "day=1":
            raise OSError
        original_move_to(source, destination)

    with mock.patch.object(
        Location, "move_to", fail_on_second_partition
    ), pytest.raises(OSError):
        target.append(load, "only")
    assert sorted(row.id for row in target.read().collect()) == list(range(6))
    target.append(load, "only")
    assert target.read().count() == 6


def test_move_is_idempotent(lake):
    source = lake.root / "a.json"
    target = lake.root / "b.json"
    source.create_json(1)
    for _ in range(2):
        source.move_to(target)
    with pytest.raises(OSError, match="Could not move"):
        source.move_to(lake.root / "c.json")
    with pytest.raises(FileExistsError):
        target.create_json(2)
    assert target.read_json() == 1


def test_reading_partially_written_snapshot_raises(lake, load):
    snapshot = Snapshot(lake.root / "table")
    with pytest.raises(FileNotFoundError):
        snapshot.read()
    with pytest.raises(Exception, match="stopped"):
        snapshot.write(load.selectExpr("if(id = 5, raise_error('stopped'), id) AS id"))
    with pytest.raises(IncompleteTableError):
        snapshot.read()
    assert snapshot.write(load).row_count == 6


def test_upsert_keeps_latest_row_per_key_and_compacts_versions(
    lake, table, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_EVERY", 3)
    target = VersionedTable(lake.root / "table", ("key",))
    folder_counts = []
    for step in range(1, 11):
        version = target.upsert(
            table("key int, value int", [(step % 4, step)]), step=step
        )
        folder_counts.append(len(version.folders))

    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert target.latest().progress == {"step": 10}
    assert dict(target.read().collect()) == {0: 8, 1: 9, 2: 10, 3: 7}
    assert dict(target.read(target.version(5)).collect()) == {0: 4, 1: 5, 2: 2, 3: 3}
    assert dict(target.changes(target.version(9)).collect()) == {1: 9}
    assert [int(folder.name[1:9]) for folder in target.superseded(keep=2)] == list(
        range(1, 9)
    )
    assert [int(folder.name[1:9]) for folder in target.superseded(keep=3)] == [
        1,
        2,
        4,
        5,
    ]


def test_transient_table_purges_deleted_keys_on_compaction(
    spark, lake, table, monkeypatch
):
    monkeypatch.setattr(versions, "FOLD_EVERY", 3)
    target = VersionedTable(lake.root / "table", ("key",), "is_open", transient=True)
    for key in range(1, 7):
        changes = [(key, True), (key - 2, False)]
        version = target.upsert(table("key int, is_open boolean", changes))

    (folder,) = version.folders
    assert spark.read.parquet((target.folder / folder).path).count() == 3
    assert dict(target.read().collect()) == {5: True, 6: True}
    assert dict(target.changes(version).collect()) == {4: False, 6: True}


def test_materialize_writes_under_checkpoint_dir(spark, load):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    data_file = Path(materialize(load).inputFiles()[0].removeprefix("file:"))
    assert data_file.is_relative_to(checkpoint_dir.removeprefix("file:"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "step")
