"""Tests for table publishing, compaction, pinning and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from girolake.lake import store as table_store
from girolake.lake.files import Location
from girolake.lake.scratch import (
    checkpoint_to_parquet,
    get_checkpoint_dir,
    temporary_copies,
)
from girolake.lake.store import TableStore


def pairs(spark, **values: int):
    rows = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(f"SELECT * FROM VALUES {rows} AS pairs(key, value)")


def content(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_table_is_visible_to_readers_only_after_publish(spark, tmp_path):
    root = str(tmp_path / "with space")
    store = TableStore(spark, root)
    first_version = store.write("numbers", pairs(spark, a=1))
    store.publish(first_version, step=1)
    second_version = store.write("numbers", pairs(spark, b=2))

    reader = TableStore(spark, root)
    assert (content(reader.read("numbers")), reader.notes) == ({"a": 1}, {"step": 1})

    store.publish(second_version)
    assert content(TableStore(spark, root).read("numbers")) == {"b": 2}
    assert content(reader.read("numbers")) == {"a": 1}
    assert store.unused_folders() == [f"{root}/{first_version.folders[0]}"]


def test_conflicting_publish_is_rejected(spark, tmp_path):
    writer_a = TableStore(spark, str(tmp_path))
    writer_b = TableStore(spark, str(tmp_path))
    writer_a.publish(by="one")
    with pytest.raises(FileExistsError):
        writer_b.publish(by="other")


def test_compaction_merges_appended_folders_by_tier(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "FOLDERS_PER_MERGE", 2)
    store = TableStore(spark, str(tmp_path))
    folder_counts = []
    for i, key in enumerate("abcde"):
        store.publish(store.appended(store.write("numbers", pairs(spark, **{key: i}))))
        store.compact()
        folder_counts.append(len(store.tables["numbers"].folders))
    assert folder_counts == [1, 1, 2, 1, 2]
    assert content(store.read("numbers")) == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 4}


def test_pinned_tables_stay_readable_and_in_use(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.publish(store.write("numbers", pairs(spark, a=1)))
    store.publish(store.write("numbers", pairs(spark, b=2)), **store.pin("audit"))
    assert content(store.pinned("audit").read("numbers")) == {"a": 1}
    assert not store.unused_folders()
    store.publish(**store.unpin("audit"))
    assert len(store.unused_folders()) == 1


def test_context_exit_deletes_only_its_own_temporary_checkpoints(spark):
    outer_df = checkpoint_to_parquet(pairs(spark, a=1))
    with temporary_copies():
        [temp_file, *_] = checkpoint_to_parquet(outer_df).inputFiles()
        assert Location(spark, temp_file).exists()
        retained_df = checkpoint_to_parquet(outer_df, lasting=True)
    assert not Location(spark, temp_file).exists()
    assert content(outer_df) == content(retained_df) == {"a": 1}


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
