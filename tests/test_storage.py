"""Tests for the consistency of files and stored tables after failures, retries and compaction."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbline.runtime import get_shared_folder
from kerbline.sinks import store as stores
from kerbline.sinks.store import Store
from kerbline.storage import Folder, RunOwnedFolder
from tests.support import read_tree, settings


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int")


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()))


def test_interrupted_write_leaves_existing_file_intact(spark, tmp_path):
    folder = Folder(str(tmp_path))
    folder.write("a/b.gz", b"whole")
    with pytest.raises(KeyboardInterrupt), folder.create("a/b.gz") as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert read_tree(tmp_path) == {"a/b.gz": b"whole"}


@pytest.mark.parametrize("name", ["../other", "/other", "a/../../other"])
def test_remove_folder_rejects_paths_outside_root(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not inside"):
        RunOwnedFolder(str(tmp_path)).remove_folder(name)


def test_concurrent_exclusive_create_fails_for_later_writer(spark, tmp_path):
    folder = Folder(str(tmp_path))
    with pytest.raises(FileExistsError), folder.create(
        "commit", replace=False
    ) as stream:
        stream.write(b"later")
        folder.write("commit", b"sooner", replace=False)
    assert read_tree(tmp_path) == {"commit": b"sooner"}


def test_path_without_scheme_resolves_to_default_file_system(spark):
    with settings(spark.active(), {"fs.defaultFS": "hdfs://cluster.invalid/"}):
        locations = [
            Folder(path).location for path in ("/data/logs/", "logs", "file:/mnt/logs")
        ]
    home = f"hdfs://cluster.invalid/user/{spark.sparkContext.sparkUser()}"
    assert locations == [
        "hdfs://cluster.invalid/data/logs",
        f"{home}/logs",
        "file:/mnt/logs",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_preserves_other_keys_and_can_delete_a_key(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit():
        store.replace(
            "t", pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)), ["key"]
        )
    with store.commit():
        store.replace(
            "t", pairs(spark, ("a", 5)), ["key"], pairs(spark, ("a", 0), ("b", 0))
        )
    assert collect_sorted_rows(store.read("t")) == [("a", 5), ("c", 4)]

    store.compact()
    assert collect_sorted_rows(store.last_change("t")) == [("a", 5), ("c", 4)]
    with store.commit():
        store.replace("t", pairs(spark, ("c", 6)), ["key"])
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read("t")) == [
        ("a", 5),
        ("c", 6),
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.commit(batch_id=0):
        store.append("t", pairs(spark, ("a", 1)))
    with pytest.raises(KeyboardInterrupt), store.commit(batch_id=1):
        store.append("t", pairs(spark, ("b", 2)))
        store.append("other", pairs(spark, ("b", 2)))
        raise KeyboardInterrupt
    for reader in (store, Store(spark, str(tmp_path))):
        assert collect_sorted_rows(reader.read("t")) == [("a", 1)]
        assert (reader.has("other"), reader.has_batch(0), reader.has_batch(1)) == (
            False,
            True,
            False,
        )


def test_sequential_commits_succeed_and_concurrent_commits_conflict(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    for i, store in enumerate((first_writer, second_writer)):
        with store.commit():
            store.append("t", pairs(spark, ("in turn", i)))
    with pytest.raises(RuntimeError, match="another job"), second_writer.commit():
        second_writer.append("t", pairs(spark, ("overtaken", 2)))
        with first_writer.commit():
            first_writer.append("t", pairs(spark, ("sooner", 3)))
    assert collect_sorted_rows(second_writer.read("t")) == [
        ("in turn", 0),
        ("in turn", 1),
        ("sooner", 3),
    ]


def test_lookup_skips_files_from_other_zones(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    zone = F.ascii("key")
    with store.commit():
        appended_dfs = [
            store.append("t", pairs(spark, row), zone)
            for row in (("a", 1), ("b", 2), ("a", 3))
        ]
    result_df = store.lookup("t", pairs(spark, ("a", 0)).select("key"), zone)
    assert collect_sorted_rows(result_df) == [("a", 1), ("a", 3)]
    assert not set(result_df.inputFiles()) & set(appended_dfs[1].inputFiles())


def test_compaction_bounds_folders_read_across_many_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "FOLD", 3)
    store = Store(spark, str(tmp_path))
    zone = F.col("day")
    expected = {}

    def make_days_df(*days):
        return spark.sql(f"SELECT explode(array({', '.join(map(str, days))})) AS day")

    def count_input_folders(df):
        return len({path.rpartition("/")[0] for path in df.inputFiles()})

    for batch in range(30):
        # Each batch upserts its own day and the previous one. Every fourth batch also deletes an earlier day.
        deleted_day = batch - 3 * (batch % 4 == 0)
        with store.commit():
            updates_df = make_days_df(batch - 1, batch).withColumn(
                "value", F.lit(batch)
            )
            store.replace(
                "t",
                updates_df,
                ["day"],
                make_days_df(deleted_day, batch - 1, batch),
                zone,
            )
        expected.pop(deleted_day, None)
        expected |= {batch - 1: batch, batch: batch}
        assert count_input_folders(store.lookup("t", make_days_df(batch), zone)) == 1
        assert count_input_folders(store.read("t")) <= 2 * 7
    assert collect_sorted_rows(Store(spark, str(tmp_path)).read("t")) == sorted(
        expected.items()
    )
    assert collect_sorted_rows(store.lookup("t", make_days_df(4, 5, 6, 25), zone)) == [
        (4, 5),
        (6, 7),
    ]
