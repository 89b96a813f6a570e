"""Tests for staging intermediate results in the cluster's shared folder."""

from types import SimpleNamespace

import pytest

from shoptrail.sources.files import Folder
from shoptrail.sources.workspace import ScratchSpace, get_shared_folder, stage


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    cluster_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(cluster_session) == "hdfs:///shared"


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_staged_rows_are_read_from_shared_folder(spark):
    staged_df = stage(spark.range(5))
    assert staged_df.count() == 5
    shared_folder = Folder(spark, get_shared_folder(spark))
    assert all(
        shared_folder.overlaps(Folder(spark, file)) for file in staged_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_release_or_context_exit(spark):
    def is_stored(df):
        return all(Folder(spark, file).exists() for file in df.inputFiles())

    unscoped_df = stage(spark.range(1))
    with ScratchSpace() as scratch:
        first_df = scratch.stage(spark.range(2))
        second_df = scratch.stage(spark.range(3))
        scratch.release(first_df, unscoped_df)
        assert [is_stored(df) for df in (first_df, second_df, unscoped_df)] == [
            False,
            True,
            True,
        ]
    assert not is_stored(second_df)


def test_remove_temporary_rejects_folder_not_created_as_temporary(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_create_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()


def test_folders_with_a_common_prefix_do_not_overlap(spark, tmp_path):
    assert not Folder(spark, f"{tmp_path}/gold").overlaps(
        Folder(spark, f"{tmp_path}/gold2")
    )
