"""Test storage of intermediate results and restoration of the caller's session config."""

from types import SimpleNamespace

import pytest

from matinee.filesystem import glob_paths
from matinee.runtime import (
    SHARED_FOLDER_KEY,
    materialize,
    scratch_scope,
    session_settings,
    get_shared_folder,
)


def test_materialize_writes_to_configured_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    assert files and all(spark.conf.get(SHARED_FOLDER_KEY) in file for file in files)


def test_missing_shared_folder_raises_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
        assert glob_paths(spark, scoped_file)
    assert glob_paths(spark, unscoped_file) and not glob_paths(spark, scoped_file)


def test_session_settings_are_restored_after_error(spark):
    original_conf = spark.conf.getAll
    overrides = {
        "spark.sql.shuffle.partitions": 17,
        "spark.sql.adaptive.enabled": False,
    }
    with pytest.raises(InterruptedError), session_settings(spark, overrides):
        raise InterruptedError
    assert spark.conf.getAll == original_conf
