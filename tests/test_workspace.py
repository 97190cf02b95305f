"""Tests for the storage and cleanup of intermediate results, and for temporary Spark config."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from weightbook import workspace
from weightbook.session import preferring


def test_scope_removes_only_scratch_dirs_created_inside_it(spark):
    unscoped_dir = Path(workspace.create_scratch_dir(spark, "outside"))
    with pytest.raises(KeyError), workspace.scope():
        scoped_dir = Path(workspace.create_scratch_dir(spark, "inside"))
        assert scoped_dir.exists()
        raise KeyError
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in uri
        for uri in materialized_df.inputFiles()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )


def test_preferred_config_is_reverted_and_never_overrides_user_config(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {user_set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "0")


def test_preferred_config_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(preferring(spark, {conf_key: "3"}))
        first_stack.close()
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key) == "0"
