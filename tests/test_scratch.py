from types import SimpleNamespace

import pytest

from tallyhouse.filesystem import FileSystem
from tallyhouse.scratch import (
    IterationCheckpointer,
    materialize_and_count,
    get_checkpoint_dir,
)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    df, count = materialize_and_count(spark.range(5))
    assert count == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in df.inputFiles()
    )


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.replace(spark.range(3))
    old_file = first_df.inputFiles()[0]
    assert checkpointer.replace(first_df.filter("id > 0")).count() == 2
    assert not FileSystem(spark, old_file).exists(old_file)


def test_release_skips_directories_not_created_by_current_run(spark, tmp_path):
    FileSystem(spark, str(tmp_path)).release(str(tmp_path))
    assert tmp_path.exists()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
