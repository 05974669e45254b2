"""Tests for scratch storage, parallel actions and streaming sessions."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from starload.runtime import (
    parallel_map,
    run_in_parallel,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from starload.session import create_stream_session


def first_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_files_are_written_to_configured_checkpoint_dir(spark):
    assert first_file(materialize(spark.range(3))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_scratch_scope_deletes_only_its_own_files(spark):
    existing_file = first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = [
            first_file(df)
            for df in parallel_map(spark, materialize, [spark.range(3)] * 2)
        ]
        assert all(path.exists() for path in scoped_files)
    assert existing_file.exists() and not any(path.exists() for path in scoped_files)


def test_run_in_parallel_raises_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_stream_session_inherits_config_without_modifying_parent(huge):
    original_conf = huge.conf.getAll
    session = create_stream_session(huge, state_stores=7)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert session.conf.get("spark.sql.shuffle.partitions") == "7"
    assert create_stream_session(huge).conf.get("spark.sql.shuffle.partitions") == "4"
    assert huge.conf.getAll == original_conf
