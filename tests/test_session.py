"""Tests for concurrent Spark actions and the shared scratch directory."""

from __future__ import annotations

from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from closebook.session import map_concurrently, run_concurrently
from closebook.sources.scratch import materialize, new_scratch_path, staged


def test_all_actions_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_actions_inherit_isolated_copies_of_local_properties(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)
    sc.setLocalProperty("test.inherited", "yes")

    def set_and_read_properties(name):
        sc.setLocalProperty("test.own", name)
        write_barrier.wait(timeout=60)
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    assert map_concurrently(spark, ["one", "other"], set_and_read_properties) == [
        ("yes", "one"),
        ("yes", "other"),
    ]


def test_staged_cleans_up_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialized_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with staged(materialized_df) as staged_df:
        assert (
            staged_df.count() == 3
            and len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        )
    assert (
        set(checkpoint_dir.iterdir()) == paths_before and materialized_df.count() == 3
    )


def mock_session_without_shared_folder(master):
    mock_attrs = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    return Mock(**mock_attrs, **{"sparkContext.master": master})


def test_scratch_path_falls_back_to_local_directory_only_in_local_mode():
    assert new_scratch_path(mock_session_without_shared_folder("local[2]")).startswith(
        "file:"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_session_without_shared_folder("yarn"))
