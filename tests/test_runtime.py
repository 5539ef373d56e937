"""Test scratch paths, checkpointing and concurrent actions."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartmill.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    checkpoint_dataframe,
    new_scratch_path,
    ensure_checkpoint_folder,
)


def test_scratch_paths_are_unique_and_under_checkpoint_folder(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second
    assert first.startswith(f"file:{spark.conf.get(CHECKPOINT_SETTING)}/")


def test_checkpoints_use_folder_from_session_config(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert list(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*/rdd-*"))
    assert not list(tmp_path.glob("*/rdd-*"))


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_actions_finish_when_one_fails(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: finished.append(time.sleep(0.1))]
        )
    assert finished
