from __future__ import annotations

import os
from pathlib import Path

import pytest

from cartmill.runtime import build_session
from cartmill.sources.lake import Lake
from tests.support.made_up import generate_dirty_tables, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with cross joins disabled and a daylight saving time zone, to expose time zone dependencies."""
    session = build_session(
        "cartmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared folder")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_dir", "rough_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
