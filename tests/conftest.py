from __future__ import annotations

import os
from functools import cache

import pytest

from courtcast.session import SINGLE_MACHINE_SETTINGS, build_session
from tests.support.frames import DuckDbRunner, write_tables
from tests.support.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **SINGLE_MACHINE_SETTINGS,
        "spark.sql.crossJoin.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    error_message = (
        "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    )
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(error_message, pytrace=False)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql_over():
    """Return a cached factory that creates a `DuckDbRunner` for a folder of tables."""
    return cache(DuckDbRunner)
