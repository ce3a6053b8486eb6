"""Shared fixtures: one local Spark session and the folders of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy with nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

from verdant.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="verdant-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def table_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_root() -> str:
    return table_root("sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return table_root("odd")
