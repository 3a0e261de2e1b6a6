"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_export import write_edge_case_export
from tests.support.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample exports sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample exports",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small export with nulls, ties, duplicates and malformed values; return its path."""
    export_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_export(export_dir)
    return str(export_dir)


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)
