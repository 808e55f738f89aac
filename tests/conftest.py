from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession
from rxforge.session import build_session
from tests import awkward
from tests.support import get_sample_data_dir, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest set of sample tables."""
    return get_sample_data_dir()


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Directory of sample tables large enough for model training."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small source tables with nulls, duplicates, ties, hot keys and unusual text."""
    folder = tmp_path_factory.mktemp("awkward")
    for dataset, rows in awkward.sources():
        write_source(folder, dataset, rows)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory with an empty table for every source."""
    folder = tmp_path_factory.mktemp("empty")
    for dataset, _ in awkward.sources():
        write_source(folder, dataset, [])
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Source directory, parametrized over the realistic and edge-case datasets."""
    return request.getfixturevalue(request.param)
