import os

import pytest

from tallyhouse.runtime.session import build_session
from tallyhouse.sources.datasets import SCHEMAS
from tallyhouse.sources.tables import open_database
from tests.awkward import build_edge_case_datasets
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in build_edge_case_datasets().items():
        write_dataset(directory, name, rows[::2])
        write_dataset(directory, name, rows[1::2])
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_dataset(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets, which every job must handle."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def database(spark, tmp_path):
    return open_database(spark, str(tmp_path / "lake"))
