import os
from contextlib import chdir
from pathlib import Path

import pytest

from basketcast.session import build_session
from tests.odd_rows import add_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repository so workers cannot import the package, as on a cluster.
    with chdir(scratch_dir):
        session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the dataset with 1,000 training sessions."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to the dataset with 10,000 training sessions, enough to evaluate a model."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Path to a copy of the small dataset with handcrafted edge-case rows added to each table."""
    folder = tmp_path_factory.mktemp("odd")
    add_edge_case_rows(Path(small_dir), folder)
    return str(folder)


def _test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)
