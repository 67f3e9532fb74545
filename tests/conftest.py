"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from skyledger import Lake
from skyledger.session import build_session
from tests import worlds

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """A session in neither UTC nor the home time zone, to expose any dependence on the session zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return worlds.write_landing_tables(
        tmp_path_factory.mktemp("messy"), worlds.make_messy_dataset()
    )


@pytest.fixture(scope="session")
def tidy_folder(tmp_path_factory) -> str:
    return worlds.write_landing_tables(
        tmp_path_factory.mktemp("tidy"), worlds.make_clean_dataset()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return worlds.write_landing_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
