from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from paystrata.plans.lake import Lake
from paystrata.session import build_session
from paystrata.settings import Settings
from paystrata.sources.landing import LandingZone
from tests.awkward_data import write_edge_case_folder, write_empty_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", {"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    landing_dir = tmp_path / "drop zone [1]"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def open_lake(
    spark: SparkSession, tmp_path: Path, landing: Path
) -> Callable[..., Lake]:
    """Return a factory that reopens the test's lake, as a restarted job would, with optional settings overrides."""
    zone = LandingZone(str(landing), label="/landing")
    return lambda **overrides: Lake(
        spark,
        Settings(**{"root": str(tmp_path / "lake"), "landing": zone, **overrides}),
    )


@pytest.fixture
def lake(open_lake: Callable[..., Lake]) -> Lake:
    return open_lake()
