import os
from pathlib import Path

import pytest

from orgpulse.session import local_session
from tests.support.messy import generate_messy_tables
from tests.support.rows import write_sources


@pytest.fixture(scope="session")
def spark():
    session = local_session(os.cpu_count(), {"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_sources(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_sources(data_dir) -> str:
    """Source directory with enough organizations to test estimates and models."""
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy_sources(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_sources(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to exercise the shuffle join code paths."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
