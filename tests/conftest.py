import os
from pathlib import Path

import pytest

from scorebook.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(work_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(work_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides: dict[str, object]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings):
    """Disable partition coalescing and automatic broadcast joins so small inputs are planned like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
