from __future__ import annotations

import os
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.sources.store import Store
from playmart.sources.warehouse import Warehouse
from tests import rows


def pytest_addoption(parser):
    parser.addoption(
        "--all-datasets",
        action="store_true",
        help="compare every query with its SQL on sample data as well",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "2",
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return rows.write_dataset(
        tmp_path_factory.mktemp("awkward"), **rows.make_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def store(spark) -> Store:
    return Store.scratch(spark)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
