from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tests import fake_api
from tests.awkward_tables import EdgeCaseTableGenerator, write_tables
from tideweir import Dataset, build_session

# Each Hypothesis example runs at least one Spark job, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

cloudpickle.register_pickle_by_value(fake_api)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.buffer.pageSize": "2m",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def dataset(spark, tmp_path) -> Dataset:
    return Dataset(spark, str(tmp_path))


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator(seed=1).rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
