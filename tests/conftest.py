"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from platewatch.plans.refresh import refresh
from platewatch.session import start_session
from tests.feed_files import write_feeds
from tests.odd_feeds import write_minimal_feeds, write_mixed_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def set_conf(spark) -> Iterator:
    """Override Spark config for one test and restore it on teardown."""
    original_conf = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf) -> None:
    """Disable AQE partition coalescing so small tables use all shuffle partitions, as large ones do."""
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def feeds_dir(tmp_path_factory) -> str:
    """Input directory of realistic feeds mixed with edge-case rows."""
    return write_mixed_feeds(tmp_path_factory.mktemp("feeds"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Input directory of empty feeds."""
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory) -> str:
    """Input directory of minimal feeds with every nullable field set to null."""
    return write_minimal_feeds(tmp_path_factory.mktemp("blank"))


@pytest.fixture(scope="session")
def gold_dir(spark, feeds_dir, tmp_path_factory) -> str:
    """Directory of the ten gold tables built from ``feeds_dir``. Tests must treat it as read-only."""
    output_dir = str(tmp_path_factory.mktemp("gold"))
    refresh(spark, feeds_dir, str(tmp_path_factory.mktemp("staging")), output_dir)
    return output_dir
