"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import builders
from txnrisk.operators.running import SKEW_THRESHOLD_SETTING
from txnrisk.session import build_session
from txnrisk.sources.output import OutputFolder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-data code paths on small inputs: multiple partitions, skewed keys and shuffle joins."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(SKEW_THRESHOLD_SETTING, 25)


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    static_tables = ("candidate_rules", "tree_nodes", "feature_catalog")
    tables = {
        name: rows if name in static_tables else []
        for name, rows in builders.make_edge_case_tables().items()
    }
    return builders.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))
