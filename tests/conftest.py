"""Shared fixtures for the Spark session, data directories and warehouses."""

import os
from pathlib import Path

import pytest

from ledgerline import Warehouse, build_session
from ledgerline.sources.tables import INPUT_TABLES
from tests.support import count_rows_by_value, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, which must not affect any result."""
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory of sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that writes input tables, runs a query and counts its rows by value."""

    def run_query(query, **tables):
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", rows, INPUT_TABLES[name])
        return count_rows_by_value(query(spark, str(tmp_path)))

    return run_query


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of the test."""
    original_conf = spark.conf.getAll

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and broadcasts so small inputs get large-input query plans."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.ledgerline.broadcastLimitBytes": "0",
        }
    )
