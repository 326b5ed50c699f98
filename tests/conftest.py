"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from filingmill.operators import joins
from filingmill.session import local_session, settings
from filingmill.sources.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    session = local_session(
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset paths by name: one per scale factor, one with edge cases and one with empty tables."""
    paths = {
        scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    for name, tables in (("awkward", awkward_data.generate_tables()), ("empty", {})):
        paths[name] = awkward_data.write(tables, tmp_path_factory.mktemp(name))
    return paths


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-input code paths: disable broadcasts and partition coalescing, and lower the hot key threshold."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield
