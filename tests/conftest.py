"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from given_tables import duck_views


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="touchline-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("touchline-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", checkpoint)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_small():
    return duck_views("sf0.01")


@pytest.fixture(scope="session")
def duck_odd():
    return duck_views("odd")
