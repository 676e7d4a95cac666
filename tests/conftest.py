from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from loadbay import Warehouse
from loadbay.frames import create_small_dataframe
from loadbay.tables import parquet_table

settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    database=None,
    max_examples=6,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # This zone has a DST transition on 8 March 2026, within the test data's range. It must not affect results.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark):
    return Warehouse.sandbox(spark)


@pytest.fixture
def new_run():
    """`new_run()` simulates a new run, so all existing files are treated as written by an earlier one."""
    return parquet_table._written_by_this_process.clear


@pytest.fixture(scope="session")
def frame(spark):
    """`frame(schema, *rows)` creates a DataFrame."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """`configure(overrides)` overrides the Spark session config until the test ends."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])
