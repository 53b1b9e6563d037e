"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from pollwright.session import create_session_builder
from tests.odd_tables import build_tables
from tests.support import append_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    session = (
        create_session_builder("pollwright-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(spark_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(spark_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={spark_dir}")
        .config("spark.ui.showConsoleProgress", "false")
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return build_tables(seed=7)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.items():
        append_table_file(data_dir, name, rows[::2])
        append_table_file(data_dir, name, rows[1::2])
    return str(data_dir)
