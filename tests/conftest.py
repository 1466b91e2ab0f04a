"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablelens.operators import ordered
from tablelens.session import build_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.log.level": "OFF",
        "spark.ui.showConsoleProgress": "false",
        # This zone has a DST transition on 9 March 2025, which must not affect TIMESTAMP_NTZ values.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny query plans, which is faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(os.cpu_count(), spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of representative sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Create a directory of small tables consisting mostly of edge cases."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Create a directory in which every table except ``export_files`` is empty."""
    tables = {
        name: rows if name == "export_files" else []
        for name, rows in odd_tables.rows().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Lower ``MAX_BLOCK_ROWS`` so normal-sized groups exceed the single-task limit."""
    monkeypatch.setattr(ordered, "MAX_BLOCK_ROWS", 24)
