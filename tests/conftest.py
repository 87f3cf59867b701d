"""Spark session and data directory fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from kithgraph import settings
from kithgraph.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables

# Thresholds low enough that a few rows trigger every plan meant for skewed or large data.
TIGHT_LIMITS = {
    settings.HUB_SIZE: 6,
    settings.HUB_PAIRS: 0,
    settings.GATHER_SIZE: 200,
    settings.GROUP_ROWS: 3,
    settings.CHUNK_SIZE: 4,
    settings.BROADCAST_ROWS: 5,
    settings.PAIR_BROADCAST_ROWS: 5,
    settings.SHARD_BYTES: 2_000,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with low thresholds, few partitions and a time zone with a March DST change."""
    session = spark.newSession()
    for limit, value in TIGHT_LIMITS.items():
        session.conf.set(limit.key, value)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def pool():
    """Yield a thread pool to run small queries concurrently, as they mostly wait on Spark's scheduler."""
    executor = ThreadPoolExecutor(max_workers=8)
    yield executor
    executor.shutdown(cancel_futures=True)
