import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from barlake import schemas

DAY = dt.date(2026, 3, 2)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("barlake-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows copy of the tables")
    return path


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up deliveries: each later one corrects part of the earlier; one bar lies outside its window."""
    def delivery(i, interval, start, end):
        return (i, interval, "range", DAY + dt.timedelta(start), DAY + dt.timedelta(end), ["QQA"],
                dt.datetime(2026, 4, i, 12))

    def bar(i, interval, day, close, hour=0, dividends=0.0, splits=0.0):
        start = dt.datetime.combine(DAY + dt.timedelta(day), dt.time(hour))
        return (i, "QQA", interval, start, 1.0, 1.0, 1.0, close, None, 5, dividends, splits)

    deliveries = spark.createDataFrame(
        [delivery(1, "1d", 0, 3), delivery(2, "1d", 2, 4), delivery(3, "60m", 0, 4), delivery(4, "1d", 4, 4)],
        schemas.DELIVERY_SCHEMA)
    feed = spark.createDataFrame(
        [bar(1, "1d", d, 10.0 + d) for d in (0, 1, 2, 3, 9)] + [bar(2, "1d", 2, 50.0), bar(2, "1d", 4, 52.0, splits=4.0)]
        + [bar(3, "60m", d, 20.0 + d, hour=11) for d in (0, 3)] + [bar(4, "1d", 4, 60.0, dividends=2.0)],
        schemas.FEED_SCHEMA)
    return feed, deliveries
