import pytest

from viewlytics.session import temporary_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts so that every operator uses its large-corpus code path."""
    broadcast_limits = {
        "spark.viewlytics.broadcastLimitBytes": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, broadcast_limits):
        yield
