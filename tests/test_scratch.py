"""Tests for materializing intermediate results to shared storage and the broadcast size limit."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from tests.helpers import get_physical_plan
from viewlytics import scratch
from viewlytics.session import temporary_settings
from viewlytics.sinks.database import Database


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_local_scratch_dir_and_embedded_database_are_rejected_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(cluster_session)
    with pytest.raises(RuntimeError, match="JDBC URL"):
        Database.embedded(cluster_session)


@pytest.mark.parametrize(
    ("width", "join"), [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_side_is_broadcast_only_within_size_limit(spark, width, join):
    lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), width))
    with temporary_settings(spark, {scratch.BROADCAST_LIMIT_SETTING: "10000"}):
        assert join in get_physical_plan(
            spark.range(1000).join(scratch.lookup_side(lookup_df), "id")
        )


def test_hot_key_uses_skew_join_above_broadcast_limit(spark):
    settings = {
        scratch.BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    key = when(col("id") % 20 > 0, 0).otherwise(col("id")).alias("key")
    events = spark.range(0, 200_000, numPartitions=8).select(key, xxhash64("id"))
    with temporary_settings(spark, settings):
        joined = events.join(scratch.lookup_side(events.groupBy("key").count()), "key")
        assert len(joined.toArrow()) == 200_000
    assert "skew=true" in get_physical_plan(joined)
