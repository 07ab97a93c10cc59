"""Utilities for persisting intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit, octet_length, struct

from viewlytics.filesystem import Folder
from viewlytics.functions.numbers import total
from viewlytics.functions.text import named
from viewlytics.session import is_local, temporary_settings

BROADCAST_LIMIT_SETTING = "spark.viewlytics.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
FIELD_OVERHEAD_BYTES = 16

_created_scratch_dirs: set[str] = set()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="viewlytics-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = Folder(spark, get_shared_dir(spark)).create_temporary(
        f"viewlytics-{purpose}"
    )
    _created_scratch_dirs.add(scratch_dir)
    return scratch_dir


def discard_scratch(spark: SparkSession, folder: str) -> None:
    """Delete ``folder``, which must be under a :func:`create_scratch_dir` directory from this run."""
    parts = folder.split("/")
    parents = {"/".join(parts[:depth]) for depth in range(len(parts))}
    if ".." in parts or parents.isdisjoint(_created_scratch_dirs):
        raise PermissionError(f"{folder} is no scratch space of this run")
    Folder(spark, folder).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet to allow column pruning and predicate pushdown."""
    path = f"{create_scratch_dir(df.sparkSession, 'stage')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    # Identical plans share a cache entry, so make the plan unique to stop other jobs unpersisting it.
    cached_df = df.filter(lit(uuid.uuid4().hex).isNotNull())
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with temporary_settings(df.sparkSession, coalesce_settings):
        cached_df.persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action on the returned DataFrame."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *aliased_metrics), observation


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return checkpoint(observed_df), observation.get


def broadcast_limit(spark: SparkSession) -> int:
    """Return the library's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def weight(*columns: str) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``columns`` in bytes."""
    row_bytes = octet_length(struct(*map(named, columns)).cast("string"))
    return total(row_bytes + FIELD_OVERHEAD_BYTES * len(columns))


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join hint to a lookup table based on ``size_bytes``, as estimated by :func:`weight`.

    A table within the broadcast threshold is broadcast to avoid shuffling the other side. A larger
    table uses a sort-merge join over two plain shuffles, which lets adaptive query execution split
    a skewed key across tasks.
    """
    return df.hint(
        "broadcast" if size_bytes <= broadcast_limit(df.sparkSession) else "merge"
    )


def lookup_side(df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a many-to-one join and apply :func:`broadcast_if_small`."""
    checkpointed_df, metrics = checkpoint_with_metrics(df, size=weight(*df.columns))
    return broadcast_if_small(checkpointed_df, metrics["size"])
