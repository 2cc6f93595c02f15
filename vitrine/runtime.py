"""Spark session configuration, shared working directories and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import fields
from functools import wraps
from typing import Any, Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
SESSION_DEFAULTS = [
    # Split skewed join partitions at a lower threshold, even if that adds a shuffle.
    {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
    {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m"},
    # Rows with a hot key compress well, so partition size in bytes understates the skew.
    {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"},
    # Spark's size estimates count a vector as a single element, so trust them only for tiny tables. Larger
    # tables are broadcast only after AQE has measured their shuffle size.
    {
        "spark.sql.autoBroadcastJoinThreshold": "4m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    },
    # Python workers copy each Arrow batch several times, and 10,000 high-dimensional vectors make a large batch.
    {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"},
    # Streaming state grows with the number of IDs and edges, so keep it on disk rather than on the heap.
    {
        f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    },
    # JSON with duplicate keys is still well formed; the last value wins.
    {"spark.sql.variant.allowDuplicateKeys": "true"},
]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession, *extra_groups: dict[str, str]) -> SparkSession:
    """Apply the config groups the operators are tuned for, skipping any group that has a key already set."""
    config_groups = [*SESSION_DEFAULTS, *extra_groups]
    if _is_local(spark):
        config_groups.append(
            {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        )
    for group in config_groups:
        if all(spark.conf.get(key, None) is None for key in group):
            for key, value in group.items():
                spark.conf.set(key, value)
    return spark


def job(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job entry point to configure its Spark session. Readers and operators never configure the session."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        return function(configure(spark), *args, **kwargs)

    return wrapper


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="vitrine-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, for reuse or to truncate a growing lineage.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them until the driver runs garbage
    collection, so iterative jobs would accumulate them on disk.
    """
    get_shared_root(rows.sparkSession)
    # Use a separate query plan so that no other DataFrame depends on its shuffles.
    isolated = rows.select("*")
    checkpointed = isolated.checkpoint()
    isolated._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return checkpointed


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *aggregates)), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    checkpointed, metrics = materialize_with_metrics(rows, count=count("*"))
    return checkpointed, metrics["count"]


class BroadcastDataclass(Generic[T]):
    """A broadcast dataclass. Only its fields are pickled, because executors may not be able to import its class."""

    def __init__(self, spark: SparkSession, instance: T):
        values = {
            field.name: getattr(instance, field.name) for field in fields(instance)
        }
        self._kind = type(instance)
        self._fields = spark.sparkContext.broadcast(values)

    @property
    def value(self) -> T:
        """The instance, rebuilt from the broadcast fields on the driver or an executor."""
        return self._kind(**self._fields.value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)
