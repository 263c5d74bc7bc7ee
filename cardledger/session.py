"""Session setup, the shared checkpoint directory, and helpers for running Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ROWS_PER_TASK = 40_000
IN_FILTER_PUSHDOWN_THRESHOLD = 250

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing each column's Python call site costs ten JVM round trips in every batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the jobs, which also run on any session in any time zone."""
    builder = SparkSession.builder.appName("cardledger")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_DEFAULTS | dict(settings or {})).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks for ``row_count`` rows, between 1 and ``parallelism``."""
    return max(1, min(parallelism(spark), row_count // ROWS_PER_TASK))


def repartition_small_scan(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a scan that would leave most cores idle, before expensive per-row work.

    ``key_cols`` uniquely identify a row. A scan with enough partitions is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *key_cols)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def apply_tuning_defaults(spark: SparkSession) -> None:
    """Apply performance tuning defaults without overriding user settings."""
    defaults = {
        # The JVM does not JIT-compile methods above this size, which the record parsers can reach.
        "spark.sql.codegen.hugeMethodLimit": 8000,
        # List a few years of chunks on the driver, and more in one wave of tasks, not one each.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": 200,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark),
        # Let Parquet skip pages by each value of an IN list, not just by its min and max.
        "spark.sql.parquet.pushdown.inFilterThreshold": IN_FILTER_PUSHDOWN_THRESHOLD,
        # Split skewed join partitions sooner, even if that adds a shuffle downstream.
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": True,
        # Let AQE coalesce shuffle partitions in cached plans too, so small batches use few tasks.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True,
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def unless_chosen(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing Parquet to the checkpoint directory, allowing column pruning."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Run ``materialize_parquet`` and count the rows in the same pass."""
    observation = Observation()
    materialized = materialize_parquet(
        rows.observe(observation, F.count("*").alias("rows")), prefix
    )
    return materialized, observation.get["rows"]


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_observe(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Checkpoint ``rows`` and compute an aggregate (row count by default) in the same pass."""
    observation = Observation()
    metric = F.count("*") if metric is None else metric
    checkpointed = checkpoint_df(rows.observe(observation, metric.alias("value")))
    return checkpointed, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first error."""
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
