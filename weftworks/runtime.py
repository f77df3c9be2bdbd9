"""Spark session setup and materialization of intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weftworks.sources.filesystem import HadoopPath

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SUFFICIENT_SPLITS_PER_CORE = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One job generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing Python call sites makes building column expressions several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, get_task_count(spark))
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not configured_dir and not _is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="weftworks-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a shared temporary directory that is deleted when the application exits."""
    path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    HadoopPath(spark, path).make_temporary_folder()
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory to avoid recomputing it on reuse."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def measured(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet so that Spark has accurate size statistics.

    Use this instead of :func:`materialize` for the lookup side of a join. Spark broadcasts it if
    it is below the broadcast threshold, and otherwise shuffles both sides and splits skewed keys.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the target task count for a CPU-bound stage, regardless of input size."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))


def repartition_small_scan(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan across all cores only if it would leave at least half of them idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if cores / 2 < splits < cores * _SUFFICIENT_SPLITS_PER_CORE:
        # Count non-empty splits: a Parquet row group is read by one split even if it spans several.
        splits = df.select(F.spark_partition_id()).distinct().count()
    return df.repartition(cores, *unique_key) if splits <= cores / 2 else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
