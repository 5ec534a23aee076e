"""Spark runtime helpers for session setup, shared scratch storage and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelflow.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"
_MAX_CONCURRENT_JOBS = 8
_BROADCAST_BYTES = 10 * 2**20
_MIN_SPLIT_BYTES = 4 * 2**20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions come from ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    if not (spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()):
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="panelflow-"))
    return (spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()).rstrip(
        "/"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def durable(
    df: DataFrame,
    read_session: SparkSession | None = None,
    within: Folder | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory and read it back for reuse.

    Unlike a cache, the files survive executor loss. Unlike a checkpoint, they support column
    pruning and give the planner accurate size statistics for later broadcast decisions.
    They are read with `read_session`, which defaults to the DataFrame's own session, and deleted
    on application exit. If `within` is given, they are written under it and also deleted with it.
    """
    spark = read_session or df.sparkSession
    temp_dir = (within or Folder(spark, get_shared_folder(spark))).temporary_child()
    df.write.parquet(temp_dir.path, mode="append")
    return spark.read.schema(df.schema).parquet(temp_dir.path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a plain scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a stored table's files are small; otherwise let Spark plan the join.

    Use this for join keys that may be skewed, such as a file, year or batch. A shuffle would put
    all rows for a hot key in one partition, which adaptive query execution then has to split.
    """
    return df.hint("broadcast") if estimate_size_bytes(df) <= _BROADCAST_BYTES else df


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return True if the estimated size is within the session's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_parallelism(spark: SparkSession) -> int:
    """Return the default parallelism, or the configured shuffle partition count if larger."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition by `keys` across all cores before compute-intensive work.

    Adaptive query execution sizes partitions by bytes, so it would otherwise run thousands of
    model fits in a single task.
    """
    return df.repartition(get_parallelism(df.sparkSession), *keys)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it is too small for one input split per core."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * _MIN_SPLIT_BYTES
        else df
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
