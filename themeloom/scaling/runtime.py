"""Cluster runtime utilities: shared storage, reliable checkpoints and concurrent actions."""

import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from contextvars import ContextVar
from types import ModuleType
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from themeloom.sources.folders import AtomicDirectory

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar(
    "scratch_lifetime", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="themeloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a Parquet table with accurate size statistics, deleted when the application ends.

    Use this instead of `materialize` in loops that self-join their state. A checkpoint inherits its plan's size
    estimate and every join multiplies estimates, so after a few iterations planning takes longer than execution.
    """
    spark = rows.sparkSession
    path = AtomicDirectory(spark, shared_folder(spark)).write_scratch(
        rows.write.parquet, _SCRATCH_SCOPE.get()
    )
    return spark.read.schema(rows.schema).parquet(path)


def scratch_result(compute_fn: Callable[[], DataFrame]) -> DataFrame:
    """Store the result of `compute_fn` as a scratch table, then delete the scratch tables it wrote in this thread.

    Any other DataFrame created by `compute_fn` must not be used afterwards.
    """
    with ExitStack() as cleanup_stack:
        token = _SCRATCH_SCOPE.set(cleanup_stack)
        try:
            result = compute_fn()
        finally:
            _SCRATCH_SCOPE.reset(token)
        return scratch_table(result)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, defaulting to one per core in local mode."""
    for conf_key in (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        "spark.sql.shuffle.partitions",
    ):
        if conf_value := spark.conf.get(conf_key, None):
            return int(conf_value)
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` before a step that fans out rows.

    The partition count is explicit because adaptive query execution (AQE) would otherwise coalesce
    partitions based on their size before the fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> tuple:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return tuple(future.result() for future in futures)


def pickle_module_by_value(module: ModuleType) -> None:
    """Pickle a module by value so executors do not need it installed. It must not import from this library."""
    cloudpickle.register_pickle_by_value(module)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
