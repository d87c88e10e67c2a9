"""Spark session setup and helpers that depend on the cluster configuration."""

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 << 20

# These settings only affect performance and housekeeping, never job results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every expression takes longer than many small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("shotlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shotlake-"))
    return sc.getCheckpointDir()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    return rows.checkpoint()


def choose_join_strategy(rows: DataFrame) -> str:
    """Return a join hint for a table of numeric and string columns: ``broadcast`` if small, else ``merge``."""
    string_sizes = (
        zeroifnull(octet_length(name))
        for name, data_type in rows.dtypes
        if data_type == "string"
    )
    row_bytes = sum(string_sizes, lit(8 + 8 * len(rows.columns)).cast("long"))
    return (
        "broadcast"
        if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES
        else "merge"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure one side of a join, then hint a broadcast join if small, else a sort-merge join.

    Without the hint, Spark only learns an aggregate's size after it has started shuffling the other side.
    """
    rows = checkpoint(rows)
    return rows.hint(choose_join_strategy(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for a multi-pass computation and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition rows that are expensive to decode if there are fewer input files than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    # Count the files in the JVM; ``rows.inputFiles()`` would fetch their names one by one.
    return (
        rows.repartition(parallelism, *partition_cols)
        if len(rows._jdf.inputFiles()) < parallelism
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so a small job does not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value with each task, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
