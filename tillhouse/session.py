"""Utilities for creating a Spark session and running independent actions concurrently."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs share most of their stages. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONFIG_LOCK = RLock()


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the default config; ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH in local mode. On a cluster, use --py-files."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[1])
    with _CONFIG_LOCK:
        paths = [
            path
            for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep)
            if path
        ]
        if sc.master.startswith("local") and root not in paths:
            sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def run_in_parallel(
    spark: SparkSession, action: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``action`` for each name concurrently, so that small tables don't leave the cluster idle.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Keep the block short, since it holds the config lock.
    """
    with _CONFIG_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@contextmanager
def persisted(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the block. Lineage is preserved, so executor loss is recoverable."""
    # Let AQE size the partitions of a cached DataFrame, which also sets its output file count.
    cache_config = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with unless_set(frames[0].sparkSession, cache_config):
        for df in frames:
            df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()
