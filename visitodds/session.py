"""Helpers for creating a Spark session and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_PARALLEL_JOBS = "spark.visitodds.parallelJobs"
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with adaptive query execution enabled. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("visitodds").config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Limit generated method size to allow JIT compilation, unless the session already sets a limit.

    Whole-stage codegen fuses the join, features and scoring into one Java method. The JVM does not JIT-compile
    methods over 8000 bytes, which slows down scoring and parsing. This setting does not affect results.
    """
    set_default(spark, _METHOD_LIMIT, "8000")
    return spark


def set_default(spark: SparkSession, key: str, value: str) -> None:
    """Set a Spark config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run callables that submit Spark jobs concurrently and return their results in order.

    Overlapping jobs keeps executors busy while one job's last tasks finish.
    Job groups and tags are inherited, so cancelling the caller also cancels these jobs.
    ``spark.visitodds.parallelJobs`` sets the maximum concurrency.
    """
    with ThreadPoolExecutor(int(spark.conf.get(_PARALLEL_JOBS, "8"))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]
