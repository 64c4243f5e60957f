"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from visitodds.errors import VisitOddsError
from visitodds.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCRATCH_DIR: ContextVar[str | None] = ContextVar("scratch folder", default=None)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return f"file://{tempfile.gettempdir()}"
    raise VisitOddsError(
        f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can read and write."
    )


@functools.cache
def _create_application_dir(application_id: str, shared_folder: str) -> str:
    return files.make_temporary_folder(
        SparkSession.active(), shared_folder, f"visitodds-{application_id}"
    )


def _get_application_dir(spark: SparkSession) -> str:
    return _create_application_dir(
        spark.sparkContext.applicationId, _get_shared_dir(spark)
    )


def _make_unique_path(folder: str, purpose: str) -> str:
    return f"{folder}/{purpose}-{uuid.uuid4().hex[:12]}"


def make_application_path(spark: SparkSession, purpose: str) -> str:
    """An unused path in this application's own folder under ``spark.checkpoint.dir``.

    The folder is removed when the application ends. Only in local mode may the setting be unset.
    """
    return _make_unique_path(_get_application_dir(spark), purpose)


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is cleaned up with the enclosing ``scratch_scope``, or else on application exit."""
    return _make_unique_path(_SCRATCH_DIR.get() or _get_application_dir(spark), purpose)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so that they don't accumulate in long-running jobs."""
    with files.temporary_folder(
        spark, _get_application_dir(spark), "scope"
    ) as scratch_dir:
        token = _SCRATCH_DIR.set(scratch_dir)
        try:
            yield
        finally:
            _SCRATCH_DIR.reset(token)


def enable_checkpoints(spark: SparkSession) -> None:
    """Set a checkpoint directory, if none is set, so that iterative MLlib algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(make_application_path(spark, "checkpoints"))


def write_table(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write rows as Parquet and return a DataFrame backed by the written files."""
    rows.write.mode(mode).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize rows to a scratch table, so that later passes skip recomputation and read only the columns they need."""
    return write_table(rows, make_scratch_path(rows.sparkSession, purpose))
