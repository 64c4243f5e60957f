"""Versioned commit records that publish all outputs of a run atomically.

A run writes its data to new folders, then publishes one small JSON record that references them.
Readers use the latest record, so partial output from an interrupted run is never visible.
"""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import SparkSession

from visitodds.errors import StoredTableError
from visitodds.sources import files


def unique_version_folder(name: str, version: int) -> str:
    """Return a relative folder path that is unique to this attempt at writing the version."""
    return f"{name}/v{version:06d}-{uuid.uuid4().hex[:8]}"


def latest_commit(spark: SparkSession, root: str) -> dict[str, Any] | None:
    """Return the latest commit record under ``root``, or None if there are no commits."""
    commit_files = [
        name
        for name in files.list_child_names(spark, f"{root}/commits")
        if name.endswith(".json")
    ]
    return (
        files.read_json(spark, f"{root}/commits/{commit_files[-1]}")
        if commit_files
        else None
    )


def publish_commit(spark: SparkSession, root: str, record: dict[str, Any]) -> None:
    """Publish a commit record under its ``version``, failing if another run has already committed that version."""
    if not files.publish_json(
        spark, f"{root}/commits/{record['version']:010d}.json", record
    ):
        raise StoredTableError(
            f"Another run has committed version {record['version']} of {root}; run again."
        )
