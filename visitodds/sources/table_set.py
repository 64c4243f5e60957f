"""Parquet tables that an incremental job updates in one transaction, reading and writing only the affected data."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from visitodds.errors import StoredTableError
from visitodds.functions.literals import is_one_of
from visitodds.operators.skew import is_small, row_salt, skew_join, source_bytes
from visitodds.session import set_default
from visitodds.sources import files
from visitodds.sources.commits import (
    unique_version_folder,
    latest_commit,
    publish_commit,
)
from visitodds.sources.workspace import scratch_scope

# When a table has more folders than this, its newest and smallest ones are compacted.
MAX_FOLDERS = 64

# Maximum number of IDs, and minimum table bytes per ID, for lookups through Parquet indexes. Larger
# changes fall back to a full scan and join.
MAX_LOOKUP_IDS = 32_768
BYTES_PER_LOOKUP = 64 << 10

# Tables with this column are sorted by it and written in small pages, so an ID lookup reads about one page per folder.
_SORT_COLUMN = "session_id"
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": 500,
    f"parquet.enable.dictionary#{_SORT_COLUMN}": False,
    f"parquet.bloom.filter.enabled#{_SORT_COLUMN}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
}

# Spark pushes individual IN values down to the page index only for lists up to this length.
_IDS_PER_LIST_SETTING = "spark.sql.parquet.pushdown.inFilterThreshold"
_IDS_PER_LIST = 256


class TableSet:
    """A snapshot of the tables under one root, as of the latest commit.

    Each write goes to a new folder and is visible to this instance immediately, but to other readers only after
    ``commit``. Existing files are immutable, so a run interrupted at any point can safely be retried.
    Different tables may be modified from different threads.

    Attributes:
        version: The number of commits so far.
        notes: Small job metadata values that persist across commits.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        record = latest_commit(spark, root) or {"version": 0, "notes": {}, "tables": {}}
        self.version: int = record["version"]
        self.notes: dict[str, Any] = record["notes"]
        self._tables: dict[str, dict[str, Any]] = record["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtered to the keys in the single-column DataFrame ``only``."""
        if name not in self:
            raise StoredTableError(f"There is no table '{name}' under {self.root}.")
        return self._current(name, self._tables[name]["folders"], only)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table. Like all write methods, returns the written rows read back from storage."""
        return self._write(name, df, key=None, keep_folders=False)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._write(name, df, key=None, keep_folders=True)

    def upsert(self, name: str, df: DataFrame, key: str) -> DataFrame:
        """Upsert rows, superseding all rows from earlier commits with the same non-null key."""
        return self._write(name, df, key, keep_folders=True)

    def commit(self, **notes: Any) -> None:
        """Atomically commit all changes made through this instance."""
        for name, table in list(self._tables.items()):
            if len(table["folders"]) > MAX_FOLDERS:
                self._merge_newest(name)
        record = {
            "version": self.version + 1,
            "notes": self.notes | notes,
            "tables": self._tables,
        }
        publish_commit(self.spark, self.root, record)
        self.version, self.notes = record["version"], record["notes"]

    def _merge_newest(self, name: str) -> None:
        """Compact from the oldest folder no larger than all later ones combined, which defers rewriting large ones."""
        key = self._tables[name]["key"]
        folders = self._tables[name]["folders"]
        sizes = [files.size(self.spark, f"{self.root}/{folder}") for folder in folders]
        start = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(sizes) - 2,
        )
        compacted_df = self._current(name, folders[start:])
        self._tables[name]["folders"] = folders[:start]
        self._write(name, compacted_df, key, keep_folders=True)

    def _write(
        self, name: str, df: DataFrame, key: str | None, keep_folders: bool
    ) -> DataFrame:
        folder = unique_version_folder(name, self.version + 1)
        versioned_df = _cluster_by_session_id(df).withColumn(
            "_version", lit(self.version + 1)
        )
        versioned_df.write.options(**_LOOKUP_PARQUET_OPTIONS).parquet(
            f"{self.root}/{folder}"
        )
        existing_folders = (
            self._tables[name]["folders"] if keep_folders and name in self else []
        )
        self._tables[name] = {
            "schema": versioned_df.schema.jsonValue(),
            "key": key,
            "folders": [*existing_folders, folder],
        }
        return self._scan(name, [folder]).drop("_version")

    def _current(
        self, name: str, folders: list[str], only: DataFrame | None = None
    ) -> DataFrame:
        """Read the given folders, dropping rows superseded by a later version among them (merge-on-read)."""
        df = self._scan(name, folders)
        key = self._tables[name]["key"]
        pushdown_filter = (
            None
            if only is None or is_small(df)
            else _build_pushdown_filter(only, source_bytes(df))
        )

        def filter_by_keys(stored_df: DataFrame) -> DataFrame:
            if pushdown_filter is not None:
                return stored_df.filter(pushdown_filter)
            return (
                stored_df
                if only is None
                else skew_join(stored_df, only, only.columns[0], "semi")
            )

        df = filter_by_keys(df)
        if key and len(folders) > 1:
            latest_versions_df = (
                filter_by_keys(self._scan(name, folders[1:]))
                .groupBy(key)
                .agg(F.max("_version").alias("_newest"))
            )
            df = skew_join(df, latest_versions_df, key, "left").filter(
                "_newest IS NULL OR _version = _newest"
            )
        return df.selectExpr(
            *StructType.fromJson(self._tables[name]["schema"]).names[:-1]
        )

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )


@contextmanager
def updating(spark: SparkSession, root: str) -> Iterator[TableSet]:
    """Yield the ``TableSet`` under ``root`` and commit it on success. Scratch tables are always cleaned up."""
    with scratch_scope(spark):
        tables = TableSet(spark, root)
        yield tables
        tables.commit()


def _cluster_by_session_id(df: DataFrame) -> DataFrame:
    """Cluster rows into sorted, disjoint session ID ranges. Salting lets a skewed ID span several files."""
    if _SORT_COLUMN not in df.columns:
        return df
    if not is_small(df):
        df = (
            df.withColumn("_salt", row_salt(df))
            .repartitionByRange(_SORT_COLUMN, "_salt")
            .drop("_salt")
        )
    return df.sortWithinPartitions(_SORT_COLUMN)


def _build_pushdown_filter(only: DataFrame, table_bytes: int) -> Column | None:
    """Build an ID predicate for Parquet statistics, Bloom filters and page indexes. Return None for too many IDs."""
    max_ids = min(MAX_LOOKUP_IDS, table_bytes // BYTES_PER_LOOKUP)
    ids = sorted(row[0] for row in only.dropna().take(max_ids + 1))
    if len(ids) > max_ids:
        return None
    set_default(only.sparkSession, _IDS_PER_LIST_SETTING, str(_IDS_PER_LIST))
    batches = (
        ids[start : start + _IDS_PER_LIST]
        for start in range(0, len(ids), _IDS_PER_LIST)
    )
    return functools.reduce(
        operator.or_,
        (is_one_of(only.columns[0], batch) for batch in batches),
        lit(False),
    )
