"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgauge.session import is_local, overridden
from tickgauge.sources.files import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS_SETTING = "spark.tickgauge.maxBroadcastRows"
_DEFAULT_MAX_BROADCAST_ROWS = 200_000

_WRITE_SETTINGS = {
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared folder."""
    return (
        f"{_get_shared_root(spark).rstrip('/')}/tickgauge-{purpose}-{uuid.uuid4().hex}"
    )


def materialize(
    rows: DataFrame, purpose: str, read_as: StructType | None = None
) -> DataFrame:
    """Write ``rows`` to a Parquet table in the shared folder and read it back.

    This truncates the lineage and, unlike caching, survives executor loss. The table is dropped when the
    application exits. ``read_as`` overrides the read schema and must have the same physical layout.
    """
    return Scratch().materialize(rows, purpose, read_as)


class Scratch:
    """Tracks a computation's intermediate tables and, when used as a context manager, drops them on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.drop(*self._folders)

    def materialize(
        self, rows: DataFrame, purpose: str, read_as: StructType | None = None
    ) -> DataFrame:
        """Write a table like the module-level ``materialize``, and track it so it can be dropped early."""
        spark = rows.sparkSession
        folder = new_scratch_path(spark, purpose)
        with overridden(spark, _WRITE_SETTINGS):
            rows.write.mode("errorifexists").parquet(folder, compression="zstd")
        filesystem, fs_path = hadoop_path(spark, folder)
        filesystem.deleteOnExit(fs_path)
        table = spark.read.schema(read_as or rows.schema).parquet(folder)
        self._folders[table] = folder
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given tables from this scratch space."""
        for table in tables:
            filesystem, fs_path = hadoop_path(
                table.sparkSession, self._folders.pop(table)
            )
            filesystem.delete(fs_path, True)
            filesystem.cancelDeleteOnExit(fs_path)

    def drop_all_but(self, *tables_to_keep: DataFrame) -> None:
        """Delete all tracked tables except ``tables_to_keep``."""
        self.drop(*self._folders.keys() - set(tables_to_keep))

    def keep(self, table: DataFrame) -> DataFrame:
        """Stop tracking ``table`` so it is retained until the application exits."""
        del self._folders[table]
        return table


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the row count is within the broadcast limit. Assumes a materialized table with narrow rows."""
    max_rows = int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return table.count() <= max_rows


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes ``is_broadcastable``; otherwise leave it to a shuffle join."""
    return F.broadcast(table) if is_broadcastable(table) else table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the actions inside the block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_root(spark: SparkSession) -> str:
    configured_root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_root:
        return configured_root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    return _get_local_root(spark)


@cache
def _get_local_root(spark: SparkSession) -> str:
    folder = tempfile.mkdtemp(prefix="tickgauge-")
    filesystem, fs_path = hadoop_path(spark, folder)
    filesystem.deleteOnExit(fs_path)
    return folder
