"""Readers for the feed's seven tables, each stored as ``<name>.parquet`` (a single file or a folder)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickgauge.sources import files, schemas
from tickgauge.sources.topics import FolderTopic, ResponseLog

TICKS = "tick_messages"
STATS = "stats_messages"
ZSCORES = "zscore_messages"

SPREAD_SMALL_TABLES_SETTING = "spark.tickgauge.spreadSmallTables"
# Spark assigns each scan task at least 4 MiB, which takes seconds to decode for compressed JSON. Below
# _MIN_REPARTITION_BYTES, decoding is faster than the shuffle needed to parallelize it.
_MIN_SCAN_BYTES = 4 << 20
_MIN_REPARTITION_BYTES = 512 << 10


@dataclass(frozen=True)
class Dataset:
    """The input tables under ``folder``, read with explicit schemas."""

    spark: SparkSession
    folder: str

    def response_log(self) -> ResponseLog:
        """Return the poller response log."""
        path = self._path("ticker_responses")
        return ResponseLog(path, tasks=self._decoding_tasks(path))

    def topic(self, name: str) -> FolderTopic:
        """Return the named topic: ``TICKS``, ``STATS`` or ``ZSCORES``."""
        path = self._path(name)
        return FolderTopic(path, tasks=self._decoding_tasks(path))

    def messages(self, name: str) -> DataFrame:
        """Read a topic's messages, ready for decoding."""
        return self.topic(name).read(self.spark)

    def envelopes(self, name: str) -> DataFrame:
        """Read a topic's messages as stored, for queries that do not decode the payloads."""
        return self._read(name, schemas.MESSAGE_SCHEMA)

    def archive(self) -> DataFrame:
        """Read the archive of typed ticks."""
        return self._read("tick_history", schemas.ARCHIVED_TICK_SCHEMA)

    def score_store(self) -> DataFrame:
        """Read the stored z-score documents."""
        return self._read("zscore_store", schemas.STORED_SCORE_SCHEMA)

    def verdicts(self) -> DataFrame:
        """Read the manual review verdicts for archived ticks."""
        return self._read("tick_reviews", schemas.VERDICT_SCHEMA)

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _decoding_tasks(self, path: str) -> int | None:
        """Return one task per core if a small table is worth repartitioning, or None to skip the shuffle."""
        if self.spark.conf.get(SPREAD_SMALL_TABLES_SETTING, "true").lower() != "true":
            return None
        num_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = files.size_in_bytes(self.spark, path)
        return (
            num_cores
            if _MIN_REPARTITION_BYTES < size_bytes < num_cores * _MIN_SCAN_BYTES / 2
            else None
        )
