"""Start streaming queries and configure their checkpoints, triggers, starting offsets and state stores."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickgauge.operators.codec import TIMESTAMP_FORMAT_MILLIS, encode, payload_text
from tickgauge.session import is_local, overridden
from tickgauge.sources import files
from tickgauge.sources.topics import FolderSource, KafkaTopic, Topic
from tickgauge.streaming.metrics import build_batch_report

Source = FolderSource | KafkaTopic

_log = logging.getLogger(__name__)

_BACKLOG_SKIPPED_MARKER = "backlog-skipped"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# In local mode, state stays on the heap if the sources total at most this many bytes. Larger inputs and all cluster
# jobs use RocksDB with changelog checkpointing.
HEAP_STATE_BYTES_SETTING = "spark.tickgauge.heapStateInputBytes"
_DEFAULT_HEAP_STATE_BYTES = 256 << 20
_LARGE_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Hadoop's local file system already provides atomic renames and checksums. Duplicating either in Spark
# spawns several processes per state file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Run:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: Dedicated checkpoint directory on shared storage. Reusing it resumes the job.
        drain: Process the available data, then stop. Starting the job blocks until it finishes.
        interval: Trigger interval, such as ``5 seconds``. By default, micro-batches run back to back.
        lateness: Allowed lateness in seconds, relative to the latest event time.
        console: Also print the published messages to the console, untruncated.
    """

    checkpoint: str
    drain: bool = False
    interval: str | None = None
    lateness: int = 10
    console: bool = False

    def stage(self, name: str) -> "Run":
        """Return a copy with its own checkpoint subdirectory, for one stage of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


def start_query(
    spark: SparkSession,
    run: Run,
    sources: Sequence[Source],
    build: Callable[..., DataStreamWriter],
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Call ``build`` with one streaming DataFrame per source and start the writer it returns.

    ``settings`` apply only to this query and do not override values already set on the session.
    """
    defaults = {**_engine_defaults(spark, run, sources), **(settings or {})}
    query_conf = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }

    def start_writer(streams: Sequence[DataFrame], drain: bool) -> StreamingQuery:
        writer = (
            build(*streams)
            .queryName(run.checkpoint)
            .option("checkpointLocation", run.checkpoint)
        )
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": run.interval or "0 seconds"}
        )
        with overridden(spark, query_conf):
            query = writer.trigger(**trigger).start()
        if drain:
            query.awaitTermination()
        return query

    latest_sources = [
        source
        for source in sources
        if isinstance(source, FolderSource) and source.start == "latest"
    ]
    if latest_sources and not has_checkpoint_offsets(spark, run):
        # File sources have no offsets to seek to, so run an initial empty batch to mark their backlog as processed.
        start_writer(
            [
                s.stream(spark, muted=True) if s in latest_sources else s.stream(spark)
                for s in sources
            ],
            drain=True,
        )
        files.create_text_atomically(
            spark, f"{run.checkpoint}/{_BACKLOG_SKIPPED_MARKER}", ""
        )
    return start_writer([source.stream(spark) for source in sources], run.drain)


def has_checkpoint_offsets(spark: SparkSession, run: Run) -> bool:
    """Return whether the checkpoint has offsets to resume from, which take precedence over each source's ``start``."""
    return any(
        files.exists(spark, f"{run.checkpoint}/{name}")
        for name in (_BACKLOG_SKIPPED_MARKER, "commits/[0-9]*")
    )


def start_publishing(
    spark: SparkSession,
    run: Run,
    sources: Sequence[Source],
    build: Callable[..., DataFrame],
    topic: Topic,
    time_format: str = TIMESTAMP_FORMAT_MILLIS,
) -> StreamingQuery:
    """Call ``build`` with one streaming DataFrame per source and publish the result to ``topic`` as JSON messages."""
    query = start_query(
        spark,
        run,
        sources,
        lambda *streams: topic.writer(encode(build(*streams), time_format)),
    )
    if run.console:
        start_console_copy(
            spark,
            run,
            topic,
            build(*(source.stream(spark) for source in sources)).schema,
        )
    return query


def start_console_copy(
    spark: SparkSession, run: Run, topic: Topic, payload: StructType | str
) -> StreamingQuery:
    """Print each message's parsed columns and raw JSON, reading from the topic to avoid recomputing the results."""
    columns = F.inline(
        F.array(F.from_json(payload_text(), payload))
    ), payload_text().alias("value")
    return start_query(
        spark,
        run.stage("console"),
        [topic],
        lambda messages: to_console(messages.select(*columns)),
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, logging the ``build_batch_report`` output for each micro-batch.

    If a query fails or the wait is interrupted, the remaining queries are stopped.
    """
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while last_logged_ids:
            for query in list(last_logged_ids):
                is_terminated = query.awaitTermination(1)
                last_logged_ids[query] = _log_batches_after(
                    last_logged_ids[query], query
                )
                if is_terminated:
                    del last_logged_ids[query]
    finally:
        for query in queries:
            query.stop()


def to_folder(df: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer that appends to a Parquet directory with exactly-once semantics."""
    return df.writeStream.format("parquet").option("path", path)


def to_console(df: DataFrame) -> DataStreamWriter:
    """Return a writer that prints every row untruncated, fetching one partition at a time."""

    def print_batch(batch_df: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}: |{'|'.join(batch_df.columns)}|")
        string_columns = (
            F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
            for name in batch_df.columns
        )
        for (line,) in batch_df.select(
            F.concat_ws("|", *string_columns)
        ).toLocalIterator():
            print(f"|{line}|")

    return df.writeStream.foreachBatch(print_batch)


def _log_batches_after(batch_id: int, query: StreamingQuery) -> int:
    """Log the query's micro-batches after ``batch_id`` and return the last logged batch ID."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId <= batch_id:
        return batch_id
    for progress in query.recentProgress:
        # Idle queries also report progress, using the ID of the next batch, which has not run yet.
        if progress.batchId > batch_id and "addBatch" in progress.durationMs:
            _log.info(json.dumps(build_batch_report(progress)))
            batch_id = progress.batchId
    return batch_id


def _engine_defaults(
    spark: SparkSession, run: Run, sources: Sequence[Source]
) -> dict[str, str]:
    """Return Spark defaults for the environment. A checkpoint pins its initial state store and partition count."""
    if not is_local(spark):
        return _LARGE_STATE_DEFAULTS
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    source_paths = [
        source.path for source in sources if isinstance(source, FolderSource)
    ]
    heap_limit = int(
        spark.conf.get(HEAP_STATE_BYTES_SETTING, str(_DEFAULT_HEAP_STATE_BYTES))
    )
    if sum(files.size_in_bytes(spark, path) for path in source_paths) > heap_limit:
        defaults |= _LARGE_STATE_DEFAULTS
    return defaults | (
        _LOCAL_DISK_DEFAULTS if files.is_on_local_disk(spark, run.checkpoint) else {}
    )
