"""Message topics backed by Kafka or by a folder of Parquet files.

Both backends return rows matching ``schemas.MESSAGE_SCHEMA`` and accept rows with ``msg_key`` and
``msg_value``, so jobs can use them interchangeably.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickgauge.sources import files, schemas

StartPosition = Literal["earliest", "latest"]


def _validate_start_position(start: str) -> None:
    if start not in ("earliest", "latest"):
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")


@dataclass(frozen=True)
class FolderSource:
    """A source for Parquet files arriving in a folder; a single file is treated as a bounded feed.

    Attributes:
        path: The folder or file.
        start: Whether a job's first run reads existing files or only new ones.
        tasks: The number of partitions to repartition to. Useful when a batch has fewer files than cores.
        options: Additional reader options, such as ``maxBytesPerTrigger``.
    """

    schema: ClassVar[str]

    path: str
    start: StartPosition = "earliest"
    tasks: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the folder's current contents as a batch."""
        return self._prepare(
            spark.read.schema(self.schema).parquet(self.path, recursiveFileLookup=True)
        )

    def stream(self, spark: SparkSession, *, muted: bool = False) -> DataFrame:
        """Read the folder as a stream. A ``muted`` stream marks files as processed without opening them."""
        path = self.path
        if files.is_file(spark, path):
            # The streaming file source rejects a single file path but accepts a glob matching only that file.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        options = {
            "ignoreMissingFiles": "true",
            "recursiveFileLookup": "true",
            **self.options,
        }
        df = spark.readStream.schema(self.schema).options(**options).parquet(path)
        return self._prepare(
            df.filter(F.col("_metadata.file_size") < 0) if muted else df
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.tasks) if self.tasks else df


class ResponseLog(FolderSource):
    """A file source for the poller response log."""

    schema = schemas.RESPONSE_SCHEMA


class FolderTopic(FolderSource):
    """A topic backed by Parquet files.

    Messages copied from a broker keep their partitions and offsets. For messages published here, each file
    is a partition and the row index is the offset. Write to a folder with either ``writer`` or ``publish``,
    not both: readers of a streaming sink's folder see only the files that the stream committed.
    """

    schema = schemas.MESSAGE_SCHEMA

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Atomically append a batch of messages, unless ``load_id`` has already been published."""
        spark = messages.sparkSession
        write_id = uuid.uuid4().hex
        staging_path = f"{self.path}/_draft-{write_id}"
        target_path = f"{self.path}/load-{load_id or write_id}"
        if not files.exists(spark, target_path):
            self._stamped(messages).write.parquet(staging_path)
            files.claim(spark, staging_path, target_path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each message exactly once."""
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        id_columns = {
            "msg_partition": F.coalesce(
                "msg_partition", F.xxhash64("_metadata.file_name")
            ),
            "msg_offset": F.coalesce("msg_offset", "_metadata.row_index"),
        }
        return super()._prepare(df.withColumns(id_columns))

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return messages.select(
            F.current_timestamp().alias("msg_time"), "msg_key", "msg_value"
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka-0-10`` package.

    Attributes:
        servers: The bootstrap servers, as ``host:port,...``.
        topic: The topic name.
        start: The starting offsets for a job's first run. A restart always resumes from the checkpoint.
        fail_on_data_loss: Whether to fail, rather than continue, when offsets expire before they are read.
        options: Additional connector options, such as ``maxOffsetsPerTrigger`` or credentials.
        connector: The connector's Spark data source name.
    """

    servers: str
    topic: str
    start: StartPosition = "latest"
    fail_on_data_loss: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def __post_init__(self) -> None:
        _validate_start_position(self.start)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current contents as a batch."""
        reader = spark.read.format(self.connector).options(
            **self._read_options("earliest")
        )
        return self._as_messages(reader.load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream."""
        reader = spark.readStream.format(self.connector).options(
            **self._read_options(self.start)
        )
        return self._as_messages(reader.load())

    def publish(self, messages: DataFrame, load_id: str | None = None) -> None:
        """Append a batch of messages. ``load_id`` is ignored because the broker cannot deduplicate loads."""
        writer = self._as_records(messages).write.format(self.connector)
        writer.options(**self._write_options()).mode("append").save()

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends messages to the topic."""
        return (
            self._as_records(messages)
            .writeStream.format(self.connector)
            .options(**self._write_options())
        )

    def _read_options(self, start: StartPosition) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": start,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.options,
        }

    def _write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    @staticmethod
    def _as_messages(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("msg_time"),
            F.col("key").cast("string").alias("msg_key"),
            F.col("value").alias("msg_value"),
        )

    @staticmethod
    def _as_records(messages: DataFrame) -> DataFrame:
        return messages.select(
            F.col("msg_key").cast("binary").alias("key"),
            F.col("msg_value").alias("value"),
        )


Topic = FolderTopic | KafkaTopic


def initialize_topics(spark: SparkSession, *topics: Topic) -> None:
    """Create the folders of folder-backed topics so streams can start before the first message arrives."""
    for topic in topics:
        if isinstance(topic, FolderTopic):
            files.make_folder(spark, topic.path)


def without_rate_limit(topic: Topic) -> Topic:
    """Return a copy of the topic with its per-trigger rate limits removed."""
    options = {
        name: value
        for name, value in topic.options.items()
        if not name.lower().endswith("pertrigger")
    }
    return replace(topic, options=options)
