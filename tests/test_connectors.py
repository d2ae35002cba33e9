"""Tests for the Kafka and MongoDB integrations, using a fake connector that records writes to files.

All addresses and credentials are fake; no connections are made to them.
"""

import json
import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests import feeds
from tests.comparison import to_sorted_tuples
from tickgauge.operators.codec import decode_zscore_documents
from tickgauge.sources.stores import MongoStore
from tickgauge.sources.topics import FolderTopic, KafkaTopic
from tickgauge.streaming.stages import start_moving_stats


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake data source and return its format name.

    Reads yield one Kafka-style record per entry in the ``payloads`` option, with the serialized options
    as the key. Writes are recorded in the ``log`` directory.
    """
    arrival_time = feeds.ORIGIN

    def build_records(options):
        payloads = enumerate(json.loads(options["payloads"]))
        return [
            (json.dumps(options).encode(), json.dumps(p).encode(), 3, n, arrival_time)
            for n, p in payloads
        ]

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            return iter(build_records(self.options))

    class StreamReader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.options = options

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            all_records = build_records(self.options)
            return iter(all_records[start["offset"] :]), {"offset": len(all_records)}

    class RecordingMixin:
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            log_entries = [self.options | row.asDict() for row in rows]
            text = json.dumps(
                log_entries,
                default=lambda v: v.decode() if isinstance(v, bytes) else str(v),
            )
            Path(self.options["log"], uuid.uuid4().hex).write_text(text)
            return WriterCommitMessage()

    class Writer(RecordingMixin, DataSourceWriter):
        pass

    class StreamWriter(RecordingMixin, DataSourceStreamWriter):
        pass

    class StandIn(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema):
            return Reader(dict(self.options))

        def simpleStreamReader(self, schema):
            return StreamReader(dict(self.options))

        def writer(self, schema, overwrite):
            return Writer(dict(self.options))

        def streamWriter(self, schema, overwrite):
            return StreamWriter(dict(self.options))

    spark.dataSource.register(StandIn)
    return StandIn.name()


@pytest.fixture
def log(tmp_path):
    (tmp_path / "log").mkdir()
    return tmp_path / "log"


def read_written_records(log_dir):
    return [
        record for file in log_dir.iterdir() for record in json.loads(file.read_text())
    ]


def test_kafka_read_maps_records_to_message_schema(spark, connector):
    topic = KafkaTopic(
        "broker.invalid:9092", "ticks", options={"payloads": "[1]"}, connector=connector
    )
    ((partition, offset, time, key, value),) = to_sorted_tuples(topic.read(spark))
    assert (partition, offset, time, value) == (3, 0, 0, b"1")
    assert json.loads(key) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "ticks",
        "startingoffsets": "earliest",
        "failondataloss": "false",
        "payloads": "[1]",
    }


def test_streaming_job_reads_and_writes_kafka_topics(spark, connector, log, run):
    payloads = json.dumps([feeds.tick("A", 1, 2), feeds.tick("A", 40, 3)])
    ticks = KafkaTopic(
        "broker.invalid:9092",
        "ticks",
        options={"payloads": payloads},
        connector=connector,
    )
    stats = KafkaTopic(
        "broker.invalid:9092", "stats", options={"log": str(log)}, connector=connector
    )
    query = start_moving_stats(spark, ticks, stats, replace(run, drain=False))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    (record,) = read_written_records(log)
    assert (
        record["topic"],
        record["key"],
        json.loads(record["value"])["avg_price"],
    ) == ("stats", "A", 2.0)


def test_mongodb_uses_one_collection_per_label_and_stable_ids_on_replay(
    spark, connector, log
):
    store = MongoStore(
        "mongodb://store.invalid",
        "prices",
        options={"log": str(log)},
        connector=connector,
    )
    messages = feeds.messages(
        [feeds.make_scores_payload("A", 0, ("30s", 1.0), ("30s", 1.0), ("1h", 2.0))]
    )
    batch_df = decode_zscore_documents(spark.createDataFrame(messages)).withColumn(
        "loaded_at", F.current_timestamp()
    )
    for _ in range(2):
        store.append(batch_df, "load-7")
    documents = read_written_records(log)
    assert len(documents) == 6
    collection_by_id = {
        document["_id"]: document["collection"] for document in documents
    }
    assert sorted(collection_by_id.values()) == [
        "zscores-1h",
        "zscores-30s",
        "zscores-30s",
    ]


def test_repr_omits_credentials():
    assert "made-up" not in repr(MongoStore("made-up connection string", "prices"))
    auth_options = {"kafka.sasl.jaas.config": "made-up"}
    assert "made-up" not in repr(
        KafkaTopic("broker.invalid:9092", "ticks", options=auth_options)
    )


def test_folder_topic_assigns_unique_message_ids(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(
            spark.range(50, numPartitions=2).selectExpr(
                "'A' AS msg_key", "binary('{}') AS msg_value"
            )
        )
    assert (
        topic.read(spark)
        .select("msg_partition", "msg_offset")
        .dropna()
        .distinct()
        .count()
        == 100
    )
