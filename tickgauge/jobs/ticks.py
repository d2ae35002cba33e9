"""Batch jobs to land, validate and archive messages from the tick topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.functions.timebins import utc_date
from tickgauge.operators.codec import decode_ticks
from tickgauge.operators.groups import first_per_key
from tickgauge.operators.ingest import drop_null_keys, rejection_reason
from tickgauge.sources.schemas import ARCHIVED_TICK_SCHEMA, ARRIVAL_ORDER, MESSAGE_ID
from tickgauge.sources.tables import ParquetTable
from tickgauge.sources.topics import Topic

_TYPED_TICK_SCHEMA = "msg_partition bigint, msg_offset bigint, symbol string, price double, timestamp timestamp"
_TICK_FIELDS = (*MESSAGE_ID, "symbol", "price", "timestamp")


def land_ticks(spark: SparkSession, ticks: Topic, table: str) -> DataFrame:
    """Write every message as a typed row to a landing table partitioned by UTC date, and return its rows.

    No messages are dropped: unparseable fields become null, and rows with a null timestamp get their own partition.
    Reruns append only new messages and retain those that have since expired from the topic.
    """
    target_table = ParquetTable(
        table, f"{_TYPED_TICK_SCHEMA}, event_date date", ("event_date",)
    )
    target_table.append_missing(
        decode_ticks(ticks.read(spark)).withColumn("event_date", utc_date("timestamp")),
        MESSAGE_ID,
    )
    return target_table.read(spark).select(*_TICK_FIELDS)


def validate_ticks(
    spark: SparkSession, ticks: Topic, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Split the topic into accepted, typed ticks and quarantined messages, and return both.

    A single write produces the ``outcome=accepted`` and ``outcome=quarantined`` partitions, so each payload is
    parsed once and lands in exactly one of them. Quarantined rows include the rejection reason and raw bytes.
    Both are subpartitioned by UTC arrival date, since arrival time is the only timestamp every message has.
    Reruns append only new messages.
    """
    target_table = ParquetTable(
        folder,
        f"{_TYPED_TICK_SCHEMA}, reason string, msg_value binary, outcome string, arrival_date date",
        ("outcome", "arrival_date"),
    )
    is_rejected = F.col("reason").isNotNull()
    validated_df = decode_ticks(ticks.read(spark)).withColumn(
        "reason", rejection_reason()
    )
    output_cols = {
        "outcome": F.when(is_rejected, "quarantined").otherwise("accepted"),
        "msg_value": F.when(is_rejected, F.col("msg_value")),
        "arrival_date": utc_date("msg_time"),
    }
    target_table.append_missing(validated_df.withColumns(output_cols), MESSAGE_ID)
    result_df = target_table.read(spark)
    return (
        result_df.filter(F.col("outcome") == "accepted").select(*_TICK_FIELDS),
        result_df.filter(F.col("outcome") == "quarantined").select(
            *MESSAGE_ID, "reason", "msg_value"
        ),
    )


def archive_table(path: str) -> ParquetTable:
    """Return the writable tick archive, partitioned by UTC date. ``origin`` distinguishes imported from merged rows."""
    return ParquetTable(
        path, f"{ARCHIVED_TICK_SCHEMA}, origin string, event_date date", ("event_date",)
    )


def import_archive(archive: DataFrame, table: str) -> None:
    """Copy archived ticks, unchanged, into a new writable archive."""
    archive_table(table).create(
        archive.withColumns(
            {"origin": F.lit("archive"), "event_date": utc_date("event_time")}
        )
    )


def merge_into_archive(spark: SparkSession, ticks: Topic, table: str) -> DataFrame:
    """Insert the first tick with a non-null price for each new symbol and timestamp pair, and return the archive.

    The merge is idempotent, reads only the date partitions present in the topic and rewrites no files.
    """
    target_table = archive_table(table)
    merge_keys = ["event_time", "symbol"]
    non_null_df = drop_null_keys(decode_ticks(ticks.read(spark))).filter(
        F.col("price").isNotNull()
    )
    deduplicated_df = first_per_key(
        non_null_df.withColumnRenamed("timestamp", "event_time"),
        merge_keys,
        ARRIVAL_ORDER,
    )
    metadata_cols = {
        "tick_id": F.lit(None),
        "origin": F.lit("topic"),
        "event_date": utc_date("event_time"),
    }
    target_table.append_missing(deduplicated_df.withColumns(metadata_cols), merge_keys)
    return target_table.read(spark).drop("event_date")
