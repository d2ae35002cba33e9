"""The four streaming stages from polled responses to stored z-scores, run individually or as a pipeline.

responses --extract--> ticks --+--moving statistics--> statistics --+
                               +------------------------------------+--z-scores--> scores --load--> store
"""

from dataclasses import replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.functions.timebins import HOUR
from tickgauge.operators.codec import (
    TICK_PAYLOAD_SCHEMA,
    decode_stats,
    decode_tick_text,
    decode_ticks,
    decode_zscore_documents,
)
from tickgauge.operators.groups import count_batch_duplicates
from tickgauge.operators.ingest import drop_null_keys, tick_messages
from tickgauge.operators.moving import FLAT_STATS_COLUMNS, pack_stats
from tickgauge.operators.zscores import filter_packed_stats, score_at_window_ends
from tickgauge.scratch import cached
from tickgauge.session import overridden
from tickgauge.sources import files
from tickgauge.sources.schemas import MESSAGE_ID
from tickgauge.sources.stores import Store
from tickgauge.sources.tables import ParquetTable
from tickgauge.sources.topics import ResponseLog, Topic, initialize_topics
from tickgauge.streaming.batches import get_load_id
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    compute_tumbling_stats,
    with_watermark,
)
from tickgauge.streaming.last_closed import Salts, start_last_closed_messages
from tickgauge.streaming.metrics import with_tick_metrics
from tickgauge.streaming.runner import (
    Run,
    has_checkpoint_offsets,
    start_console_copy,
    start_publishing,
    start_query,
    to_console,
    to_folder,
)

Rule = Literal["exact_time", "last_closed"]

_INSTANT_KEYS = (EVENT_CLOCK_COLUMN, "timestamp", "symbol")
# Above 128 keys, each hash aggregation into lists falls back to sorting a copy of its rows. Sort aggregations share one sort.
_SORT_AGGREGATE_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def start_extract(
    spark: SparkSession, responses: ResponseLog, ticks: Topic, run: Run
) -> StreamingQuery:
    """Publish a timestamped tick for every polled response that contains a symbol and a price.

    Polls are deduplicated no matter how late or how often they are logged. Duplicates share a timestamp, so published
    poll IDs are stored under the checkpoint, partitioned by hour, and each batch reads only the partitions it needs.
    """
    dedup_table = ParquetTable(
        f"{run.checkpoint}/polls",
        "msg_key string, hour bigint, batch bigint",
        ("hour", "batch"),
    )

    def drop_published_polls(polls: DataFrame, batch_id: int) -> DataFrame:
        session = polls.sparkSession
        hours = polls.agg(F.collect_set("hour")).first()[0] if batch_id else []
        partition_paths = [
            path
            for hour in hours
            if files.exists(session, path := f"{dedup_table.path}/hour={hour}")
        ]
        if not partition_paths:
            return polls
        published_keys = (
            session.read.schema(dedup_table.schema)
            .option("basePath", dedup_table.path)
            .parquet(*partition_paths)
        )
        return polls.join(
            published_keys.filter(F.col("batch") < batch_id), "msg_key", "left_anti"
        )

    def publish_batch(messages: DataFrame, batch_id: int) -> None:
        hour = F.floor(F.unix_seconds("fetched_at") / HOUR)
        with cached(
            messages.filter(hour.isNotNull()).distinct().withColumn("hour", hour)
        ) as polls:
            ticks.publish(
                drop_published_polls(polls, batch_id), get_load_id(polls, batch_id)
            )
            dedup_table.replace(
                dedup_table.clustered(
                    polls.select("msg_key", "hour", F.lit(batch_id).alias("batch"))
                )
            )

    initialize_topics(spark, ticks)
    query = start_query(
        spark,
        run,
        [responses],
        lambda df: tick_messages(df).writeStream.foreachBatch(publish_batch),
    )
    if run.console:
        start_console_copy(spark, run, ticks, TICK_PAYLOAD_SCHEMA)
    return query


def start_moving_stats(
    spark: SparkSession, ticks: Topic, stats: Topic, run: Run, packed: bool = False
) -> StreamingQuery:
    """Publish each symbol's mean price and standard deviation for the six tumbling windows as each window closes.

    By default, emit one flat message per window. With ``packed``, emit one message per symbol and window end,
    which is the format the z-score join expects.
    """

    def build_stats(messages: DataFrame) -> DataFrame:
        window_stats = compute_tumbling_stats(
            with_tick_metrics(decode_ticks(messages)), run.lateness
        )
        return (
            pack_stats(window_stats, _INSTANT_KEYS).drop(EVENT_CLOCK_COLUMN)
            if packed
            else window_stats.select(*FLAT_STATS_COLUMNS)
        )

    return start_publishing(spark, run, [ticks], build_stats, stats)


def start_zscores(
    spark: SparkSession, ticks: Topic, stats: Topic, zscores: Topic, run: Run
) -> StreamingQuery:
    """Join ticks with packed statistics on symbol and timestamp, and publish the z-scores once per join key.

    Scores are emitted once the watermarks of both streams pass their timestamp, so the slower stream determines latency.
    """

    def prepare_join_input(df: DataFrame) -> DataFrame:
        # The event clock equals the timestamp from just after the epoch onward, so only earlier timestamps need shuffling.
        return with_watermark(df, run.lateness).withColumn(
            "timestamp", F.nullif("timestamp", EVENT_CLOCK_COLUMN)
        )

    def build_zscores(tick_stream: DataFrame, stats_stream: DataFrame) -> DataFrame:
        quotes = drop_null_keys(with_tick_metrics(decode_ticks(tick_stream))).select(
            "timestamp", "symbol", "price"
        )
        prices = prepare_join_input(count_batch_duplicates(quotes))
        baselines = prepare_join_input(
            filter_packed_stats(
                decode_stats(count_batch_duplicates(stats_stream.select("msg_value")))
            )
        )
        scores = score_at_window_ends(prices, baselines, _INSTANT_KEYS, counted=True)
        return scores.withColumn(
            "timestamp", F.coalesce("timestamp", EVENT_CLOCK_COLUMN)
        ).drop(EVENT_CLOCK_COLUMN)

    with overridden(spark, _SORT_AGGREGATE_SETTINGS):
        return start_publishing(spark, run, [ticks, stats], build_zscores, zscores)


def start_load(
    spark: SparkSession, zscores: Topic, store: Store, run: Run
) -> StreamingQuery:
    """Append one document per scored window to the store. Late data is never dropped, and replays are idempotent."""

    def load_batch(documents: DataFrame, batch_id: int) -> None:
        store.append(documents, get_load_id(documents, batch_id))

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        # In a streaming query, current_timestamp() is the checkpointed batch timestamp, so it is stable across replays.
        documents = decode_zscore_documents(messages).withColumn(
            "loaded_at", F.current_timestamp()
        )
        return documents.writeStream.foreachBatch(load_batch)

    return start_query(spark, run, [zscores], build_writer)


def start_all_stages(
    spark: SparkSession,
    responses: ResponseLog,
    ticks: Topic,
    stats: Topic,
    zscores: Topic,
    store: Store,
    run: Run,
    rule: Rule = "exact_time",
    salts: Salts | None = None,
) -> list[StreamingQuery]:
    """Run all four stages in one session. Each consumes the upstream output and has its own checkpoint.

    When ``rule`` is ``exact_time``, only ticks that fall exactly on a window end are scored. When it is
    ``last_closed``, every tick is scored, using the given ``salts``; see ``streaming.last_closed``.

    Stages that start from ``latest`` checkpoint their starting offsets before extraction begins, so they skip
    the existing backlog without missing any messages from this pipeline.
    """
    if rule not in ("exact_time", "last_closed"):
        raise ValueError(f"rule must be 'exact_time' or 'last_closed', not {rule!r}")
    start_scoring = (
        start_zscores
        if rule == "exact_time"
        else partial(start_last_closed_messages, salts=salts)
    )
    consumers = {
        "moving-stats": partial(start_moving_stats, spark, ticks, stats, packed=True),
        "zscores" if rule == "exact_time" else "last-closed": partial(
            start_scoring, spark, ticks, stats, zscores
        ),
        "load": partial(start_load, spark, zscores, store),
    }
    if "latest" in (ticks.start, stats.start, zscores.start):
        initialize_topics(spark, ticks, stats, zscores)
        for name, start_stage in consumers.items():
            if not has_checkpoint_offsets(spark, run.stage(name)):
                start_stage(replace(run.stage(name), drain=True))
    extract_query = start_extract(spark, responses, ticks, run.stage("extract"))
    return [
        extract_query,
        *(start_stage(run.stage(name)) for name, start_stage in consumers.items()),
    ]


def start_tail(
    spark: SparkSession, ticks: Topic, run: Run, folder: str | None = None
) -> StreamingQuery:
    """Print the three raw text fields of each tick message to the console, or append them to ``folder`` if given."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        raw_ticks = decode_tick_text(messages).select(
            *MESSAGE_ID, "symbol", "price", "timestamp"
        )
        return to_folder(raw_ticks, folder) if folder else to_console(raw_ticks)

    return start_query(spark, run, [ticks], build_writer)
