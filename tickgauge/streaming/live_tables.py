"""Tables maintained by streaming upserts. A batch writes only changed rows, and a replayed batch writes nothing."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.functions.statistics import price_zscore, summarize
from tickgauge.functions.timebins import HOUR, LABELS, bin_end, bin_start, utc_date
from tickgauge.operators.anomalies import get_latest_documents
from tickgauge.operators.codec import decode_ticks, decode_zscore_documents
from tickgauge.operators.groups import last_per_key
from tickgauge.operators.ingest import drop_null_keys, filter_valid_ticks
from tickgauge.sources.layers import TARGET_FILE_BYTES, LayeredTable
from tickgauge.sources.schemas import ARRIVAL_ORDER, DOCUMENT_SCHEMA
from tickgauge.sources.tables import clustered
from tickgauge.sources.topics import Topic
from tickgauge.streaming.batches import get_stream_id
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    retain_until,
    compute_tumbling_stats,
    with_watermark,
)
from tickgauge.streaming.runner import Run, start_query

# 2^14 registers: a standard error below 1% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def latest_price_table(path: str) -> LayeredTable:
    """Return the table of each symbol's latest tick, its all-time statistics and the latest price's z-score."""
    return LayeredTable(
        path,
        "symbol string, timestamp timestamp, price double, ticks bigint, avg_price double, std_price double, "
        "zscore_price double",
        merge=partial(last_per_key, keys=["symbol"], order=["ticks"]),
    )


def start_latest_prices(
    spark: SparkSession, ticks: Topic, table: str, run: Run
) -> StreamingQuery:
    """Maintain the ``latest_price_table``. Late ticks update the statistics but never overwrite a newer price."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        symbol_stats = (
            filter_valid_ticks(decode_ticks(messages))
            .groupBy("symbol")
            .agg(
                F.max(F.struct("timestamp", *ARRIVAL_ORDER, "price")).alias("latest"),
                summarize("price").alias("summary"),
            )
        )
        flattened = symbol_stats.select(
            "symbol", "latest.timestamp", "latest.price", "summary.*"
        )
        scored = flattened.select("*", price_zscore()).withColumnRenamed(
            "price_count", "ticks"
        )
        return _build_upsert_writer(scored, latest_price_table(table))

    return start_query(spark, run, [ticks], build_writer)


def open_window_table(path: str) -> LayeredTable:
    """Return the table of running statistics for the window containing the latest tick, per symbol and window label."""
    return LayeredTable(
        path,
        "symbol string, window string, timestamp timestamp, avg_price double, std_price double, price_count bigint",
        merge=partial(
            last_per_key, keys=["symbol", "window"], order=["timestamp", "price_count"]
        ),
    )


def start_open_windows(
    spark: SparkSession, ticks: Topic, table: str, run: Run
) -> StreamingQuery:
    """Maintain the ``open_window_table``. A newer window replaces a row; an older one never does."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        return _build_upsert_writer(
            compute_tumbling_stats(decode_ticks(messages), run.lateness).drop(
                EVENT_CLOCK_COLUMN
            ),
            open_window_table(table),
        )

    return start_query(spark, run, [ticks], build_writer)


def cardinality_table(path: str) -> LayeredTable:
    """Return the hourly table of exact tick counts and approximate distinct counts of symbols and quotes."""
    schema = "hour_start timestamp, ticks bigint, symbols bigint, quotes bigint"
    return LayeredTable(
        path, schema, merge=partial(last_per_key, keys=["hour_start"], order=["ticks"])
    )


def start_cardinality(
    spark: SparkSession, ticks: Topic, table: str, run: Run
) -> StreamingQuery:
    """Maintain the ``cardinality_table`` from two HyperLogLog sketches per open hour."""

    def approx_distinct(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        quotes = retain_until(
            with_watermark(drop_null_keys(decode_ticks(messages)), run.lateness),
            bin_end("timestamp", HOUR),
        )
        hourly_counts = quotes.groupBy(
            EVENT_CLOCK_COLUMN, bin_start("timestamp", HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("ticks"),
            approx_distinct("symbol").alias("symbols"),
            approx_distinct("symbol", "timestamp").alias("quotes"),
        )
        return _build_upsert_writer(
            hourly_counts.drop(EVENT_CLOCK_COLUMN), cardinality_table(table)
        )

    return start_query(spark, run, [ticks], build_writer)


def current_score_table(path: str) -> LayeredTable:
    """Return the table of the latest score per timestamp, symbol and window, partitioned by window and UTC date.

    ``arrival`` is the arrival order of the message element that set the score, or null for an imported score.
    ``was_imported`` indicates whether the key existed in the imported store.
    """
    arrival_type = "struct<msg_time timestamp, msg_partition bigint, msg_offset bigint, position int>"
    schema = f"{DOCUMENT_SCHEMA}, arrival {arrival_type}, was_imported boolean, event_date date"
    return LayeredTable(path, schema, ("window", "event_date"), _get_latest_scores)


def import_scores(store: DataFrame, table: str) -> None:
    """Bootstrap a ``current_score_table`` from the most recently loaded documents of an existing store."""
    latest_scores = (
        get_latest_documents(store)
        .filter(F.col("window").isin(*LABELS))
        .withColumnRenamed("event_time", "timestamp")
    )
    import_columns = {
        "arrival": F.lit(None),
        "was_imported": F.lit(True),
        "event_date": utc_date("timestamp"),
    }
    score_table = current_score_table(table)
    if score_table.version(store.sparkSession).number:
        raise FileExistsError(f"{table} already holds scores")
    score_table.overwrite(
        clustered(latest_scores.withColumns(import_columns), score_table.partitions)
    )


def start_score_upserts(
    spark: SparkSession, zscores: Topic, table: str, run: Run
) -> StreamingQuery:
    """Maintain the ``current_score_table``, keeping each key's latest score by arrival order, regardless of batch."""

    def build_writer(messages: DataFrame) -> DataStreamWriter:
        updates = drop_null_keys(decode_zscore_documents(messages)).select(
            "timestamp",
            "symbol",
            "window",
            "zscore_price",
            F.struct(*ARRIVAL_ORDER, "position").alias("arrival"),
            F.lit(False).alias("was_imported"),
            utc_date("timestamp").alias("event_date"),
        )
        return _build_upsert_writer(updates, current_score_table(table))

    return start_query(spark, run, [zscores], build_writer)


def compact_live_table(
    spark: SparkSession, job: str, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the table written by ``job`` to keep reads cheap. Safe to call while the job is running."""
    table_factories: dict[str, Callable[[str], LayeredTable]] = {
        "latest_prices": latest_price_table,
        "open_windows": open_window_table,
        "cardinality": cardinality_table,
        "score_upserts": current_score_table,
    }
    if job not in table_factories:
        raise ValueError(
            f"job must be one of {', '.join(table_factories)}, not {job!r}"
        )
    table_factories[job](table).compact(spark, target_bytes)


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    merged = scores.groupBy("timestamp", "symbol", "window", "event_date").agg(
        F.max(F.struct("arrival", "zscore_price")).alias("winner"),
        F.bool_or("was_imported").alias("was_imported"),
    )
    return merged.select("*", "winner.*").drop("winner")


def _build_upsert_writer(updates: DataFrame, table: LayeredTable) -> DataStreamWriter:
    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not table.append(batch_df, (get_stream_id(batch_df), batch_id)):
            # Spark saves a batch's state as its rows are computed, so a replay must compute them too.
            batch_df.write.format("noop").mode("append").save()

    return updates.writeStream.outputMode("update").foreachBatch(upsert)
