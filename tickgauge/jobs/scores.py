"""Batch jobs to backfill, republish and expire z-scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_finite
from tickgauge.functions.timebins import HOUR, bin_start, add_seconds, utc_date
from tickgauge.operators.codec import encode_json, encode
from tickgauge.operators.ingest import archive_to_ticks
from tickgauge.operators.zscores import pack_scores, score_against_last_closed
from tickgauge.sources.layers import LayeredTable
from tickgauge.sources.schemas import STORED_SCORE_SCHEMA
from tickgauge.sources.tables import ParquetTable
from tickgauge.sources.topics import Topic


def backfill_scores(archive: DataFrame, table: str) -> DataFrame:
    """Score archived ticks against their last closed windows, then write and return the scores.

    The table is partitioned by window label and fully overwritten on each run.
    """
    schema = "tick_id bigint, window string, timestamp timestamp, symbol string, price double, zscore_price double"
    target_table = LayeredTable(table, schema, ("window",))
    target_table.overwrite(score_against_last_closed(archive_to_ticks(archive)))
    return target_table.read(archive.sparkSession)


def republish_scores(store: DataFrame, zscores: Topic) -> DataFrame:
    """Republish stored documents as z-score messages and return their fields and JSON ``value``."""
    packed_df = pack_scores(
        store.withColumnsRenamed({"event_time": "timestamp", "window_label": "window"})
    )
    zscores.publish(encode(packed_df))
    return packed_df.withColumn("value", encode_json(*packed_df.columns))


def expire_scores(
    store: DataFrame, summaries: str, new_store: str, retention: int = HOUR
) -> DataFrame:
    """Write and return hourly rollups of expired documents, and copy the rest to a new store.

    The cutoff is ``retention`` seconds before the start of the latest document's hour. Documents with a null
    event time never expire. Both output paths must be new directories; deleting the old store is up to its owner.
    """
    spark = store.sparkSession
    cutoff_micros = store.agg(
        F.unix_micros(add_seconds(bin_start(F.max("event_time"), HOUR), -retention))
    ).first()[0]
    is_expired = F.col("event_time") < F.timestamp_micros(
        F.lit(cutoff_micros).cast("long")
    )
    finite_score = F.when(is_finite(F.col("zscore_price")), F.col("zscore_price"))
    hourly_groups = store.filter(is_expired).groupBy(
        bin_start("event_time", HOUR).alias("hour_start"),
        "symbol",
        F.col("window_label").alias("window"),
    )
    summary_df = hourly_groups.agg(
        F.count("*").alias("documents"),
        F.count(finite_score).alias("scored"),
        F.min(finite_score).alias("min_z"),
        F.max(finite_score).alias("max_z"),
        F.avg(F.abs(finite_score)).alias("mean_abs_z"),
    )
    summary_table = ParquetTable(
        summaries, f"{summary_df.schema.toDDL()}, event_date date", ("event_date",)
    )
    summary_table.create(
        summary_table.clustered(
            summary_df.withColumn("event_date", utc_date("hour_start"))
        )
    )
    retained_df = store.filter(F.col("event_time").isNull() | ~is_expired)
    ParquetTable(new_store, STORED_SCORE_SCHEMA, ("window_label",)).create(retained_df)
    return summary_table.read(spark).drop("event_date")
