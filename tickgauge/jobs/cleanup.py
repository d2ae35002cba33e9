"""Tick archive cleanup: normalize symbols, deduplicate ticks and quarantine rejected rows with a reason."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_valid_price
from tickgauge.functions.timebins import utc_date
from tickgauge.models.bad_ticks import build_tick_labels
from tickgauge.operators.quality import FULL_WIDTH_CHARS, HALF_WIDTH_CHARS
from tickgauge.scratch import Scratch, broadcast_if_small
from tickgauge.sources.layers import LayeredTable
from tickgauge.sources.schemas import ARCHIVED_TICK_SCHEMA
from tickgauge.sources.tables import clustered

_TIME_SYMBOL_KEYS = ["event_time", "clean_symbol"]


def cleaned_table(path: str) -> LayeredTable:
    """Return the cleaned tick table, partitioned by section and UTC date.

    ``section=archive`` holds retained ticks with normalized symbols. ``section=quarantine`` holds all other
    ticks with their original values. Both sections are committed together.
    """
    schema = f"{ARCHIVED_TICK_SCHEMA}, clean_symbol string, outcome string, kept_tick_id bigint"
    return LayeredTable(
        path, f"{schema}, section string, event_date date", ("section", "event_date")
    )


def clean_symbol(symbol: Column | str) -> Column:
    """Normalize a symbol to half-width ASCII uppercase and trim spaces; null if the result is empty."""
    normalized = F.translate(
        symbol,
        FULL_WIDTH_CHARS + string.ascii_lowercase,
        HALF_WIDTH_CHARS.upper() + string.ascii_uppercase,
    )
    return F.nullif(F.trim(normalized), F.lit(""))


def clean_archive(archive: DataFrame, verdicts: DataFrame, table: str) -> DataFrame:
    """Validate and deduplicate archived ticks, overwrite the ``cleaned_table`` and return its rows.

    Invalid ticks get an ``outcome`` of ``no_symbol``, ``no_time`` or ``bad_price``. A tick is ``judged_bad`` if
    reviewers rejected it or one with the same symbol, timestamp and price. Among the remaining ticks for each
    symbol and timestamp, the lowest ID is ``kept``; the others are ``repeat`` (same price) or ``conflict``.
    """
    validation_error = (
        F.when(F.col("clean_symbol").isNull(), "no_symbol")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("price").isNull() | ~is_valid_price(F.col("price")), "bad_price")
    )
    ticks_df = archive.withColumn("clean_symbol", clean_symbol("symbol")).withColumn(
        "outcome", validation_error
    )
    valid_df = ticks_df.filter(F.col("outcome").isNull()).drop("outcome")
    quote_keys = [*_TIME_SYMBOL_KEYS, "price"]
    target_table = cleaned_table(table)
    with Scratch() as scratch:
        rejected_df = (
            valid_df.join(build_tick_labels(verdicts).filter("label"), "tick_id")
            .select(*quote_keys, "label")
            .distinct()
        )
        labeled_df = valid_df.join(
            broadcast_if_small(scratch.materialize(rejected_df, "rejected-quotes")),
            quote_keys,
            "left",
        )
        key_stats_df = (
            labeled_df.filter(F.col("label").isNull())
            .groupBy(*_TIME_SYMBOL_KEYS)
            .agg(
                F.min("tick_id").alias("first"),
                F.min_by("price", "tick_id").alias("kept_price"),
                F.count("*").alias("n"),
            )
        )
        # Nearly all keys are unique and their ticks are kept by default, so the lookup only needs duplicate keys.
        duplicate_keys_df = broadcast_if_small(
            scratch.materialize(key_stats_df.filter("n > 1"), "contested-instants")
        )
        kept_tick_id = F.when(F.col("label").isNull(), F.coalesce("first", "tick_id"))
        outcome = (
            F.when(F.col("label"), "judged_bad")
            .when(F.col("tick_id") == kept_tick_id, "kept")
            .when(F.col("price") == F.col("kept_price"), "repeat")
            .otherwise("conflict")
        )
        outcome_cols = {"outcome": outcome, "kept_tick_id": kept_tick_id}
        classified_df = labeled_df.join(
            duplicate_keys_df, _TIME_SYMBOL_KEYS, "left"
        ).withColumns(outcome_cols)
        is_kept = F.col("outcome") == "kept"
        output_cols = {
            "symbol": F.when(is_kept, F.col("clean_symbol")).otherwise(F.col("symbol")),
            "section": F.when(is_kept, "archive").otherwise("quarantine"),
            "event_date": utc_date("event_time"),
        }
        all_ticks_df = classified_df.unionByName(
            ticks_df.filter(F.col("outcome").isNotNull()), allowMissingColumns=True
        )
        target_table.overwrite(
            clustered(all_ticks_df.withColumns(output_cols), target_table.partitions)
        )
    return target_table.read(archive.sparkSession)
