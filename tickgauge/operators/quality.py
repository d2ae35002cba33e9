"""Data quality reports: invalid archive rows, symbol spelling variants and price discrepancies between pollers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_valid_price, fraction_where
from tickgauge.functions.timebins import PANE_SECONDS, bin_start, utc_date
from tickgauge.operators.codec import decode_ticks
from tickgauge.operators.groups import count_batch_duplicates
from tickgauge.operators.ingest import filter_valid_ticks, with_quote
from tickgauge.scratch import materialize

# Printable ASCII, and Unicode's full-width forms of the same characters.
HALF_WIDTH_CHARS = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH_CHARS = "".join(map(chr, range(0xFF01, 0xFF5F)))


def count_archive_issues(ticks: DataFrame, ticks_per_task: int = 400_000) -> DataFrame:
    """Count ticks that would bias statistics, per symbol and UTC date; null symbols and dates form their own groups.

    ``repeats`` counts duplicates of a timestamp and price beyond the first, and ``conflicts`` counts timestamps with
    multiple distinct valid prices. Both exclude ticks with a null timestamp.

    The grouping key is nearly unique per tick, so the partition count scales with the tick count. To reduce skew,
    each timestamp and symbol is salted with a hash of the price and pre-aggregated to one row per salt.
    """
    num_partitions = max(
        ticks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(ticks.count() / ticks_per_task),
    )
    price = F.col("price")
    copies = F.col("copies")
    has_timestamp = F.col("timestamp").isNotNull()
    valid_price = F.when(has_timestamp & is_valid_price(price), price)
    key = ["timestamp", "symbol"]
    salted_key = ["timestamp", "symbol", "lane"]
    salted = count_batch_duplicates(ticks.select(*key, "price")).withColumn(
        "lane", F.pmod(F.xxhash64(price), F.lit(num_partitions))
    )
    price_counts = (
        salted.repartition(num_partitions, *salted_key)
        .groupBy(*salted_key, "price")
        .agg(F.sum(copies).alias("copies"))
    )
    partials = price_counts.groupBy(*salted_key).agg(
        F.sum(copies).alias("ticks"),
        F.sum(F.when(price.isNull(), copies)).alias("unpriced"),
        F.sum(F.when(~is_valid_price(price), copies)).alias("out_of_range"),
        F.sum(F.when(has_timestamp, copies - 1)).alias("repeats"),
        F.min(valid_price).alias("low"),
        F.max(valid_price).alias("high"),
    )
    count_aggs = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in partials.drop(*salted_key, "low", "high").columns
    ]
    in_conflict = (F.min("low") < F.max("high")).alias("in_conflict")
    timestamp_stats = (
        partials.repartition(num_partitions, *key)
        .groupBy(*key)
        .agg(*count_aggs, in_conflict)
    )
    by_day = timestamp_stats.groupBy(
        "symbol", utc_date("timestamp").alias("event_date")
    )
    return by_day.agg(*count_aggs, F.count_if("in_conflict").alias("conflicts"))


def normalize_symbol(symbol: Column | str) -> Column:
    """Convert a symbol to uppercase half-width characters and trim surrounding spaces."""
    return F.upper(F.trim(F.translate(symbol, FULL_WIDTH_CHARS, HALF_WIDTH_CHARS)))


def find_symbol_variants(ticks: DataFrame) -> DataFrame:
    """Find symbols that differ from a more frequent symbol only in case, character width or padding.

    Symbols are matched exactly everywhere else, so a variant's ticks are missing from ``usual_symbol``'s windows.
    """
    symbol_stats = (
        ticks.filter(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("ticks"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    spellings = materialize(
        symbol_stats.withColumn("plain", normalize_symbol("symbol")), "spellings"
    )
    canonical_symbols = spellings.groupBy("plain").agg(
        F.min_by("symbol", F.struct(-F.col("ticks"), "symbol")).alias("usual_symbol"),
        F.sum("ticks").alias("family_ticks"),
    )
    variants = spellings.join(canonical_symbols, "plain").filter(
        F.col("symbol") != F.col("usual_symbol")
    )
    tick_share = (F.col("ticks") / F.col("family_ticks")).alias("share")
    return variants.select(
        "symbol", "usual_symbol", "ticks", tick_share, "first_time", "last_time"
    )


def poller_agreement(responses: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Compare each poller's prices with those of other pollers for the same symbol and 30-second pane.

    A *gap* is the poller's mean log price minus the mean of the others', derived by subtracting its own value from the
    pane total to avoid a pairwise self-join. ``far_share`` is the fraction of absolute gaps above ``tolerance``.
    """
    quotes = with_quote(responses).select(
        "poll_id",
        "poller_id",
        "fetched_at",
        F.col("quote").cast("binary").alias("msg_value"),
    )
    ticks = filter_valid_ticks(
        decode_ticks(quotes).withColumn("timestamp", F.col("fetched_at"))
    )
    polls = ticks.select(
        bin_start("timestamp", PANE_SECONDS).alias("pane"),
        "symbol",
        "poller_id",
        "poll_id",
        "price",
    )
    poller_means = (
        polls.distinct()
        .groupBy("pane", "symbol", "poller_id")
        .agg(F.avg(F.log("price")).alias("level"))
    )
    poller_means = materialize(poller_means, "poller-views")
    pane_totals = poller_means.groupBy("pane", "symbol").agg(
        (F.count("*") - 1).alias("others"), F.sum("level").alias("total")
    )
    comparisons = poller_means.join(
        pane_totals.filter(F.col("others") > 0), ["pane", "symbol"]
    )
    gap = F.col("level") - (F.col("total") - F.col("level")) / F.col("others")
    return comparisons.groupBy("poller_id").agg(
        F.count("*").alias("comparisons"),
        F.avg(gap).alias("mean_gap"),
        F.max(F.abs(gap)).alias("widest_gap"),
        fraction_where(F.abs(gap) > tolerance).alias("far_share"),
    )
