"""Z-scores of ticks against window statistics, with four rules for matching ticks to windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import price_zscore, zscore
from tickgauge.functions.timebins import (
    LABELS,
    MINUTE,
    bin_start,
    generate_bin_starts,
    explode_windows,
    add_seconds,
    window_seconds,
)
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.operators.moving import (
    FLAT_STATS_COLUMNS,
    filter_labelled_entries,
    moving_stats,
)
from tickgauge.operators.series import Series, nearest
from tickgauge.scratch import materialize
from tickgauge.sources.schemas import ARRIVAL_ORDER, MESSAGE_ID

# Ticks are joined to their statistics by time block. A block of this length overlaps 19 windows.
_BLOCK_SECONDS = 5 * MINUTE


def filter_packed_stats(stats: DataFrame) -> DataFrame:
    """Keep decoded statistics messages with a symbol, a timestamp and a non-empty ``windows`` array."""
    return drop_null_keys(stats).filter(F.size("windows") > 0)


def pack_scores(
    scores: DataFrame, keys: Sequence[str] = ("timestamp", "symbol")
) -> DataFrame:
    """Pack scores into the z-score message layout: one ``windows`` array per key, sorted by label text, then score."""
    return scores.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("window", "zscore_price"))).alias(
            "windows"
        )
    )


def score_at_window_ends(
    ticks: DataFrame,
    stats: DataFrame,
    keys: Sequence[str] = ("timestamp", "symbol"),
    counted: bool = False,
) -> DataFrame:
    """Inner-join ticks with packed statistics on exact timestamp and symbol, and pack the scores.

    Each tick matches every entry for its key, so duplicates fan out. ``windows`` is sorted by label text, then score.

    The join is implemented as an aggregation over the union of both inputs, so it runs unchanged on streams. Duplicates
    are pre-aggregated into counts so that heavy redelivery does not skew one task. On a stream this needs a second
    state store. To avoid it, set ``counted`` and pass inputs that already have their row counts in ``copies``.
    """
    common_cols = [*keys, "copies"] if counted else keys
    # Adding zero normalizes a price of -0.0 to 0.0, matching groupBy behaviour.
    prices = ticks.select(*common_cols, (F.col("price") + 0.0).alias("price"))
    unioned = prices.unionByName(
        stats.select(*common_cols, "windows"), allowMissingColumns=True
    )
    if not counted:
        unioned = unioned.groupBy(*keys, "price", "windows").agg(
            F.count("*").alias("copies")
        )
    grouped = unioned.groupBy(*keys).agg(
        F.collect_list(F.struct("price", "windows", "copies")).alias("rows")
    )
    cogrouped = grouped.filter(F.size("rows") > 1).select(
        *keys,
        F.filter("rows", lambda row: row["windows"].isNull()).alias("ticks"),
        F.filter("rows", lambda row: row["windows"].isNotNull()).alias("stats"),
    )

    def expand_duplicates(array_col: str, field: str) -> Column:
        return F.flatten(
            F.transform(
                array_col,
                lambda row: F.array_repeat(row[field], row["copies"].cast("int")),
            )
        )

    def score_price(price: Column) -> Column:
        return F.transform(
            F.flatten(expand_duplicates("stats", "windows")),
            lambda entry: F.struct(
                entry["window"].alias("window"),
                zscore(price, entry["avg_price"], entry["std_price"]).alias(
                    "zscore_price"
                ),
            ),
        )

    matched = cogrouped.filter((F.size("ticks") > 0) & (F.size("stats") > 0))
    windows = F.sort_array(
        F.flatten(F.transform(expand_duplicates("ticks", "price"), score_price))
    )
    return matched.select(*keys, windows.alias("windows"))


def score_at_same_instant(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Score each tick message against every published entry, flat or packed, with the same timestamp and symbol.

    Unlike a packed message, each row keeps the price, the statistics and both messages' partitions and offsets, so
    any score can be traced to its inputs.
    """
    prices = drop_null_keys(ticks).select("timestamp", "symbol", *MESSAGE_ID, "price")
    baselines = filter_labelled_entries(entries).select(
        *FLAT_STATS_COLUMNS,
        F.col("msg_partition").alias("stats_partition"),
        F.col("msg_offset").alias("stats_offset"),
        "position",
    )
    return prices.join(baselines, ["timestamp", "symbol"]).select("*", price_zscore())


def score_in_own_windows(ticks: DataFrame) -> DataFrame:
    """Score each tick against the six windows that contain it, adding ``window`` and the score to its columns."""
    ticks = drop_null_keys(ticks)
    return _score_against_stats(
        ticks, moving_stats(ticks), add_seconds("timestamp", -F.col("seconds"))
    )


def score_against_last_closed(
    ticks: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Score each tick against the immediately preceding window of each size, skipping empty windows.

    Window statistics are computed from ``history``, which defaults to ``ticks``.
    """
    stats = moving_stats(drop_null_keys(ticks if history is None else history))
    return _score_against_stats(drop_null_keys(ticks), stats, F.col("timestamp"))


def _score_against_stats(
    ticks: DataFrame, stats: DataFrame, valid_from: Column
) -> DataFrame:
    """Score ticks against statistics that are valid for one window length from ``valid_from``.

    Statistics are aggregated into one small lookup map per symbol and block, so each tick is shuffled once rather
    than once per label. Adaptive query execution (AQE) splits skewed blocks.
    """

    def build_lookup_key(start: Column) -> Column:
        return F.unix_millis(start) + F.col("seconds")

    stats_with_validity = stats.withColumn(
        "seconds", window_seconds("window")
    ).withColumn("valid_from", valid_from)
    blocks = F.explode(
        generate_bin_starts(
            bin_start("valid_from", _BLOCK_SECONDS), F.col("seconds"), _BLOCK_SECONDS
        )
    )
    map_entry = F.struct(
        build_lookup_key(F.col("valid_from")), F.struct("avg_price", "std_price")
    )
    lookups = (
        stats_with_validity.withColumn("block_start", blocks)
        .groupBy("block_start", "symbol")
        .agg(F.map_from_entries(F.collect_list(map_entry)).alias("lookup"))
        # A derived join key forces a separate shuffle on this side, which AQE needs to split a skewed join.
        .select("symbol", F.unix_seconds("block_start").alias("block"), "lookup")
    )
    joined = ticks.withColumn(
        "block", F.unix_seconds(bin_start("timestamp", _BLOCK_SECONDS))
    ).join(lookups, ["block", "symbol"])
    tick_windows = joined.select(
        *ticks.columns, "lookup", explode_windows()
    ).withColumn(
        "stats",
        F.try_element_at(
            "lookup", build_lookup_key(bin_start("timestamp", F.col("seconds")))
        ),
    )
    matched = tick_windows.filter(F.col("stats").isNotNull()).select(
        *ticks.columns, "window", "stats.*"
    )
    return matched.select(*ticks.columns, "window", price_zscore())


def score_as_of(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Score each tick message against the latest published entry per label at or before its timestamp.

    This is an as-of join with no staleness limit: ticks and entries are unioned into one series per symbol, and the
    latest entry for each of the six labels is forward-filled. Timestamp ties are broken by arrival order.
    """
    tick_rows = drop_null_keys(ticks).select(
        "symbol",
        "timestamp",
        F.lit(1).alias("is_tick"),
        *ARRIVAL_ORDER,
        F.lit(0).alias("position"),
        "price",
    )
    stats_col = F.struct(
        F.col("timestamp").alias("stats_timestamp"), "avg_price", "std_price"
    )
    entry_rows = filter_labelled_entries(entries).select(
        "symbol",
        "timestamp",
        F.lit(0).alias("is_tick"),
        *ARRIVAL_ORDER,
        "position",
        "window",
        stats_col.alias("stats"),
    )
    timeline = materialize(
        tick_rows.unionByName(entry_rows, allowMissingColumns=True), "timeline"
    )
    forward_filled = Series(
        timeline, ["symbol"], ["timestamp", "is_tick", *ARRIVAL_ORDER, "position"]
    ).scan(
        before={
            f"stats_{label}": nearest(F.when(F.col("window") == label, F.col("stats")))
            for label in LABELS
        }
    )
    stats_by_label = F.array(
        *(
            F.struct(
                F.lit(label).alias("window"), F.col(f"stats_{label}").alias("stats")
            )
            for label in LABELS
        )
    )
    enriched_ticks = forward_filled.filter(F.col("is_tick") == 1)
    tick_windows = enriched_ticks.select(
        *MESSAGE_ID, "timestamp", "symbol", "price", F.inline(stats_by_label)
    )
    matched = tick_windows.filter(F.col("stats").isNotNull()).select("*", "stats.*")
    return matched.select(
        *MESSAGE_ID, "window", "timestamp", "symbol", "stats_timestamp", price_zscore()
    )
