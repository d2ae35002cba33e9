"""Score every live tick against the published statistics of its last closed windows.

The z-score stage only scores the few ticks that fall exactly on a window's end. Here every tick is joined, for
each window size, to the window immediately before its own.

The stream-stream join is keyed by symbol and five-minute block. Within a batch, each key's ticks are collected into one
row, as are its statistics entries, which are replicated to every block they apply to (at most twelve). Large groups are
split across several rows. State on both sides is evicted once the block has closed.

Adaptive query execution cannot split a skewed key in a streaming join, and any symbol can become a hot key. Each symbol
is therefore salted across ``DEFAULT_SALTS`` tasks. ``salts`` overrides the count per symbol, with ``*`` setting the
default. Salts are part of the state key, so they are fixed for the lifetime of a checkpoint.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickgauge.functions.statistics import price_zscore, zscore
from tickgauge.functions.timebins import (
    MINUTE,
    PANE_SECONDS,
    bin_end,
    bin_offset,
    bin_start,
    generate_bin_starts,
    seconds_to_micros,
    add_seconds,
    window_seconds,
)
from tickgauge.operators.codec import decode_stats, decode_ticks, expand_struct
from tickgauge.operators.groups import bundle_rows, count_batch_duplicates
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.operators.slicing import SAMPLES_PER_SLICE
from tickgauge.session import get_min_slice_rows, task_count
from tickgauge.sources.schemas import MESSAGE_ID
from tickgauge.sources.topics import Topic
from tickgauge.streaming.event_time import (
    EVENT_CLOCK_COLUMN,
    retain_until,
    with_watermark,
)
from tickgauge.streaming.runner import Run, start_publishing, start_query, to_folder

Salts = Mapping[str, int]

DEFAULT_SALTS = 4

_BLOCK_SECONDS = 5 * MINUTE


def score_live_ticks(
    ticks: DataFrame, stats: DataFrame, lateness: int, salts: Salts | None = None
) -> DataFrame:
    """Join the tick and statistics message streams, emitting a score per tick and matching entry once both arrive."""
    joined = _join_ticks_with_entries(ticks, stats, lateness, salts)
    matches = (
        joined.withColumn("entry", F.explode("entries"))
        .filter(_is_last_closed_window(F.col("entry")))
        .select("*", "entry.*")
    )
    repeated = matches.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    scores = repeated.select(
        EVENT_CLOCK_COLUMN,
        *MESSAGE_ID,
        "timestamp",
        "symbol",
        "price",
        "window",
        price_zscore(),
    )
    return retain_until(scores, bin_end("timestamp", PANE_SECONDS))


def start_last_closed_zscores(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    folder: str,
    run: Run,
    salts: Salts | None = None,
) -> StreamingQuery:
    """Append a score to ``folder`` as soon as a tick is joined to the statistics of one of its last closed windows."""

    def build_writer(
        tick_stream: DataFrame, stats_stream: DataFrame
    ) -> DataStreamWriter:
        scores = score_live_ticks(tick_stream, stats_stream, run.lateness, salts)
        return to_folder(scores.drop(EVENT_CLOCK_COLUMN), folder)

    return start_query(spark, run, [ticks, stats], build_writer)


def start_last_closed_messages(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    zscores: Topic,
    run: Run,
    salts: Salts | None = None,
) -> StreamingQuery:
    """Publish each tick's last-closed scores as one z-score message, once both watermarks have passed its pane."""

    def build_messages(tick_stream: DataFrame, stats_stream: DataFrame) -> DataFrame:
        scored = _score_ticks(
            _join_ticks_with_entries(tick_stream, stats_stream, run.lateness, salts)
        )
        # A tick has multiple rows if its statistics arrived in different batches.
        per_tick = retain_until(scored, bin_end("timestamp", PANE_SECONDS)).groupBy(
            EVENT_CLOCK_COLUMN, *MESSAGE_ID, "timestamp", "symbol"
        )
        windows = F.sort_array(F.flatten(F.collect_list("scores"))).alias("windows")
        return per_tick.agg(windows).select("timestamp", "symbol", "windows")

    return start_publishing(spark, run, [ticks, stats], build_messages, zscores)


def suggest_salts(messages: DataFrame) -> dict[str, int]:
    """Suggest salt counts for skewed symbols whose ticks concentrate in single panes and need more than the default.

    The result is bounded because fewer symbols can qualify than there are tasks. Each salt replicates the symbol's
    statistics, so the count is capped at the number of slices in its largest pane. Salts only affect load
    balancing, so a small sample is enough to choose them.
    """
    spark = messages.sparkSession
    fraction = min(1.0, SAMPLES_PER_SLICE / get_min_slice_rows(spark))
    ticks = drop_null_keys(decode_ticks(messages.sample(fraction=fraction, seed=0)))
    pane_counts = ticks.groupBy("symbol", bin_start("timestamp", PANE_SECONDS)).agg(
        (F.count("*") / fraction).alias("ticks")
    )
    target_rows_per_salt = max(1, messages.count() // (2 * task_count(spark)))
    num_salts = F.ceil(
        F.least(
            F.sum("ticks") / target_rows_per_salt,
            F.max("ticks") / get_min_slice_rows(spark),
        )
    )
    return dict(
        pane_counts.groupBy("symbol")
        .agg(num_salts.alias("ways"))
        .filter(F.col("ways") > DEFAULT_SALTS)
        .collect()
    )


def _join_ticks_with_entries(
    ticks: DataFrame, stats: DataFrame, lateness: int, salts: Salts | None
) -> DataFrame:
    """Join each tick to every array of statistics ``entries`` for its symbol and block."""
    num_salts = _salt_count(salts or {})
    block_end = add_seconds("block", _BLOCK_SECONDS)
    salted_ticks = drop_null_keys(decode_ticks(ticks)).select(
        *MESSAGE_ID,
        "timestamp",
        "symbol",
        "price",
        bin_start("timestamp", _BLOCK_SECONDS).alias("block"),
        F.pmod(F.hash(*MESSAGE_ID), num_salts).alias("salt"),
    )

    def prepare_join_side(
        df: DataFrame, keys: list[str], array_column: str, time_field: str
    ) -> DataFrame:
        bundles = bundle_rows(df, keys, array_column).withColumn(
            "newest", F.array_max(f"{array_column}.{time_field}")
        )
        return retain_until(
            with_watermark(bundles, lateness, "newest").drop("newest"), block_end
        )

    prices = prepare_join_side(
        salted_ticks, ["block", "symbol", "salt"], "ticks", "timestamp"
    )
    baselines = prepare_join_side(
        _explode_baselines(stats), ["block", "symbol"], "entries", "since"
    )
    baselines = baselines.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = prices.join(baselines, [EVENT_CLOCK_COLUMN, "block", "symbol", "salt"])
    return joined.select(EVENT_CLOCK_COLUMN, "symbol", "entries", F.inline("ticks"))


def _score_ticks(joined: DataFrame) -> DataFrame:
    """Replace each tick's ``entries`` with an array of ``scores``, dropping ticks that have no matching entry."""

    def score_entry(entry: Column) -> Column:
        score = zscore(F.col("price"), entry["avg_price"], entry["std_price"]).alias(
            "zscore_price"
        )
        return F.array_repeat(
            F.struct(entry["window"].alias("window"), score),
            entry["copies"].cast("int"),
        )

    scores = F.flatten(
        F.transform(F.filter("entries", _is_last_closed_window), score_entry)
    ).alias("scores")
    return expand_struct(
        joined, F.struct(scores), joined.drop("entries").columns
    ).filter(F.size("scores") > 0)


def _is_last_closed_window(entry: Column) -> Column:
    """Check whether an entry's window immediately precedes the tick's own window of the same size."""
    age_micros = F.unix_micros("timestamp") - F.unix_micros(entry["since"])
    return (age_micros >= 0) & (age_micros < seconds_to_micros(entry["seconds"]))


def _explode_baselines(stats: DataFrame) -> DataFrame:
    """Explode statistics into one row per entry and block. An entry is valid for ``seconds`` starting at ``since``."""
    messages = drop_null_keys(
        decode_stats(count_batch_duplicates(stats.select("msg_value")))
    )
    entry_fields = F.inline(F.coalesce("windows", F.array("flat_entry")))
    entries = messages.select(
        "symbol", F.col("timestamp").alias("since"), "copies", entry_fields
    )
    aligned = entries.withColumn("seconds", window_seconds("window")).filter(
        bin_offset("since", F.col("seconds")) == 0
    )
    return aligned.withColumn(
        "block",
        F.explode(
            generate_bin_starts(
                bin_start("since", _BLOCK_SECONDS), F.col("seconds"), _BLOCK_SECONDS
            )
        ),
    )


def _salt_count(salts: Salts) -> Column:
    """Return the number of salt buckets for a row's symbol."""
    salts = {"*": DEFAULT_SALTS, **salts}
    salts_by_symbol = F.map_from_arrays(F.lit(list(salts)), F.lit(list(salts.values())))
    return F.greatest(
        F.coalesce(F.try_element_at(salts_by_symbol, "symbol"), F.lit(salts["*"])),
        F.lit(1),
    )
