"""Reconciliation checks between adjacent stages: ticks against statistics, and z-score messages against the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_finite
from tickgauge.functions.timebins import (
    HOUR,
    LABELS,
    PANE_SECONDS,
    bin_end,
    bin_start,
    explode_windows,
    add_seconds,
)
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.operators.moving import (
    WINDOW_KEY,
    get_latest_entries,
    filter_labelled_entries,
    moving_stats,
)
from tickgauge.operators.runs import find_runs
from tickgauge.operators.series import Series
from tickgauge.scratch import materialize
from tickgauge.sources.schemas import DOCUMENT_FIELDS


def reconcile_stats(
    ticks: DataFrame, entries: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Compare each window's published mean with the mean of its ticks, within a relative ``tolerance``."""
    computed_avg = F.col("computed_avg")
    published_avg = F.col("published_avg")
    computed = moving_stats(drop_null_keys(ticks)).select(
        *WINDOW_KEY,
        F.col("avg_price").alias("computed_avg"),
        F.lit(True).alias("has_ticks"),
    )
    published = get_latest_entries(entries).select(
        *WINDOW_KEY,
        F.col("avg_price").alias("published_avg"),
        F.lit(True).alias("has_entry"),
    )
    within_tolerance = is_finite(computed_avg) & (
        F.abs(published_avg - computed_avg) <= tolerance * F.abs(computed_avg)
    )
    status = (
        F.when(F.col("has_entry").isNull(), "unpublished")
        .when(F.col("has_ticks").isNull(), "unexpected")
        .when(within_tolerance, "agrees")
        .otherwise("differs")
    )
    joined = computed.join(published, list(WINDOW_KEY), "full")
    return joined.select(
        *WINDOW_KEY, computed_avg, published_avg, status.alias("status")
    )


def stats_outages(
    ticks: DataFrame, entries: DataFrame, min_windows: int = 3, max_gap: int = HOUR
) -> DataFrame:
    """Find the ranges to backfill: runs of at least ``min_windows`` windows with ticks but no published statistics.

    Checks the shortest window per symbol. Windows without ticks end a run only after ``max_gap`` seconds.
    """
    expected = drop_null_keys(ticks).select(
        bin_end("timestamp", PANE_SECONDS).alias("timestamp"),
        "symbol",
        F.lit(1).alias("ticks"),
    )
    published = drop_null_keys(entries).filter(F.col("window") == LABELS[0])
    combined = expected.unionByName(
        published.select("timestamp", "symbol", F.lit(0).alias("ticks"))
    )
    windows = combined.groupBy("timestamp", "symbol").agg(
        F.sum("ticks").alias("ticks"), (F.min("ticks") == 0).alias("is_published")
    )
    series = Series(
        materialize(windows.filter(F.col("ticks") > 0), "due-windows"),
        ["symbol"],
        ["timestamp"],
    )
    is_outage = ~F.col("is_published") & (F.col("length") >= min_windows)
    return find_runs(
        series, "is_published", max_gap, {"ticks": F.sum}, is_outage
    ).select(
        "symbol",
        add_seconds("start_time", -PANE_SECONDS).alias("start_time"),
        "end_time",
        F.col("length").alias("windows"),
        "ticks",
    )


def reconcile_load(documents: DataFrame, store: DataFrame) -> DataFrame:
    """Count missing and surplus records in the store against the expected ``documents``, per hour and window label."""
    stored = store.withColumnsRenamed(
        {"event_time": "timestamp", "window_label": "window"}
    )
    combined = documents.select(
        *DOCUMENT_FIELDS, F.lit(False).alias("is_stored")
    ).unionByName(stored.select(*DOCUMENT_FIELDS, F.lit(True).alias("is_stored")))
    document_counts = combined.groupBy(*DOCUMENT_FIELDS).agg(
        F.count_if(~F.col("is_stored")).alias("expected"),
        F.count_if("is_stored").alias("stored"),
    )
    matched_count = F.least("expected", "stored")
    return document_counts.groupBy(
        bin_start("timestamp", HOUR).alias("hour_start"), "window"
    ).agg(
        F.sum("expected").alias("expected"),
        F.sum("stored").alias("stored"),
        F.sum(F.col("expected") - matched_count).alias("missing"),
        F.sum(F.col("stored") - matched_count).alias("surplus"),
    )


def compute_match_rates(ticks: DataFrame, entries: DataFrame) -> DataFrame:
    """Count the ticks that match statistics by exact timestamp and by last closed window, per symbol and window label.

    Both sides are aggregated to one row per join key first, so duplicates cannot fan out the join.
    """
    published = filter_labelled_entries(entries).groupBy("timestamp", "symbol")
    published = published.agg(
        *(F.bool_or(F.col("window") == label).alias(f"has_{label}") for label in LABELS)
    )
    tick_counts = (
        drop_null_keys(ticks)
        .groupBy("timestamp", "symbol")
        .agg(F.count("*").alias("ticks"))
    )
    panes = (
        tick_counts.join(published, ["timestamp", "symbol"], "left")
        .groupBy(bin_start("timestamp", PANE_SECONDS).alias("pane"), "symbol")
        .agg(
            F.sum("ticks").alias("ticks"),
            *(
                F.sum(F.when(F.col(f"has_{label}"), F.col("ticks"))).alias(
                    f"exact_{label}"
                )
                for label in LABELS
            ),
        )
    )
    windows = panes.select("*", explode_windows()).withColumn(
        "timestamp", bin_start("pane", F.col("seconds"))
    )
    joined = windows.join(published, ["timestamp", "symbol"], "left")
    exact_matches, has_last_closed = (
        F.coalesce(
            *(
                F.when(F.col("window") == label, F.col(f"{prefix}_{label}"))
                for label in LABELS
            )
        )
        for prefix in ("exact", "has")
    )
    return joined.groupBy("symbol", "window").agg(
        F.sum("ticks").alias("ticks"),
        F.zeroifnull(F.sum(exact_matches)).alias("exact_matches"),
        F.zeroifnull(F.sum(F.when(has_last_closed, F.col("ticks")))).alias(
            "last_closed_matches"
        ),
    )


def summarize_store(documents: DataFrame) -> DataFrame:
    """Return the count, time range and z-score checksum per symbol and window label, for comparing two loads."""
    abs_zscore = F.when(is_finite(F.col("zscore_price")), F.abs("zscore_price"))
    return documents.groupBy("symbol", "window").agg(
        F.count("*").alias("documents"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.sum(abs_zscore).alias("sum_abs_z"),
    )
