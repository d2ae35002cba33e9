"""Feed audits: offset gaps, redeliveries, arrival delays, partition skew, schema drift, poller health and late data."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickgauge.functions import layouts
from tickgauge.functions.json_fields import json_type, with_json_object
from tickgauge.functions.timebins import (
    HOUR,
    PANE_SECONDS,
    bin_end,
    bin_start,
    explode_windows,
    seconds_between,
)
from tickgauge.operators.codec import payload_text
from tickgauge.operators.ingest import with_quote
from tickgauge.operators.series import Series, max_fold, nearest
from tickgauge.scratch import materialize

ALLOWED_LATENESS_SECONDS = (0, 10, 30, 60, 300, 1800)
DELAY_THRESHOLDS = {"10s": 10, "1m": 60, "10m": 600, "1h": 3600}
_MIN_HTTP_ERROR_STATUS = 400


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages in each partition."""
    messages = _union_topics(topics).select(
        "topic", "msg_partition", "msg_offset", "msg_time"
    )
    with_previous = Series(messages, ["msg_partition", "topic"], ["msg_offset"]).scan(
        before={
            "offset_before": nearest(F.col("msg_offset")),
            "time_before": nearest(F.col("msg_time")),
        }
    )
    first_missing = F.col("offset_before") + 1
    return with_previous.filter(first_missing < F.col("msg_offset")).select(
        "topic",
        "msg_partition",
        first_missing.alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        F.try_subtract("msg_offset", first_missing).alias("lost"),
        "time_before",
        F.col("msg_time").alias("time_after"),
    )


def partition_load(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each partition's ``share`` of its topic's messages, and its most frequent key.

    Partitions are consumed sequentially, so the largest one is a job's bottleneck. Adding partitions only helps
    when ``top_key_share`` is small.
    """
    key_counts = (
        _union_topics(topics).groupBy("topic", "msg_partition", "msg_key").count()
    )
    partition_stats = key_counts.groupBy("topic", "msg_partition").agg(
        F.sum("count").alias("messages"),
        F.count("*").alias("keys"),
        F.min_by("msg_key", F.struct(-F.col("count"), "msg_key")).alias("top_key"),
        (F.max("count") / F.sum("count")).alias("top_key_share"),
    )
    return partition_stats.withColumn(
        "share", F.col("messages") / F.sum("messages").over(Window.partitionBy("topic"))
    )


def summarize_redeliveries(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report redelivered payloads and the longest redelivery delay, per topic and hour of first arrival.

    That delay is how long a job must retain deduplication state to catch every duplicate. Only payload hashes
    are shuffled.
    """
    non_empty = _union_topics(topics).filter(F.length("msg_value") > 0)
    payload_stats = non_empty.groupBy("topic", F.unhex(F.sha2("msg_value", 256))).agg(
        (F.count("*") - 1).alias("copies"),
        F.min("msg_time").alias("first"),
        F.max("msg_time").alias("last"),
    )
    return payload_stats.groupBy(
        "topic", bin_start("first", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("payloads"),
        F.count_if(F.col("copies") > 0).alias("redelivered"),
        F.sum("copies").alias("extra_copies"),
        F.max(seconds_between("first", "last")).alias("longest_repeat_seconds"),
    )


def summarize_arrival_delays(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the delay from event ``timestamp`` to arrival for decoded messages, per topic and arrival hour.

    For the three topics, this is the latency of polling, window closing and scoring respectively. Messages
    ``ahead`` of the broker's clock advance watermarks prematurely, so on-time messages are treated as late.
    """
    times = _union_topics(
        {
            name: messages.select("msg_time", "timestamp")
            for name, messages in topics.items()
        }
    )
    delay = seconds_between("timestamp", "msg_time")
    by_hour = times.filter(delay.isNotNull()).groupBy(
        "topic", bin_start("msg_time", HOUR).alias("hour_start")
    )
    return by_hour.agg(
        F.count("*").alias("messages"),
        F.count_if(delay < 0).alias("ahead"),
        *(
            F.count_if(delay > seconds).alias(f"over_{name}")
            for name, seconds in DELAY_THRESHOLDS.items()
        ),
        F.min(delay).alias("least_delay_seconds"),
        F.max(delay).alias("greatest_delay_seconds"),
    )


def profile_payload_fields(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each topic's top-level payload fields: JSON type, frequency, and first and last occurrence."""
    # Append a null sentinel so that payloads are counted in the same pass as their fields.
    inline_fields = F.inline(F.concat("fields", F.array(F.lit(None))))
    fields = _with_field_types(_union_topics(topics)).select(
        "topic", "msg_time", inline_fields
    )
    by_field_type = fields.groupBy("topic", "field", "json_type")
    counts = by_field_type.agg(
        F.count("*").alias("messages"),
        F.min("msg_time").alias("first_seen"),
        F.max("msg_time").alias("last_seen"),
    )
    counts = materialize(counts, "field-counts")
    totals = counts.filter(F.col("field").isNull()).select(
        "topic", F.col("messages").alias("objects")
    )
    profile = counts.filter(F.col("field").isNotNull()).join(
        F.broadcast(totals), "topic"
    )
    share = (F.col("messages") / F.col("objects")).alias("share")
    return profile.select(
        "topic", "field", "json_type", "messages", share, "first_seen", "last_seen"
    )


def _with_field_types(messages: DataFrame) -> DataFrame:
    """Add ``fields``: the payload's distinct (``field``, ``json_type``) pairs, or null if it is not a JSON object."""

    def make_field_struct(field: Column, type_name: Column) -> Column:
        return F.struct(field.alias("field"), type_name.alias("json_type"))

    def match_layout(layout: layouts.Layout) -> Column:
        field_types = F.array(
            *(
                make_field_struct(F.lit(name), F.lit(spec.json_type))
                for name, spec in layout.items()
            )
        )
        return F.when(layouts.matches_layout(payload_text(), layout), field_types)

    fast_parsed = messages.withColumn(
        "fields",
        F.coalesce(*map(match_layout, (layouts.TICK, layouts.PACKED, layouts.FLAT))),
    )
    parsed = with_json_object(
        fast_parsed,
        "_parsed",
        F.when(F.isnull("fields"), payload_text()),
        "map<string, variant>",
    )
    inferred = F.transform(
        F.map_entries("_parsed"),
        lambda entry: make_field_struct(entry["key"], json_type(entry["value"])),
    )
    return parsed.withColumn("fields", F.coalesce("fields", F.array_distinct(inferred)))


def poller_health(responses: DataFrame) -> DataFrame:
    """Report polls, ticks, timeouts, HTTP errors and the longest gap between polls, per poller and hour."""
    outcomes = with_quote(responses).select(
        "poller_id",
        "fetched_at",
        "poll_id",
        "http_status",
        F.col("quote").isNotNull().alias("is_tick"),
    )
    polls = Series(
        materialize(outcomes.distinct(), "polls"),
        ["poller_id"],
        ["fetched_at", "poll_id"],
    )
    with_previous = polls.scan(before={"previous_poll": nearest(F.col("fetched_at"))})
    return with_previous.groupBy(
        "poller_id", bin_start("fetched_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("polls"),
        F.count_if("is_tick").alias("ticks"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(F.col("http_status") >= _MIN_HTTP_ERROR_STATUS).alias("http_errors"),
        F.max(seconds_between("previous_poll", "fetched_at")).alias(
            "longest_wait_seconds"
        ),
    )


def sweep_allowed_lateness(
    ticks: DataFrame, lateness_seconds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the dropped ticks and affected windows for each window label and allowed lateness.

    A tick is dropped if its window ended at or before the watermark: the maximum event time among earlier
    arrivals, minus the allowed lateness.
    """
    # The offset distinguishes duplicates, so a burst of them with one arrival time can be distributed across tasks.
    arrivals = ticks.select("msg_time", "msg_offset", "symbol", "timestamp")
    valid_arrivals = materialize(
        arrivals.filter(F.col("timestamp").isNotNull()), "arrivals"
    )
    scanned = Series(valid_arrivals, [], ["msg_time"], ties=True).scan(
        before={"high_mark": max_fold(F.col("timestamp"))}
    )
    # No window closes before the tick's pane does, so on-time ticks (the majority) are filtered out before the explode.
    late_ticks = scanned.filter(
        seconds_between(bin_end("timestamp", PANE_SECONDS), "high_mark")
        >= min(lateness_seconds)
    )

    def explode_scenarios(df: DataFrame) -> DataFrame:
        return df.select("*", explode_windows()).withColumn(
            "allowance_seconds", F.explode(F.lit(list(lateness_seconds)))
        )

    scenario_keys = ["window", "allowance_seconds"]
    dropped_counts = (
        explode_scenarios(late_ticks)
        .withColumn("window_end", bin_end("timestamp", F.col("seconds")))
        .filter(
            seconds_between("window_end", "high_mark") >= F.col("allowance_seconds")
        )
        .groupBy(*scenario_keys, "symbol", "window_end")
        .agg(F.count("*").alias("dropped"))
    )
    totals = explode_scenarios(valid_arrivals.agg(F.count("*").alias("ticks")))
    return (
        totals.unionByName(dropped_counts, allowMissingColumns=True)
        .groupBy(*scenario_keys)
        .agg(
            F.sum("ticks").alias("ticks"),
            F.zeroifnull(F.sum("dropped")).alias("dropped"),
            F.count("dropped").alias("windows_hit"),
        )
    )


def _union_topics(topics: Mapping[str, DataFrame]) -> DataFrame:
    topic_dfs = (
        messages.withColumn("topic", F.lit(name)) for name, messages in topics.items()
    )
    return reduce(DataFrame.unionByName, topic_dfs)
