"""Batch queries on the topics and the poller response log: flattening, scoring, reconciliation and audits."""

from pyspark.sql import DataFrame, SparkSession

from tickgauge.operators import audits, quality, reconciliation, zscores
from tickgauge.operators.codec import (
    decode_stats,
    decode_ticks,
    decode_zscores,
    stats_entries,
    decode_zscore_documents,
)
from tickgauge.operators.ingest import drop_null_keys
from tickgauge.sources.dataset import STATS, TICKS, ZSCORES, Dataset


def parse_stats_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten both message layouts of the statistics topic into one row per entry.

    Consumers get one schema regardless of the producer's layout. Entries are returned as written, including
    duplicates and unknown labels.
    """
    return stats_entries(Dataset(spark, folder).messages(STATS)).drop("msg_time")


def parse_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the z-score topic into the documents that a load would store, each with its position in the topic.

    Use it to preview a load or to trace a stored score to its source message. One row per element with a known
    label.
    """
    return decode_zscore_documents(Dataset(spark, folder).messages(ZSCORES)).drop(
        "msg_time"
    )


def zscore_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each exact-time z-score to its source tick and statistics entry.

    Published messages contain only the scores; these rows add the input price, mean and standard deviation. One
    row per tick and entry with the same symbol and timestamp.
    """
    return zscores.score_at_same_instant(*_load_ticks_and_entries(spark, folder))


def zscore_packed(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the z-score job's messages in batch, including those it has not emitted yet.

    Use it to validate or repair the z-score topic. One row per symbol and timestamp that has both a tick and packed
    statistics.
    """
    data = Dataset(spark, folder)
    stats = zscores.filter_packed_stats(decode_stats(data.messages(STATS)))
    return zscores.score_at_window_ends(
        drop_null_keys(decode_ticks(data.messages(TICKS))), stats
    )


def zscore_asof_published(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tick against the latest published statistics at or before its timestamp.

    Scoring continues during a statistics outage, and ``stats_timestamp`` shows how stale the baseline is.
    One row per tick message and label.
    """
    return zscores.score_as_of(*_load_ticks_and_entries(spark, folder))


def stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the published means with those recomputed from the raw ticks.

    Late ticks, restarts and lost messages all cause mismatches. One row per window on either side, marked
    ``agrees``, ``differs``, ``unpublished`` or ``unexpected``.
    """
    return reconciliation.reconcile_stats(*_load_ticks_and_entries(spark, folder))


def stats_outages(spark: SparkSession, folder: str) -> DataFrame:
    """List the intervals in which a symbol had ticks but no published statistics.

    These are the ranges that a backfill must cover. One row per run of at least three unpublished 30-second
    windows.
    """
    return reconciliation.stats_outages(*_load_ticks_and_entries(spark, folder))


def join_match_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ticks that match statistics under the exact-time and last-closed join rules.

    An inner join silently drops unmatched ticks, so check this first when there are fewer scores than expected.
    One row per symbol and label.
    """
    return reconciliation.compute_match_rates(*_load_ticks_and_entries(spark, folder))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the z-score topic with the store to find hours with missing or extra documents.

    Identical documents are matched one to one, which detects duplicate loads as well as missed ones. One row per
    hour and label, with the ``missing`` and ``surplus`` documents.
    """
    data = Dataset(spark, folder)
    return reconciliation.reconcile_load(
        decode_zscore_documents(data.messages(ZSCORES)), data.score_store()
    )


def lateness_allowance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how many ticks each window size would drop under six allowed-lateness settings.

    This quantifies the trade-off: allowing more lateness drops fewer ticks but delays every result. One row per
    label and setting.
    """
    return audits.sweep_allowed_lateness(
        decode_ticks(Dataset(spark, folder).messages(TICKS))
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the missing offset ranges in the three topics.

    The jobs skip lost offsets, so nothing else reports them. One row per gap, with the arrival times before and
    after it.
    """
    data = Dataset(spark, folder)
    return audits.find_offset_gaps(
        {topic: data.envelopes(topic) for topic in (TICKS, STATS, ZSCORES)}
    )


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Report each topic's partition skew and the most frequent key in each partition.

    The largest partition is the bottleneck for every job on its topic. One row per topic and partition.
    """
    data = Dataset(spark, folder)
    return audits.partition_load(
        {topic: data.envelopes(topic) for topic in (TICKS, STATS, ZSCORES)}
    )


def redelivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the frequency and delay of payload redeliveries in each topic.

    Deduplication state must be retained long enough to cover the redelivery delay. One row per topic and hour of
    first arrival.
    """
    data = Dataset(spark, folder)
    return audits.summarize_redeliveries(
        {topic: data.messages(topic) for topic in (TICKS, STATS, ZSCORES)}
    )


def stage_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the latency from event time to topic arrival for ticks, statistics and z-scores.

    Comparing the topics shows which stage adds the delay. One row per topic and hour of arrival.
    """
    data = Dataset(spark, folder)
    decoders = {TICKS: decode_ticks, STATS: decode_stats, ZSCORES: decode_zscores}
    return audits.summarize_arrival_delays(
        {topic: decode(data.messages(topic)) for topic, decode in decoders.items()}
    )


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Detect schema drift by profiling the top-level fields and JSON types in each topic.

    Parsing with a declared schema silently turns a renamed or retyped field into nulls. One row per topic, field
    and type, with its first-seen and last-seen times.
    """
    data = Dataset(spark, folder)
    return audits.profile_payload_fields(
        {topic: data.messages(topic) for topic in (TICKS, STATS, ZSCORES)}
    )


def poller_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report each poller's hourly yield, failures and longest gap.

    A throttled or stalled poller leaves fewer ticks in its symbols' windows. One row per poller and hour.
    """
    return audits.poller_health(Dataset(spark, folder).response_log().read(spark))


def poller_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Find pollers whose prices deviate from those of other pollers for the same symbol and time.

    A poller behind a stale cache looks healthy in isolation. One row per poller that shares a symbol with another;
    price gaps are measured as log ratios.
    """
    return quality.poller_agreement(Dataset(spark, folder).response_log().read(spark))


def _load_ticks_and_entries(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    data = Dataset(spark, folder)
    return decode_ticks(data.messages(TICKS)), stats_entries(data.messages(STATS))
