"""Evaluate URLs against allow and block rules using a sort-merge range join.

The join key is the host with its labels reversed, followed by the path, so each rule covers the interval of keys that
have its key as a prefix. A URL has one key for its host and one for each parent domain. Rules and URLs are
range-partitioned and sorted together; a single sweep with a stack of open, nested rules then finds the longest prefix
match for every key. Neither side is broadcast, so the rule table can be as large as the URL table.
"""

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.texts import sanitize_text
from tickgauge.operators.groups import top_n_per_key
from tickgauge.scratch import materialize
from tickgauge.session import task_count

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Keys sampled per range partition, and bytes kept per sampled key. Sampling only affects partition boundaries.
_SAMPLES_PER_RANGE = 20
_SAMPLED_BYTES = 200
_PAGE_KEYS = ["page_id", "host", "path"]


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` and its ``verdict`` for each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A row of ``rules`` (``host``,
    ``path``, ``verdict``) matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, then the longer host, then ``block`` over ``allow``. Rules without a host or verdict are
    ignored.

    If no rule matches, ``rule`` is null. The verdict then falls back to that of the normalized host (without userinfo,
    port and trailing dots), and finally to ``default``. Rows are deduplicated by ``page_id``, host and path;
    ``page_id`` may be null.
    """
    url = sanitize_text("url")
    host = _ascii_lower(F.regexp_extract(url, _URL_PATTERN, 1))
    path = F.regexp_extract(url, _URL_PATTERN, 2)
    parsed_urls = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        host.alias("host"),
        path.alias("path"),
    )
    intervals = materialize(_build_rule_intervals(rules), "url-rules")
    max_depth = intervals.agg(F.max("depth")).first()[0] or 1
    entries = _build_lookup_points(parsed_urls, max_depth).unionByName(
        intervals, allowMissingColumns=True
    )

    sorted_entries = (
        _assign_range_partitions(entries)
        .sortWithinPartitions("range", "key", F.desc_nulls_last("rule"))
        .drop("tiebreak")
    )
    candidates = sorted_entries.mapInArrow(
        _sweep_intervals, sorted_entries.schema.toNullable()
    )
    has_match = F.col("rule").isNotNull()
    precedence = [
        (has_match & F.col("as_written")).desc(),
        F.length("rule").desc(),
        F.col("depth").desc(),
    ]
    best_matches = top_n_per_key(
        candidates.drop("range", "key"), _PAGE_KEYS, precedence, 1
    )
    rule = F.when(F.col("as_written"), F.col("rule"))
    verdict = F.coalesce("verdict", F.lit(default))
    return best_matches.select(
        *_PAGE_KEYS, rule.alias("rule"), verdict.alias("verdict")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _reverse_host_labels(host_col: str) -> Column:
    return F.reverse(F.split(host_col, r"\."))


def _build_sort_key(labels: Column) -> Column:
    """Build the key ``<reversed host>#<path>``. Hosts never contain ``#``, so one host cannot prefix-match another."""
    return (
        F.concat(F.array_join(labels, "."), F.lit("#"), "path")
        .cast("binary")
        .alias("key")
    )


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    valid_rules = rules.select(
        _ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    valid_rules = valid_rules.filter(
        F.col("host").rlike(r"\A[^/?#]+\z") & F.col("verdict").isNotNull()
    )
    deduplicated = valid_rules.groupBy("host", "path").agg(
        F.max("verdict").alias("verdict")
    )
    labels = _reverse_host_labels("host")
    rule = F.concat("host", "path").alias("rule")
    return deduplicated.select(
        _build_sort_key(labels), F.size(labels).alias("depth"), rule, "verdict"
    )


def _build_lookup_points(parsed_urls: DataFrame, max_depth: int) -> DataFrame:
    """Build lookup keys for each URL's original and normalized host, one per domain level up to ``max_depth``."""
    normalized_host = F.regexp_replace(
        F.substring_index("host", "@", -1), r"(?<!\.)\.*+(:\d*+)?\z", ""
    )
    variants = parsed_urls.withColumn(
        "spelling", F.explode(F.array_distinct(F.array("host", normalized_host)))
    )
    variants = variants.withColumns(
        {
            "labels": _reverse_host_labels("spelling"),
            "as_written": F.expr("spelling = host"),
        }
    )
    domains = variants.withColumn(
        "depth",
        F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max_depth)))),
    )
    return domains.select(
        *_PAGE_KEYS,
        "as_written",
        "depth",
        _build_sort_key(F.slice("labels", 1, F.col("depth")))
    )


def _assign_range_partitions(entries: DataFrame) -> DataFrame:
    """Assign each lookup key to its ``range`` partition, and replicate each rule to all partitions that it overlaps.

    Boundaries are defined by key and then by a hash of the page, so even a single hot URL can span many partitions.
    """
    num_partitions = task_count(entries.sparkSession)
    entries = entries.withColumn("tiebreak", F.xxhash64("page_id", "key"))
    sample = entries.select(F.substring("key", 1, _SAMPLED_BYTES), "tiebreak").orderBy(
        F.xxhash64("tiebreak")
    )
    sampled_keys = sorted(
        (bytes(key), tiebreak)
        for key, tiebreak in sample.take(num_partitions * _SAMPLES_PER_RANGE)
    )
    boundaries = sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]

    def get_partition_ids(key: bytes, tiebreak: int, is_rule: bool) -> range:
        lower, upper = ((key,), (key + b"\xff",)) if is_rule else [(key, tiebreak)] * 2
        return range(
            bisect_right(boundaries, lower), bisect_right(boundaries, upper) + 1
        )

    @F.arrow_udf("array<int>")
    def partition_ids_udf(
        keys: pa.Array, tiebreaks: pa.Array, is_rule: pa.Array
    ) -> pa.Array:
        partition_ids = map(
            get_partition_ids,
            keys.to_pylist(),
            tiebreaks.to_pylist(),
            is_rule.to_pylist(),
        )
        return pa.array(map(list, partition_ids), pa.list_(pa.int32()))

    assigned = entries.withColumn(
        "range",
        F.explode(partition_ids_udf("key", "tiebreak", F.col("rule").isNotNull())),
    )
    return assigned.repartitionById(num_partitions, "range")


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set each lookup row's ``rule`` and ``verdict`` from the innermost open interval, and drop the rule rows."""
    rule_stack = [(b"", None, None)]
    for batch in batches:
        matches = []
        for key, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "rule", "verdict"))
        ):
            while not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is None:
                matches.append(rule_stack[-1])
            else:
                rule_stack.append((key, rule, verdict))
        lookup_rows = batch.filter(batch["rule"].is_null())
        for i, name in enumerate(("rule", "verdict"), 1):
            values = pa.array([match[i] for match in matches], lookup_rows[name].type)
            lookup_rows = lookup_rows.set_column(
                lookup_rows.schema.get_field_index(name), name, values
            )
        yield lookup_rows
