"""Predefined reports. Each applies one operator to the full ``documents`` or ``pages`` table in a folder."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.llm import bpe, warc_reader
from tickgauge.llm.exact_dedup import deduplicate_corpus
from tickgauge.llm.jaccard_join import jaccard_components
from tickgauge.llm.license_scan import find_licenses
from tickgauge.llm.license_templates import MENTIONS
from tickgauge.llm.packing import pack_documents
from tickgauge.llm.passage_dedup import remove_repeated_passages
from tickgauge.llm.quality import evaluate_quality
from tickgauge.llm.secret_scan import BASE_RULES, DEFAULT_RULES, find_secrets
from tickgauge.llm.similarity import Similarity
from tickgauge.llm.url_filter import evaluate_urls
from tickgauge.llm.warc_writer import write_archives
from tickgauge.scratch import new_scratch_path

# The crawl's URL filter rules, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_table(spark, folder, "documents"), Similarity(width=4, threshold=0.85)
    )


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return the captures.

    Size and digest are computed from the stored payload. A revisit uses the payload of the page it ``refers_to``.
    """
    archive_path = new_scratch_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archive_path)
    metadata_fields = F.when(
        F.col("record_type") == "metadata", F.col("payload").cast("string")
    )
    page_id = (
        warc_reader.field(metadata_fields, "page-id").cast("long").alias("page_id")
    )
    columns = (
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        page_id,
    )
    captures = warc_reader.assemble_captures(
        warc_reader.read_records(spark, archive_path).select(*columns)
    )
    stored_response = F.coalesce("original.response", "response")
    return warc_reader.resolve_revisits(captures).select(
        F.get("metadata.page_id", 0).alias("page_id"),
        stored_response["payload_bytes"].alias("payload_bytes"),
        stored_response["payload_digest"].alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        F.get("original.metadata.page_id", 0).alias("refers_to"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    results = deduplicate_corpus(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's credential spans as ``kind:start:end``, with counts and a hash for the base kinds.

    The span of a base kind covers the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in DEFAULT_RULES
    ]
    return find_secrets(read_table(spark, folder, "documents"), rules).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report which documents retain them."""
    removed_chars = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        F.sort_array(F.array_distinct("removed.kept_in")).alias("kept_in_doc_ids"),
        "removed",
        "text",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, then hash its token IDs and its decoded text."""
    vocabulary = bpe.Vocabulary()
    return bpe.decode(
        bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.TOKEN_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licenses that it mentions or quotes.

    The base columns cover only the license names in ``MENTIONS``. ``score`` is the fraction of words matched by any
    template.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    mentions = F.filter(
        "matches",
        lambda match: match["template"].isin([template.name for template in MENTIONS]),
    )
    return (
        find_licenses(read_table(spark, folder, "documents"))
        .withColumn("mentions", mentions)
        .select(
            "doc_id",
            "n_words",
            F.size("mentions").cast("long").alias("n_base"),
            F.array_min("mentions.start").alias("first_word"),
            F.array_max("mentions.start").alias("last_word"),
            format_labels("mentions").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.col("coverage").alias("score"),
        )
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and list each chunk with its position and checksum."""
    chunks = pack_documents(read_table(spark, folder, "documents"), bpe.Vocabulary())
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return evaluate_urls(read_table(spark, folder, "pages"), rules)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or outliers within their language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.round("distance", 3).alias("distance"),
    )


REPORTS = (
    quality_verdicts,
    url_verdicts,
    exact_duplicates,
    near_duplicate_components,
    repeated_passages,
    secret_spans,
    license_labels,
    archived_captures,
    token_round_trip,
    packed_pieces,
)
