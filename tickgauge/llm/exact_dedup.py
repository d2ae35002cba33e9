"""Exact deduplication of new documents against an indexed history and against each other.

Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated as empty. The index is
a minimal perfect hash table that maps each distinct digest in the history to its canonical document. A digest match
alone never drops a document: its text is also compared byte for byte with the canonical document's.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickgauge.llm.perfect_hash import KEYS_PER_SHARD, build_table, lookup_digests
from tickgauge.llm.texts import select_texts_with_id, sanitize_text, join_texts
from tickgauge.scratch import Scratch, materialize

_DOCUMENT_KEYS = ["doc_id", "digest"]
_GROUP_KEYS = ["keep_id", "digest"]


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the normalised ``text`` column."""
    return F.unhex(F.sha2(_normalise_text(), 256))


def build_index(
    history_df: DataFrame, keys_per_shard: int = KEYS_PER_SHARD
) -> DataFrame:
    """Build an index from each text digest in ``history_df`` to its lowest ``doc_id``. Save the result to reuse it."""
    canonical_df = (
        select_texts_with_id(history_df)
        .groupBy(text_digest().alias("digest"))
        .agg(F.min("doc_id").alias("winner"))
    )
    with Scratch() as scratch:
        return materialize(
            build_table(scratch.materialize(canonical_df, "winners"), keys_per_shard),
            "digest-index",
        )


def deduplicate(
    docs_df: DataFrame, index_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Flag duplicates in ``docs_df``, which may overlap the ``history_df`` that ``index_df`` was built from.

    Returns one row per document. ``keep_id`` is the text's canonical id in the history, or else the lowest ``doc_id``
    with that text. ``kept`` is true if ``doc_id`` equals ``keep_id``, ``group_size`` counts the documents in
    ``docs_df`` with that text, and ``digest`` is its SHA-256. If a canonical document was changed or removed from the
    history, its text is treated as new. Rows with the same id and text are one document, and ``n_rows`` counts them.
    Rows with a null ``doc_id`` are excluded.
    """
    texts_df = select_texts_with_id(docs_df)
    with Scratch() as scratch:
        digests_df = texts_df.groupBy("doc_id", text_digest().alias("digest")).agg(
            F.count("*").alias("n_rows")
        )
        digests_df = scratch.materialize(digests_df, "digests")
        distinct_df = scratch.materialize(
            digests_df.groupBy("digest").agg(F.min("doc_id").alias("least")), "distinct"
        )
        keep_id = F.coalesce("winner", "least").alias("keep_id")
        in_history = F.col("winner").isNotNull().alias("known")
        canonical_df = scratch.materialize(
            lookup_digests(distinct_df, index_df).select("digest", keep_id, in_history),
            "keepers",
        )
        matches_df = scratch.materialize(
            digests_df.join(canonical_df, "digest"), "claims"
        )

        reassigned_df = _resolve_hash_collisions(
            matches_df.filter(F.col("doc_id") != F.col("keep_id")),
            texts_df,
            select_texts_with_id(history_df),
            scratch,
        )
        verified_df = matches_df.join(reassigned_df, _DOCUMENT_KEYS, "left").withColumn(
            "keep_id", F.coalesce("regrouped", "keep_id")
        )
        sizes_df = scratch.materialize(
            verified_df.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("group_size")),
            "group-sizes",
        )
        is_canonical = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        result_df = verified_df.join(sizes_df, _GROUP_KEYS).select(
            "doc_id", "keep_id", "group_size", is_canonical, "digest", "n_rows"
        )
        return materialize(result_df, "exact-duplicates")


def deduplicate_corpus(docs_df: DataFrame) -> DataFrame:
    """Run ``deduplicate`` on a corpus with no existing index, keeping the lowest ``doc_id`` for each text.

    The lower half of the id range is indexed as the history, and all documents are looked up in that index.
    """
    min_id, max_id = (
        select_texts_with_id(docs_df).agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    history_df = docs_df.filter(
        F.col("doc_id") <= (0 if min_id is None else (min_id + max_id) // 2)
    )
    return deduplicate(docs_df, build_index(history_df), history_df)


def _normalise_text() -> Column:
    return F.regexp_replace(sanitize_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def _resolve_hash_collisions(
    candidates_df: DataFrame,
    texts_df: DataFrame,
    history_df: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the candidates that differ from their canonical text, with their lowest id per text as ``regrouped``."""

    def fetch_texts(keys_df: DataFrame, source_df: DataFrame) -> DataFrame:
        joined_df = join_texts(keys_df, source_df).withColumn("text", _normalise_text())
        # Avoid an equality predicate: as a join key, the hash would be computed for every text, not just the matches.
        return joined_df.filter(
            F.startswith(F.unhex(F.sha2("text", 256)), F.col("digest"))
        )

    canonical_df = candidates_df.select(
        F.col("keep_id").alias("doc_id"), "digest", "known"
    ).distinct()
    canonical_df = scratch.materialize(canonical_df, "claimed-winners")
    originals_df = fetch_texts(canonical_df.filter("known"), history_df).unionByName(
        fetch_texts(canonical_df.filter("not known"), texts_df)
    )
    originals_df = originals_df.select(
        F.col("doc_id").alias("keep_id"), "digest", F.col("text").alias("original")
    ).distinct()
    pairs_df = fetch_texts(candidates_df, texts_df).join(
        scratch.materialize(originals_df, "originals"), _GROUP_KEYS, "left"
    )
    mismatched_df = (
        pairs_df.filter(~F.col("text").eqNullSafe(F.col("original")))
        .select(*_DOCUMENT_KEYS, "text")
        .distinct()
    )
    mismatched_df = scratch.materialize(mismatched_df, "strays")
    min_ids_df = scratch.materialize(
        mismatched_df.groupBy("text").agg(F.min("doc_id").alias("regrouped")),
        "stray-groups",
    )
    return mismatched_df.join(min_ids_df, "text").drop("text")
