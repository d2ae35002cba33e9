"""Loading and small-file compaction for z-score documents. Compaction is safe during concurrent appends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.functions.statistics import is_finite
from tickgauge.functions.timebins import utc_date
from tickgauge.sources.layers import TARGET_FILE_BYTES, LayeredTable
from tickgauge.sources.schemas import STORED_SCORE_SCHEMA

_PARTITION_COLUMNS = ("window", "event_date")


def document_table(path: str) -> LayeredTable:
    """Return the table of all loaded documents, unmodified and partitioned by window label and UTC event date."""
    return LayeredTable(
        path,
        f"{STORED_SCORE_SCHEMA}, window string, event_date date",
        _PARTITION_COLUMNS,
    )


def load_documents(store: DataFrame, table: str) -> None:
    """Atomically append documents to a ``document_table``."""
    partition_cols = {
        "window": F.col("window_label"),
        "event_date": utc_date("event_time"),
    }
    document_table(table).append(store.withColumns(partition_cols))


def compact_documents(
    spark: SparkSession, table: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a ``document_table`` and return per-partition statistics with file counts before and after.

    Partitions without small files are skipped, and concurrent appends are preserved.
    """
    target_table = document_table(table)
    files_before_df = target_table.inventory(spark).select(
        *_PARTITION_COLUMNS, F.col("files").alias("files_before")
    )
    target_table.compact(spark, target_bytes)

    compacted_df = target_table.read(spark)
    score = F.col("zscore_price")
    partition_stats_df = compacted_df.groupBy(*_PARTITION_COLUMNS).agg(
        F.min("window_label").alias("label"),
        F.count("*").alias("documents"),
        F.count_distinct("symbol").alias("symbols"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.sum(F.when(is_finite(score), F.abs(score))).alias("sum_abs_z"),
    )
    files_after_df = target_table.inventory(spark).withColumnsRenamed(
        {"files": "files_after", "bytes": "bytes_after"}
    )
    metrics_df = partition_stats_df.unionByName(
        files_before_df, allowMissingColumns=True
    ).unionByName(files_after_df, allowMissingColumns=True)
    report_df = metrics_df.groupBy(*_PARTITION_COLUMNS).agg(
        *(
            F.max(name).alias(name)
            for name in metrics_df.drop(*_PARTITION_COLUMNS).columns
        )
    )
    # Use the label from the data, since partition directory names do not distinguish empty strings from null.
    return report_df.withColumn("window", F.col("label")).drop("label")
