"""Stores for z-score documents, partitioned by window label.

Documents are written in batches called *loads*. Appending a load is idempotent, so the load job can
safely replay a batch after a crash. Besides its four data fields, each document records its load time
and its lineage back to the source message element.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.functions.timebins import LABELS, utc_date
from tickgauge.scratch import cached
from tickgauge.sources.schemas import DOCUMENT_SCHEMA, DOCUMENT_FIELDS, MESSAGE_ID
from tickgauge.sources.tables import ParquetTable

_LINEAGE_COLUMNS = ("load_id", *MESSAGE_ID, "position")
_RECORD_SCHEMA = f"{DOCUMENT_SCHEMA}, loaded_at timestamp, load_id string, msg_partition bigint, msg_offset bigint, position int"


class Store(ABC):
    """Base class for the load job's document sinks."""

    def append(self, documents: DataFrame, load_id: str) -> None:
        """Write one load of ``codec.decode_zscore_documents`` output, which must also have a ``loaded_at`` column."""
        self._write(
            documents.withColumn("load_id", F.lit(load_id)).select(
                *DOCUMENT_FIELDS, "loaded_at", *_LINEAGE_COLUMNS
            )
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the four data fields of all stored documents."""
        return self._records(spark).select(*DOCUMENT_FIELDS)

    def history(self, spark: SparkSession) -> DataFrame:
        """Read all stored documents as ``schemas.STORED_SCORE_SCHEMA``, the schema used by reports and models."""
        return self._records(spark).select(
            F.xxhash64(*_LINEAGE_COLUMNS).alias("doc_id"),
            F.col("timestamp").alias("event_time"),
            "symbol",
            F.col("window").alias("window_label"),
            "zscore_price",
            "loaded_at",
        )

    @abstractmethod
    def _write(self, records: DataFrame) -> None:
        """Write the records of one load, overwriting any previous attempt."""

    @abstractmethod
    def _records(self, spark: SparkSession) -> DataFrame:
        """Read the records of all loads."""


@dataclass(frozen=True)
class FolderStore(Store):
    """A Parquet store partitioned by window label, load date and load ID.

    Each load is written in a single pass, and no partition is created for a label without documents.
    """

    path: str

    def _write(self, records: DataFrame) -> None:
        self._table().replace(records.withColumn("load_date", utc_date("loaded_at")))

    def _records(self, spark: SparkSession) -> DataFrame:
        return self._table().read(spark)

    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.path,
            f"{_RECORD_SCHEMA}, load_date date",
            ("window", "load_date", "load_id"),
        )


@dataclass(frozen=True)
class MongoStore(Store):
    """One MongoDB collection per label, named ``<collection>-<label>``. Requires the MongoDB Spark connector.

    The connector upserts by ``_id``, which is derived from the lineage columns and is stable across replays.

    Attributes:
        uri: The connection string, including any credentials.
        database: The database name.
        collection: The name prefix shared by the six collections.
        options: Additional connector options.
        connector: The connector's Spark data source name.
    """

    uri: str = field(repr=False)
    database: str
    collection: str = "zscores"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "mongodb"

    def _write(self, records: DataFrame) -> None:
        with cached(
            records.withColumn("_id", F.concat_ws(":", *_LINEAGE_COLUMNS))
        ) as load_df:
            labels_present = load_df.agg(F.collect_set("window")).first()[0]
            for label in labels_present:
                writer = load_df.filter(F.col("window") == label).write.format(
                    self.connector
                )
                writer.options(**self._options(label)).mode("append").save()

    def _records(self, spark: SparkSession) -> DataFrame:
        collection_dfs = (
            spark.read.format(self.connector)
            .schema(_RECORD_SCHEMA)
            .options(**self._options(label))
            .load()
            for label in LABELS
        )
        return reduce(DataFrame.unionByName, collection_dfs)

    def _options(self, label: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": f"{self.collection}-{label}",
            **self.options,
        }
