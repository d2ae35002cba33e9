"""Plain partitioned Parquet tables for append-only jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickgauge.scratch import Scratch
from tickgauge.session import overridden
from tickgauge.sources import files

# Adaptive query execution coalesces the buckets of a small table and further splits those of a large one.
_BUCKETS_PER_PARTITION = 16

# With one open writer per label, a task avoids sorting and spilling its output. If it exceeds this many partitions,
# it falls back to sorting the remaining rows. Each open writer buffers a row group, so row groups are kept small.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
_FILE_OPTIONS = {"parquet.block.size": str(16 << 20)}


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*columns).limit(0)


def clustered(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Rebalance ``df`` to write a few evenly sized files per partition, avoiding single-task bottlenecks.

    Rows are hashed into buckets on timestamp and string columns only. A computed number may differ in
    its last digit when a task is retried, which would send the row to a different bucket.
    """
    hash_columns = [
        name for name, type_name in df.dtypes if type_name in ("timestamp", "string")
    ]
    bucket = F.pmod(F.xxhash64(*hash_columns), F.lit(_BUCKETS_PER_PARTITION))
    return (
        df.withColumn("_lane", bucket)
        .hint("rebalance", *partition_columns, "_lane")
        .drop("_lane")
    )


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table, partitioned by the ``partitions`` columns, that any Parquet reader can open."""

    path: str
    schema: str
    partitions: tuple[str, ...]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not files.exists(spark, self.path):
            return empty(spark, self.schema)
        schema = StructType.fromDDL(self.schema)
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write a few evenly sized files per partition of this table."""
        return clustered(df, self.partitions)

    def create(self, df: DataFrame) -> None:
        """Write a new table; fails if the folder exists."""
        self._write(df, "errorifexists")

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(df, "append")

    def replace(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, so replaying a batch is idempotent."""
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not already in their partition. Only the affected partitions are read."""
        spark = df.sparkSession
        partition_key = F.concat_ws("/", *self.partitions)
        with Scratch() as scratch:
            if files.exists(spark, self.path):
                incoming_df = scratch.materialize(self._conformed(df), "offered-rows")
                # Safe to collect: one value per partition, no larger than a directory listing of the table.
                affected_partitions = [
                    name
                    for (name,) in incoming_df.select(partition_key)
                    .distinct()
                    .collect()
                ]
                existing_df = self.read(spark).filter(
                    partition_key.isin(affected_partitions)
                )
                df = self.clustered(
                    incoming_df.join(
                        existing_df.select(*keys).distinct(), list(keys), "left_anti"
                    )
                )
            self.append(df)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *(F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema))
        )

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            self._conformed(df)
            .write.partitionBy(*self.partitions)
            .options(**_FILE_OPTIONS, **options)
        )
        with overridden(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            writer.mode(mode).parquet(self.path)
