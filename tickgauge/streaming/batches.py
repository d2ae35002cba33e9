"""Helpers that make ``foreachBatch`` jobs idempotent."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.sources.tables import ParquetTable


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the batch's streaming query ID, which is stable for the lifetime of the query's checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("a stream id exists only inside foreachBatch")
    return query_id


def get_load_id(batch_df: DataFrame, batch_id: int) -> str:
    """Return an ID for the current batch that is stable across replays and unique across checkpoints."""
    return f"{get_stream_id(batch_df)}-{batch_id}"


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch, so that a replayed batch overwrites its own partition."""

    path: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the current batch's rows."""
        self._table().replace(
            df.withColumn("load_id", F.lit(get_load_id(df, batch_id)))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the rows of all batches."""
        return self._table().read(spark).drop("load_id")

    def _table(self) -> ParquetTable:
        return ParquetTable(self.path, f"{self.schema}, load_id string", ("load_id",))


@dataclass(frozen=True)
class BatchStateTable:
    """A table that persists state between batches, for state that is joined as a whole rather than by key.

    Batches alternate between two ``slot`` partitions (double buffering). The partition that a batch reads stays
    intact until that batch is committed, so a replay starts from the same state.
    """

    path: str
    schema: str

    def receive(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the previous batch. The result is empty for the first batch."""
        previous_id = batch_id - 1
        state_df = self._table().read(spark)
        return state_df.filter(
            (F.col("slot") == previous_id % 2) & (F.col("batch_id") == previous_id)
        ).drop("slot", "batch_id")

    def pass_on(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the state for the next batch."""
        self._table().replace(
            df.withColumns({"batch_id": F.lit(batch_id), "slot": F.lit(batch_id % 2)})
        )

    def _table(self) -> ParquetTable:
        return ParquetTable(
            self.path, f"{self.schema}, batch_id bigint, slot int", ("slot",)
        )
