"""An isolated workspace for the topics, tables and checkpoint of a single job run."""

from pyspark.sql import DataFrame, SparkSession

from tickgauge.scratch import new_scratch_path
from tickgauge.sources.topics import FolderTopic
from tickgauge.streaming.runner import Run


class Workspace:
    """A unique folder on shared storage; ``run`` configures a stream to drain its input and checkpoint there."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._root = new_scratch_path(spark, purpose)
        self.run = Run(self.path("checkpoint"), drain=True)

    def path(self, name: str) -> str:
        """Return the path of a table or model in this workspace."""
        return f"{self._root}/{name}"

    def topic(self, name: str) -> FolderTopic:
        """Return a folder-backed topic in this workspace."""
        return FolderTopic(self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a stream's Parquet output from the named folder."""
        return self._spark.read.parquet(self.path(name))
