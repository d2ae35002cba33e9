"""Versioned Parquet tables with atomic commits, whose cost scales with the change rather than the table size.

Each commit writes a new *layer* of partition folders, followed by a small version file listing the active folders.
Readers use the latest version, so a crash mid-write leaves the table unchanged. Upserts are merge-on-read: they
write only the incoming rows, and ``compact`` persists the merged result. This module never deletes files.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickgauge.sources import files
from tickgauge.sources.tables import ParquetTable, clustered, empty

TARGET_FILE_BYTES = 128 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the active ``folders``, as ``layer/partition``, and each stream's last committed batch ID."""

    number: int = 0
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    overwritten_in: int = 0


@dataclass(frozen=True)
class LayeredTable:
    """A versioned table partitioned by the ``partitions`` columns.

    ``merge`` reduces rows to one per key and must give the same result whether applied at once or incrementally.
    All rows for a key must be in the same partition. Without ``merge``, the table keeps every row.
    """

    path: str
    schema: str
    partitions: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None

    def version(self, spark: SparkSession) -> TableVersion:
        """Return the latest version, or version 0 if nothing has been committed."""
        name = files.find_last_file_name(spark, f"{self.path}/_versions/*.json")
        return (
            TableVersion(
                **json.loads(files.read_text(spark, f"{self.path}/_versions/{name}"))
            )
            if name
            else TableVersion()
        )

    def read(
        self, spark: SparkSession, changed_since: TableVersion = TableVersion()
    ) -> DataFrame:
        """Read all partitions, or those changed since a version. Only partitions with multiple layers are merged."""
        seen_folders = set(changed_since.folders)
        folders_to_scan = []
        folders_to_merge = []
        for folders in _group_by_partition(self.version(spark).folders).values():
            if not seen_folders.issuperset(folders):
                (
                    folders_to_merge
                    if self.merge and len(folders) > 1
                    else folders_to_scan
                ).extend(folders)
        df = self._scan(spark, folders_to_scan)
        return (
            df.unionByName(self.merge(self._scan(spark, folders_to_merge)))
            if folders_to_merge
            else df
        )

    def append(self, df: DataFrame, batch: tuple[str, int] | None = None) -> bool:
        """Append or upsert rows. Return False if ``batch``, a (stream ID, batch ID) pair, is already committed."""
        spark = df.sparkSession
        batches = dict([batch] if batch else [])
        if batch and self.version(spark).batches.get(batch[0], -1) >= batch[1]:
            return False
        new_folders = self._write(
            clustered(self.merge(df) if self.merge else df, self.partitions)
        )
        self._commit(
            spark,
            lambda base: {
                "folders": base.folders + new_folders,
                "batches": base.batches | batches,
            },
        )
        return True

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, which must already be merged."""
        new_folders = self._write(df)
        self._commit(
            df.sparkSession,
            lambda base: {"folders": new_folders, "overwritten_in": base.number + 1},
        )

    def compact(
        self, spark: SparkSession, target_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact partitions with unmerged layers or many small files into files of about ``target_bytes``.

        Concurrent appends are preserved.
        """
        old_folders, file_counts = set(), {}
        sizes = self._file_sizes(spark)
        for partition, folders in _group_by_partition(sizes).items():
            if selected := self._worth_rewriting(
                {folder: sizes[folder] for folder in folders}, target_bytes
            ):
                old_folders.update(selected)
                file_counts[partition] = math.ceil(
                    sum(sum(sizes[folder]) for folder in selected) / target_bytes
                )
        if not old_folders:
            return
        df = self._scan(spark, old_folders)
        new_folders = self._write(
            self._dealt_to_files(self.merge(df) if self.merge else df, file_counts)
        )

        def swap_folders(base: TableVersion) -> dict:
            if not old_folders.issubset(base.folders):
                raise RuntimeError(
                    f"another job rewrote {self.path} during its compaction"
                )
            return {
                "folders": new_folders
                + [folder for folder in base.folders if folder not in old_folders]
            }

        self._commit(spark, swap_folders)

    def inventory(self, spark: SparkSession) -> DataFrame:
        """Return the number of active ``files`` and their total ``bytes`` for each partition."""
        sizes, totals = self._file_sizes(spark), {}
        for partition, folders in _group_by_partition(sizes).items():
            file_sizes = [size for folder in folders for size in sizes[folder]]
            totals[partition] = len(file_sizes), sum(file_sizes)
        return self._per_division(spark, totals, "files bigint, bytes bigint")

    def _per_division(
        self, spark: SparkSession, stats: dict[str, tuple], schema: str
    ) -> DataFrame:
        """Build one row per partition in ``stats``: its partition column values followed by its statistics."""

        def parse_partition(partition: str) -> list[str | None]:
            encoded_values = (
                part.partition("=")[2] for part in partition.split("/") if part
            )
            return [
                None if value == _NULL_PARTITION else unquote(value)
                for value in encoded_values
            ]

        raw_schema = ", ".join(
            [*(f"{name} string" for name in self.partitions), schema]
        )
        df = spark.createDataFrame(
            [(*parse_partition(path), *values) for path, values in stats.items()],
            raw_schema,
        )
        column_types = dict(empty(spark, self.schema).dtypes)
        return df.withColumns(
            {name: F.col(name).cast(column_types[name]) for name in self.partitions}
        )

    def _file_sizes(self, spark: SparkSession) -> dict[str, list[int]]:
        folders = self.version(spark).folders
        return {
            folder: list(
                files.glob_sizes(spark, f"{self.path}/{folder}/*.parquet").values()
            )
            for folder in folders
        }

    def _worth_rewriting(
        self, sizes: dict[str, list[int]], target_bytes: int
    ) -> list[str]:
        if self.merge and len(sizes) > 1:
            return list(sizes)
        if (
            sum(map(len, sizes.values()))
            <= 1 + 4 * sum(map(sum, sizes.values())) // target_bytes
        ):
            return []
        return [
            folder
            for folder, file_sizes in sizes.items()
            if 2 * sum(file_sizes) < len(file_sizes) * target_bytes
        ]

    def _dealt_to_files(self, df: DataFrame, file_counts: dict[str, int]) -> DataFrame:
        """Repartition ``df`` by target file counts. The broadcast side has only one row per table partition."""
        counts_df = self._per_division(
            df.sparkSession,
            {key: (n,) for key, n in file_counts.items()},
            "_files bigint",
        )
        join_key = F.to_json(F.struct(F.lit(0), *self.partitions)).alias("_division")
        joined = df.select("*", join_key).join(
            F.broadcast(counts_df.select(join_key, "_files")), "_division", "left"
        )
        hash_columns = [
            name
            for name, type_name in df.dtypes
            if type_name in ("timestamp", "string", "bigint")
        ]
        bucket = F.pmod(F.xxhash64(*hash_columns), F.col("_files"))
        return joined.repartition(sum(file_counts.values()), "_division", bucket)

    def _scan(self, spark: SparkSession, folders: Collection[str]) -> DataFrame:
        empty_df = empty(spark, self.schema)
        if not folders:
            return empty_df
        reader = spark.read.schema(f"{self.schema}, layer string").option(
            "basePath", self.path
        )
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *empty_df.columns
        )

    def _write(self, df: DataFrame) -> list[str]:
        """Write an uncommitted layer and return its folders."""
        layer = f"layer={uuid.uuid4().hex}"
        ParquetTable(f"{self.path}/{layer}", self.schema, self.partitions).create(df)
        written_folders = files.glob_sizes(
            df.sparkSession, f"{self.path}/{layer}" + "/*=*" * len(self.partitions)
        )
        return [folder[folder.index(layer) :] for folder in written_folders]

    def _commit(
        self, spark: SparkSession, get_changes: Callable[[TableVersion], dict]
    ) -> None:
        """Commit the next version with optimistic concurrency, retrying against the latest version on conflict."""
        while True:
            base = self.version(spark)
            manifest = asdict(base) | get_changes(base) | {"number": base.number + 1}
            if files.create_text_atomically(
                spark,
                f"{self.path}/_versions/{base.number + 1:012d}.json",
                json.dumps(manifest),
            ):
                return


def _group_by_partition(folders: Iterable[str]) -> dict[str, list[str]]:
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[folder.partition("/")[2]].append(folder)
    return folders_by_partition
