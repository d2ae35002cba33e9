"""File utilities built on the same Hadoop FileSystem API that Spark uses."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local path or URI."""
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob has any matches."""
    filesystem, fs_path = hadoop_path(spark, pattern)
    return bool(filesystem.globStatus(fs_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a folder."""
    filesystem, fs_path = hadoop_path(spark, path)
    return filesystem.isFile(fs_path)


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system."""
    filesystem, _ = hadoop_path(spark, path)
    return filesystem.getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of everything matching a path or glob, recursing into folders."""
    filesystem, fs_path = hadoop_path(spark, pattern)
    matches = filesystem.globStatus(fs_path) or []
    return sum(
        filesystem.getContentSummary(match.getPath()).getLength() for match in matches
    )


def glob_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map the full path of each glob match to its size in bytes."""
    filesystem, fs_path = hadoop_path(spark, pattern)
    return {
        match.getPath().toString(): match.getLen()
        for match in filesystem.globStatus(fs_path) or []
    }


def find_last_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, or None if nothing matches."""
    filesystem, fs_path = hadoop_path(spark, pattern)
    matches = filesystem.globStatus(fs_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless ``path`` already exists."""
    if not exists(spark, path):
        filesystem, fs_path = hadoop_path(spark, path)
        filesystem.mkdirs(fs_path)


def claim(spark: SparkSession, draft: str, target: str) -> bool:
    """Atomically rename a staged file or folder to ``target``. Return False if ``target`` already exists."""
    filesystem, source = hadoop_path(spark, draft)
    _, destination = hadoop_path(spark, target)
    if not filesystem.exists(destination) and filesystem.rename(source, destination):
        return True
    if not filesystem.exists(destination):
        raise OSError(f"cannot rename {draft} to {target}")
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    filesystem, fs_path = hadoop_path(spark, path)
    with closing(filesystem.open(fs_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Atomically create a small text file. Return False if it already exists."""
    staging_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    filesystem, fs_path = hadoop_path(spark, staging_path)
    with closing(filesystem.create(fs_path, False)) as stream:
        stream.write(text.encode())
    return claim(spark, staging_path, path)
