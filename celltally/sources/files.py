"""Listing and small-file I/O via the Hadoop FileSystem API, for any storage that Spark supports."""

import uuid

from pyspark.sql import SparkSession

# Cap the size of each micro-batch. Raise `maxFileAge` to pick up late-arriving files, which Spark
# would otherwise silently skip once they are a week old.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 1024**3, "maxFileAge": "36500d"}


def get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path with its scheme and authority, so it resolves the same on every node."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it doesn't exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        path.rsplit("/", 1)[1]
        for path in _statuses_to_paths(spark, file_system.listStatus(hadoop_path))
    ]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    file_system, hadoop_path = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return _statuses_to_paths(spark, file_system.globStatus(hadoop_path))


def _statuses_to_paths(spark: SparkSession, statuses) -> list[str]:
    """Convert file statuses to sorted paths in bulk, avoiding a JVM round trip per path."""
    if not statuses:
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
    )


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it doesn't exist."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def overwrite(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file in place. This is not atomic: readers may see a partial file."""
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rsplit('/', 1)[0]}/_draft-{uuid.uuid4().hex}"
    overwrite(spark, temp_path, text.encode())
    file_system, hadoop_path = get_filesystem_and_path(spark, path)
    if not file_system.rename(
        get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise OSError(f"{path} could not be created")
