"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_paths(spark: SparkSession, path: str) -> list[str]:
    """List the paths in a directory. A file yields its own path, and a missing path yields an empty list."""
    fs, hadoop_path = resolve_path(spark, path)
    return (
        [status.getPath().toString() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the stored size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def folder_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of `path` if it is a directory, else of its nearest existing ancestor, with a trailing slash."""
    fs, hadoop_path = resolve_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    while not fs.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    _, normalized_path = resolve_path(spark, hadoop_path.toString())
    return normalized_path.toUri().toString().rstrip("/") + "/"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    outer, inner = sorted(
        qualify_path(spark, path).rstrip("/") + "/" for path in (first, second)
    )
    return inner.startswith(outer)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. Do nothing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * epoch_seconds, -1)


def find_last_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str]
) -> int:
    """Return the highest sequence number among paths numbered consecutively from 1, or 0 if there are none.

    Uses exponential search, which takes about 2 log n existence checks and avoids a directory listing.
    """
    upper = 1
    while exists(spark, path_of(upper)):
        upper *= 2
    return (
        bisect_left(
            range(upper),
            True,
            upper // 2 + 1,
            key=lambda number: not exists(spark, path_of(number)),
        )
        - 1
    )
