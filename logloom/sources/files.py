"""File and directory helpers that work on any Hadoop-compatible file system."""

import json
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether a path is on an OS-mounted file system, such as a local or network disk."""
    fs, _ = resolve_hadoop_path(spark, path)
    return fs.getUri().getScheme() == "file"


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_numbered_entries(spark: SparkSession, folder: str, name_format: str) -> int:
    """Count entries numbered consecutively from 0, using existence checks instead of a listing."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)

    def is_missing(index: int) -> bool:
        return not fs.exists(hadoop_path.suffix(f"/{name_format.format(index)}"))

    upper = 0
    while not is_missing(upper):
        upper = 16 * upper + 1
    return bisect_left(range(upper), True, lo=upper and upper // 16 + 1, key=is_missing)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory. The target must not already exist."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def try_move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a directory to a new path and return whether it succeeded. Cross-volume moves fail."""
    source_fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    if not source_fs.getUri().equals(target_fs.getUri()):
        return False
    try:
        return source_fs.mkdirs(target_path.getParent()) and source_fs.rename(
            source_path, target_path
        )
    except Py4JJavaError:
        # Raised when a file system rejects a move across its mount points or encryption zones.
        return False


def load_or_compute_list(
    spark: SparkSession, path: str, decide: Callable[[], list]
) -> list:
    """Load a small list from a JSON file, or compute and save it, so replays get the same list."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        with closing(fs.open(hadoop_path)) as input_stream:
            return json.loads(input_stream.readAllBytes())
    values = decide()
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as output_stream:
        output_stream.write(json.dumps(values).encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot write {path}")
    return values


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
