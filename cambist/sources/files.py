"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CALLS_AT_ONCE = 16


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    return sorted(iter_child_names(spark, folder))


def iter_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of a folder's direct children, unsorted, for callers that may stop early."""
    fs, hadoop_path = _locate(spark, folder)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"Could not rename {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the files in ``source`` to ``target``, with a single rename if ``target`` is missing."""
    if not exists(spark, target):
        rename(spark, source, target)
        return
    run_concurrently(
        lambda name: rename(
            spark, posixpath.join(source, name), posixpath.join(target, name)
        ),
        list_child_names(spark, source),
    )


def run_concurrently(func: Callable[[str], None], names: Iterable[str]) -> None:
    """Call ``func`` on each name in a thread pool, since remote storage calls are I/O-bound."""
    with ThreadPoolExecutor(_CALLS_AT_ONCE) as pool:
        list(pool.map(func, names))


def create_temp_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = _generate_unique_path(parent, label)
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(
    spark: SparkSession, parent: str, label: str, keep_on_failure: bool = True
) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively if the block succeeds.

    On failure, the contents are kept for recovery. If ``keep_on_failure`` is false, they are
    deleted when the application exits instead.
    """
    path = _generate_unique_path(parent, label)
    fs, hadoop_path = _locate(spark, path)
    try:
        yield path
    except Exception:
        if not keep_on_failure:
            fs.deleteOnExit(hadoop_path)
        raise
    fs.delete(hadoop_path, True)


def _generate_unique_path(parent: str, label: str) -> str:
    return posixpath.join(parent, f"{label}-{uuid.uuid4().hex}")
