"""Read and write a raw zone stored as a folder of JSON files.

Spark cannot set output file names, and its readers skip empty files and files that look hidden or
in progress. Tasks therefore access the folder through PyArrow, which supports local and mounted
file systems, HDFS and the common object stores. Task functions are nested so that Spark serializes
them by value and executors don't need this package installed.
"""

import os
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.functions.naming import DOCUMENT_SUFFIX, is_document
from cambist.functions.values import floor_div
from cambist.sources import files
from cambist.sources.inputs import create_file_stream_reader
from cambist.sources.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_SCHEMA = (
    "raw_key string, is_folder boolean, size_bytes bigint, modified_ns bigint"
)

# Target input size per task, estimated cost of opening a file, and output batch size.
_TASK_BYTES = 128 * 2**20
_OPENING_BYTES = 2**17
_PAGE_BYTES = 8 * 2**20


def list_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``.json`` files under a folder without opening them.

    Returns ``raw_key`` (the relative path), ``size_bytes`` and ``landed_at``. Hidden and empty
    files are included. Folders at the same depth are listed in parallel, and the listing is
    materialized so that all downstream steps see the same files.
    """

    def list_entries(fs: FileSystem, root: str, key: str) -> Iterator[tuple]:
        if isinstance(fs, LocalFileSystem):
            file_infos = (
                fs.get_file_info(entry.path) for entry in os.scandir(root + key)
            )
        else:
            file_infos = fs.get_file_info(FileSelector(root + key))
        for info in file_infos:
            is_folder = info.type == FileType.Directory
            if is_folder or info.is_file:
                yield info.path.removeprefix(
                    root
                ), is_folder, info.size or 0, info.mtime_ns or 0

    parallelism = spark.sparkContext.defaultParallelism
    is_folder = F.col("is_folder")
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("raw_key"))
    level_dfs = []
    while not level_dfs or not folders_df.isEmpty():
        listing_df = _flat_map_with_filesystem(
            list_entries,
            folders_df.repartition(parallelism, "raw_key"),
            folder,
            _LISTING_SCHEMA,
        )
        level_dfs.append(
            materialize(listing_df.where(is_folder | is_document("raw_key")))
        )
        folders_df = level_dfs[-1].where(is_folder).select("raw_key")
    landed_at = F.timestamp_micros(floor_div("modified_ns", 1000)).alias("landed_at")
    documents_df = reduce(DataFrame.union, level_dfs).where(~is_folder)
    return documents_df.select("raw_key", "size_bytes", landed_at)


def scan_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file from :func:`list_raw_files` as one row: the listing columns plus ``body``."""
    return read_raw_files(list_raw_files(spark, folder), folder)


def read_raw_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read only the files in ``listing_df``, with the same columns as :func:`scan_raw_json`."""

    def read_file(
        fs: FileSystem, root: str, key: str, landed_us: int
    ) -> Iterator[tuple]:
        with fs.open_input_stream(root + key, compression=None) as stream:
            yield key, landed_us, stream.read()

    cost_bytes = (
        listing_df.agg(F.sum(F.col("size_bytes") + _OPENING_BYTES)).first()[0] or 0
    )
    num_tasks = max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _TASK_BYTES,
    )
    repartitioned_df = listing_df.select(
        "raw_key", F.unix_micros("landed_at")
    ).repartition(num_tasks, "raw_key")
    return _flat_map_with_filesystem(
        read_file,
        repartitioned_df,
        folder,
        "key string, landed_us bigint, content binary",
    ).select(
        F.col("key").alias("raw_key"),
        F.col("content").cast("string").alias("body"),
        F.length("content").cast("bigint").alias("size_bytes"),
        F.timestamp_micros("landed_us").alias("landed_at"),
    )


def stream_raw_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stream new files using Spark's file source, with the same columns as :func:`scan_raw_json`.

    The file source skips empty files and names that mark an in-progress upload, like ``_a.json``.
    To ingest a folder that contains such documents, run ``load_changed`` periodically instead.
    """
    files_df = create_file_stream_reader(spark).load(
        folder,
        format="binaryFile",
        schema=_BINARY_FILE_SCHEMA,
        recursiveFileLookup="true",
        pathGlobFilter=f"*{DOCUMENT_SUFFIX}",
    )
    prefix = files.qualify_path(spark, folder).rstrip("/") + "/"
    return files_df.select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("raw_key"),
        F.col("content").cast("string").alias("body"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def write_raw_files(documents_df: DataFrame, folder: str) -> None:
    """Write each ``body`` as a UTF-8 file at ``<folder>/<raw_key>``, from the executors.

    Each file is written atomically, so task retries are safe. A key that is absolute or contains
    a ``..`` segment fails the job, to prevent path traversal.
    """

    def write_file(fs: FileSystem, root: str, key: str, body: str) -> list[tuple]:
        parent = posixpath.dirname(root + key)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}")
        fs.create_dir(parent)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            stream.write(body.encode())
        fs.move(temp_path, root + key)
        return []

    key = F.col("raw_key")
    traversal_error = F.raise_error(
        F.concat(F.lit("Key leads out of the folder: "), key)
    )
    validated_key = F.when(
        key.rlike(r"\A/|(\A|/)\.\.(/|\z)"), traversal_error
    ).otherwise(key)
    files.make_folder(documents_df.sparkSession, folder)
    result_df = _flat_map_with_filesystem(
        write_file,
        documents_df.select(validated_key.alias("key"), "body"),
        folder,
        "key string",
    )
    result_df.write.format("noop").mode("append").save()


def _flat_map_with_filesystem(
    func: Callable[..., Iterable[tuple]], df: DataFrame, folder: str, schema: str
) -> DataFrame:
    """Flat-map ``func(fs, root, *row)`` over the rows of ``df``. ``root`` has a trailing slash."""
    uri = files.as_uri(df.sparkSession, folder).replace("s3a://", "s3://", 1)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = FileSystem.from_uri(uri)
        buffer, buffer_bytes = [], 0
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            for result in func(fs, path.rstrip("/") + "/", *row):
                buffer.append(result)
                buffer_bytes += sum(
                    len(val) for val in result if isinstance(val, str | bytes)
                )
                if buffer_bytes > _PAGE_BYTES:
                    yield pd.DataFrame(buffer)
                    buffer, buffer_bytes = [], 0
        if buffer:
            yield pd.DataFrame(buffer)

    return df.mapInPandas(process_partition, schema)
