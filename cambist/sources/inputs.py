"""Batch and streaming readers for the input tables, using their declared schemas."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cambist import schemas

MAX_BATCH_BYTES = 512 * 2**30


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a folder."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        posixpath.join(data_dir, f"{table_name}.parquet")
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips week-old files."""
    return spark.readStream.option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a stream that picks up files added to its folder.

    A backlog is processed in size-limited micro-batches, so a restart repeats only the last one.
    Results do not depend on the batch size.
    """
    # The file source requires a plain path to be a folder, but a glob can also match a single file.
    path_glob = posixpath.join(data_dir, f"{{{table_name}.parquet}}")
    reader = create_file_stream_reader(spark).schema(schemas.TABLES[table_name])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(path_glob)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use half of them.

    The shuffle is worthwhile before expensive per-row work such as JSON parsing. A large table
    already has enough partitions and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
