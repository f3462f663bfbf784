"""Repartitioning with a partition count that scales with the input size.

AQE sizes partitions by compressed bytes and never exceeds the session's shuffle partition count.
Narrow, repetitive rows take ten times their compressed size in each of a task's sorts and hash
tables, so a stage with several of those sets its own partition count.
"""

import math

from pyspark.sql import DataFrame

from cambist.functions.values import ColumnOrName

TASK_BYTES_SETTING = "spark.cambist.inputBytesPerTask"
DEFAULT_TASK_BYTES = 4 * 2**20

# Limits scheduler overhead. Once the cap is reached, partitions grow instead and may spill.
_MAX_SHUFFLE_PARTITIONS = 50_000
_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_size(
    rows: DataFrame, *keys: ColumnOrName, widening: int = 1
) -> DataFrame:
    """Repartition ``rows`` by ``keys``, with one partition per few megabytes of source data.

    ``widening`` multiplies the partition count for rows that will grow well beyond their stored
    size. Inputs of small or unknown size use the session's shuffle partitions. No job is triggered.
    """
    spark = rows.sparkSession
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    num_partitions = math.ceil(widening * _estimate_input_bytes(rows) / task_bytes)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(min(num_partitions, _MAX_SHUFFLE_PARTITIONS), *keys)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the source sizes, since Spark's estimate for a whole plan multiplies them at a join."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)
