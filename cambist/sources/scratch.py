"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage of an iterative job, and tells the
optimizer its true size, so that Spark broadcasts it only when it really is small.
"""

import posixpath
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cambist.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_exit_stack: ContextVar[ExitStack | None] = ContextVar(
    "open_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    folder = configured_folder or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return files.create_temp_folder(spark, shared_folder(spark), f"cambist-{label}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads it.

    The table lasts until the application, or an enclosing :func:`short_lived_tables` block, exits.
    """
    if exit_stack := _active_exit_stack.get():
        return exit_stack.enter_context(materialized(rows))
    return _materialize(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Delete the tables that this thread creates with :func:`materialize` once the block succeeds.

    Use this in multi-step or continuous jobs, around a step that persists its output elsewhere.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(
            _active_exit_stack.reset, _active_exit_stack.set(exit_stack)
        )
        yield


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but block-scoped so that long-running streams don't leak files."""
    spark = rows.sparkSession
    parent = shared_folder(rows.sparkSession)
    with files.temporary_folder(
        spark, parent, "cambist-table", keep_on_failure=False
    ) as folder:
        yield _materialize(rows, folder)


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    path = posixpath.join(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
