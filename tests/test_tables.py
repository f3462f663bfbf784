"""Tests for stored tables: minimal partition rewrites and recovery from a failure at any step."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cambist.sources import files, scratch
from cambist.sources.tables import (
    IdempotentAppendTable,
    Partitioning,
    RowCountMismatch,
    Table,
)
from tests.builders import SimulatedFailure, make_df, stop
from tests.compare import collect_sorted_rows

SCHEMA = "name string, amount bigint"


def partition_by_initial() -> Partitioning:
    return Partitioning("initial", F.substring("name", 1, 1))


@pytest.fixture
def rows(spark):
    return lambda **amounts: make_df(spark, SCHEMA, list(amounts.items()))


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    seeded = Table(
        spark, str(tmp_path / "a table"), SCHEMA, partition_by_initial(), key=("name",)
    )
    seeded.append(rows(a1=1, a2=2, b1=3))
    return seeded


def content(table) -> dict[str, int]:
    stored_rows = collect_sorted_rows(table.read())
    assert len(stored_rows) == len(dict(stored_rows))
    return dict(stored_rows)


def list_data_files(table, partition: str) -> set[Path]:
    return set(Path(table.path, f"initial={partition}").glob("*.parquet"))


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_missing_table_reads_as_empty(spark, tmp_path, file_format):
    table = Table(
        spark, str(tmp_path / "missing"), SCHEMA, partition_by_initial(), file_format
    )
    assert table.read().dtypes == [("name", "string"), ("amount", "bigint")]
    assert table.read().count() == 0


def test_upsert_rewrites_only_partitions_with_outdated_rows(table, rows):
    original_files = list_data_files(table, "b")
    table.upsert(rows(a1=10, b2=20, c1=30))
    assert content(table) == {"a1": 10, "a2": 2, "b1": 3, "b2": 20, "c1": 30}
    assert original_files < list_data_files(table, "b")


def test_upsert_can_empty_a_partition(table, rows):
    table.upsert(rows(), outdated=rows(b1=0))
    assert content(table) == {"a1": 1, "a2": 2}


def test_merge_combines_stored_and_new_rows(table, rows):
    total = F.sum("amount").alias("amount")
    table.merge(
        rows(a1=10, c1=5), lambda combined_df: combined_df.groupBy("name").agg(total)
    )
    assert content(table) == {"a1": 11, "a2": 2, "b1": 3, "c1": 5}


def test_insert_missing_preserves_existing_rows(table, rows):
    table.insert_missing(rows(a1=10, a3=30))
    assert content(table) == {"a1": 1, "a2": 2, "a3": 30, "b1": 3}


def test_delete_keeps_rows_where_condition_is_null(table, rows):
    table.append(rows(b2=None))
    table.delete(F.col("amount") >= 2)
    assert content(table) == {"a1": 1, "b2": None}


def test_replace_preserves_unrelated_files(table, rows):
    readme_path = Path(table.path, "_README")
    readme_path.write_text("not the table's")
    table.replace(rows(a9=9))
    assert content(table) == {"a9": 9}
    assert readme_path.exists()


def test_replace_leaves_table_unchanged_on_row_count_mismatch(table, rows):
    with pytest.raises(RowCountMismatch):
        table.replace(rows(a9=9), expected_rows=2)
    table.recover()
    assert content(table) == {"a1": 1, "a2": 2, "b1": 3}


def test_interrupted_overwrite_loses_no_rows(table, rows, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "_publish", stop)
        table.upsert(rows(a1=10))
    # Simulate the worst case: Spark has deleted the old files but not yet moved the new ones in.
    for path in list_data_files(table, "a"):
        path.unlink()

    table.upsert(rows(a1=10))
    assert content(table) == {"a1": 10, "a2": 2, "b1": 3}
    table.upsert(rows(a1=11))
    table.recover()
    assert content(table) == {"a1": 11, "a2": 2, "b1": 3}


@pytest.mark.parametrize("renames_before_stop", range(4))
def test_upsert_can_be_retried_after_failure_at_any_step(
    table, rows, monkeypatch, renames_before_stop
):
    table.append(rows(c1=4))
    successful_renames = iter([files.rename] * renames_before_stop)

    def upsert_across_partitions():
        table.upsert(rows(a1=10, c2=5, d1=6), outdated=rows(a1=0, b1=0, c2=0, d1=0))

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(
            files, "rename", lambda *args: next(successful_renames, stop)(*args)
        )
        upsert_across_partitions()
    upsert_across_partitions()
    assert content(table) == {"a1": 10, "a2": 2, "c1": 4, "c2": 5, "d1": 6}


def test_append_does_not_commit_temp_files_from_killed_job(table, rows):
    stale_task_dir = Path(
        table.path, "_temporary", "0", "task_1_0001_m_000000", "initial=b"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        min(list_data_files(table, "b")), stale_task_dir / "part-killed.parquet"
    )
    table.append(rows(c1=4))
    assert content(table) == {"a1": 1, "a2": 2, "b1": 3, "c1": 4}


def test_append_is_idempotent_per_batch_id(spark, tmp_path, rows):
    table = IdempotentAppendTable(spark, str(tmp_path), SCHEMA, partition_by_initial())
    for batch_id in (1, "second/try", 1):
        table.append(rows(a1=1), batch_id)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read({"a", "z"}))
        == [("a1", 1), ("a1", 1)]
    )


def test_materialized_writes_to_shared_folder_and_cleans_up(spark, rows):
    with scratch.materialized(rows(a1=1)) as materialized_df:
        path = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert path.is_relative_to(scratch.shared_folder(spark).removeprefix("file:"))
        assert collect_sorted_rows(materialized_df) == [("a1", 1)]
    assert not path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
