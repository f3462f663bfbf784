"""Tests for tumbling-window sums of metric points and their shuffle behaviour."""

import math
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from cambist import schemas
from cambist.operators import metrics
from cambist.session import setting
from cambist.sources.inputs import read_table
from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.mark.parametrize("periods_s", [(60, 300), (45, 60), (7, 11), (86_400,)])
def test_points_are_assigned_to_periods_by_timestamp(spark, periods_s):
    timestamps = [
        at(s)
        for s in (-0.000001, 0, 44, 45, 59.999999, 60, 299, 300, 3599, 3600, 86_400)
    ]
    timestamps += [datetime.fromtimestamp(s, UTC) for s in (-3601, -60, -0.5, 0)]
    points_df = make_df(
        spark,
        schemas.METRIC_POINTS,
        [(1, ts, "N", "M", None, 2.0) for ts in timestamps],
    )
    expected_counts = Counter(
        (s, ts.timestamp() // s * s) for ts in timestamps for s in periods_s
    )
    sums_df = metrics.period_sums(points_df, periods_s)
    assert_same_rows(
        collect_sorted_rows(sums_df, "period_s", "period_start", "value", "points"),
        [
            (s, datetime.fromtimestamp(start, UTC), 2.0 * n, n)
            for (s, start), n in expected_counts.items()
        ],
    )


def test_sums_include_duplicates_and_null_keys_but_exclude_invalid_values(spark):
    def collect_sums(rows: list[tuple]) -> list[tuple]:
        return collect_sorted_rows(
            metrics.period_sums(make_df(spark, schemas.METRIC_POINTS, rows))
        )

    rows = [
        (1, at(5), "N", "M", [], value) for value in (1.0, None, math.nan, math.inf)
    ]
    rows += [
        (1, None, "N", "M", None, 2.0),
        (None, at(5), None, None, [("a", "b")], 3.0),
    ]
    expected = [(1, "N", "M", "", s, at(0), 2.0, 2) for s in (60, 300)]
    expected += [(1, "N", "M", "", s, None, 4.0, 2) for s in (60, 300)]
    expected += [(None, None, None, "a=b", s, at(0), 6.0, 2) for s in (60, 300)]
    assert_same_rows(collect_sums(rows * 2), expected)
    assert collect_sums([]) == []


def test_shuffle_encodes_time_as_single_slot_column(spark, sample_dir):
    sums_df = metrics.period_sums(read_table(spark, sample_dir, "metric_points"))
    node = sums_df._jdf.queryExecution().sparkPlan()
    while node.nodeName() != "Exchange":
        node = node.child()
    assert list(node.schema().fieldNames()) == [
        "slot",
        "value",
        *metrics.METRIC_KEYS,
        "dims",
    ]


def test_skewed_series_is_distributed_across_partitions_by_hour(spark):
    rows = [(1, at(s), "N", "M", None, 1.0) for s in range(0, 86_400, 300)]
    sums_df = metrics.period_sums(make_df(spark, schemas.METRIC_POINTS, rows))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        period_partitions = collect_sorted_rows(
            sums_df.withColumn("task", F.spark_partition_id()), "period_start", "task"
        )
    assert (
        len({(start.hour, partition_id) for start, partition_id in period_partitions})
        == 24
    )
    assert len({partition_id for _, partition_id in period_partitions}) > 4
