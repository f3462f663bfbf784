"""Tests that stages holding rows in memory scale task count, not task size, with their input."""

from itertools import permutations

import pytest

from cambist import schemas
from cambist.operators import alarms as alarm_operators
from cambist.operators import consistency, revisions
from cambist.operators.generic.shuffles import TASK_BYTES_SETTING, repartition_by_size
from cambist.plans import alarms, curation, metrics
from cambist.session import setting
from cambist.sources.inputs import read_table
from tests.builders import make_df
from tests.compare import assert_matches_sql


@pytest.fixture
def session_partitions(spark):
    """Lower the task size so sample tables count as large; yield the shuffle partition count."""
    with setting(spark, TASK_BYTES_SETTING, "20000"):
        yield int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.fixture
def evaluating_tasks(monkeypatch) -> list[int]:
    """Record the number of tasks each micro-batch uses to compute state transitions."""
    task_counts = []
    original_transitions = alarm_operators.transitions

    def transitions_spy(sums_df):
        task_counts.append(sums_df.rdd.getNumPartitions())
        return original_transitions(sums_df)

    monkeypatch.setattr(alarm_operators, "transitions", transitions_spy)
    return task_counts


def test_task_count_scales_with_total_source_size(
    spark, sample_dir, session_partitions
):
    def count_tasks(df) -> int:
        return repartition_by_size(df, "account_id").rdd.getNumPartitions()

    points_df = read_table(spark, sample_dir, "metric_points").select("account_id")
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("account_id bigint")
    base_tasks = count_tasks(points_df)
    join_tasks = count_tasks(points_df.join(points_df.distinct(), "account_id"))
    assert join_tasks in (2 * base_tasks - 1, 2 * base_tasks)
    assert count_tasks(unknown_size_df) <= session_partitions < base_tasks


def test_notifications_use_more_tasks_for_large_batch(
    spark, sample_dir, session_partitions, evaluating_tasks
):
    notifications_df = alarms.stream_alarm_notifications(spark, sample_dir)
    assert min(evaluating_tasks) > session_partitions
    assert_matches_sql(
        notifications_df, alarms.STREAM_ALARM_NOTIFICATIONS_SQL, sample_dir
    )


def test_transitions_use_more_tasks_for_large_batch(
    spark, sample_dir, session_partitions, evaluating_tasks
):
    transitions_df = alarms.stream_alarm_transitions(spark, sample_dir)
    assert min(evaluating_tasks) > session_partitions
    assert_matches_sql(transitions_df, alarms.STREAM_ALARM_TRANSITIONS_SQL, sample_dir)


def test_batch_points_are_repartitioned_by_size_before_aggregation(
    spark, awkward_dir, monkeypatch
):
    batches = []
    original_watched_values = alarm_operators.watched_values

    def watched_values_spy(*args):
        values_df = original_watched_values(*args)
        plan = values_df._jdf.queryExecution().executedPlan().toString()
        batches.append(
            (plan[: plan.index("Scan ExistingRDD")], values_df.rdd.getNumPartitions())
        )
        return values_df

    monkeypatch.setattr(alarm_operators, "watched_values", watched_values_spy)
    with setting(spark, TASK_BYTES_SETTING, "2000"):
        transitions_df = alarms.stream_alarm_transitions(spark, awkward_dir)
    [(plan_above_scan, num_tasks)] = batches
    assert "Aggregate" not in plan_above_scan[plan_above_scan.rindex("Exchange") :]
    assert num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_matches_sql(transitions_df, alarms.STREAM_ALARM_TRANSITIONS_SQL, awkward_dir)


def test_no_shuffle_between_stored_sums_join_and_evaluation(
    spark, awkward_dir, monkeypatch
):
    batches = []
    original_transitions = alarm_operators.transitions

    def transitions_spy(sums_df):
        plan = sums_df._jdf.queryExecution().executedPlan().toString()
        batches.append(
            (plan[: plan.index("SortMergeJoin")], sums_df.rdd.getNumPartitions())
        )
        return original_transitions(sums_df)

    monkeypatch.setattr(alarm_operators, "transitions", transitions_spy)
    with (
        setting(spark, TASK_BYTES_SETTING, "2000"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        transitions_df = alarms.stream_alarm_transitions(spark, awkward_dir)
    [(plan_above_join, num_tasks)] = batches
    assert "Exchange" not in plan_above_join
    assert num_tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_matches_sql(transitions_df, alarms.STREAM_ALARM_TRANSITIONS_SQL, awkward_dir)


def test_period_sums_avoid_map_side_aggregation(spark, sample_dir, session_partitions):
    sums_df = metrics.period_sums(spark, sample_dir)
    plan = sums_df._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]
    assert sums_df.rdd.getNumPartitions() > session_partitions
    assert_matches_sql(sums_df, metrics.PERIOD_SUMS_SQL, sample_dir)


def test_alarm_states_use_more_tasks_for_large_input(
    spark, sample_dir, session_partitions
):
    states_df = alarms.alarm_states(spark, sample_dir)
    assert states_df.rdd.getNumPartitions() > session_partitions
    assert_matches_sql(states_df, alarms.ALARM_STATES_SQL, sample_dir)


def test_frozen_rate_runs_sort_quotes_once_per_pair(
    spark, sample_dir, session_partitions
):
    runs_df = curation.frozen_rate_runs(spark, sample_dir)
    plan = runs_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Exchange")].count("Sort [") == 1
    assert runs_df.rdd.getNumPartitions() > session_partitions
    assert_matches_sql(runs_df, curation.FROZEN_RATE_RUNS_SQL, sample_dir)


def test_revision_history_shuffles_and_sorts_regular_rates_once(
    spark, sample_dir, session_partitions
):
    history_df = revisions.build_revision_history(
        read_table(spark, sample_dir, "exchange_rates")
    )
    with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = history_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("exchange_rates.parquet")]
    assert (plan_above_scan.count("Exchange"), plan_above_scan.count("Sort [")) == (
        1,
        1,
    )
    assert history_df.rdd.getNumPartitions() > session_partitions
    assert_matches_sql(history_df, curation.RATE_REVISION_HISTORY_SQL, sample_dir)


def test_triangle_mismatches_task_count_scales_with_routes_per_pair(spark):
    def count_tasks(num_markets: int, num_currencies: int) -> int:
        markets = [
            [f"{market_id}.{n}" for n in range(num_currencies)]
            for market_id in range(num_markets)
        ]
        rows = [
            (*pair, 2.0, "2024-01-02")
            for codes in markets
            for pair in permutations(codes, 2)
        ]
        mismatches_df = consistency.triangle_mismatches(
            make_df(spark, schemas.EXCHANGE_RATES, rows)
        )
        return mismatches_df.rdd.getNumPartitions()

    with (
        setting(spark, TASK_BYTES_SETTING, "10000"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        assert count_tasks(num_markets=1, num_currencies=21) > 2 * count_tasks(
            num_markets=70, num_currencies=3
        )
