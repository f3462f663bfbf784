"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from cambist.plans import alarms, audit, curation, market, metrics, transform
from cambist.session import setting


@pytest.fixture
def plan_of(spark, sample_dir):
    """Return a function that renders a query's physical plan with auto-broadcast joins disabled."""

    def get_physical_plan(query) -> str:
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            setting(spark, "spark.sql.files.maxPartitionBytes", "20k"),
            setting(spark, "spark.sql.maxMetadataStringLength", "1000"),
        ):
            return (
                query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
            )

    return get_physical_plan


@pytest.mark.parametrize(
    "query", [transform.flatten_rates, audit.unauthorized_call_points]
)
def test_json_is_parsed_once_in_the_jvm_without_a_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_rolling_stats_use_predicate_pushdown_column_pruning_and_partial_aggregation(
    plan_of,
):
    plan = plan_of(market.rolling_rate_stats)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(rate,0.0\)", plan)
    assert "source_file" not in plan
    assert "partial_max" in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (metrics.period_sums, 1),
        (market.rolling_rate_stats, 2),
        (market.max_drawdowns, 2),
        (market.forecast_pair_returns, 2),
        (curation.frozen_rate_runs, 2),
    ],
)
def test_windows_and_aggregations_share_shuffles(plan_of, query, shuffles):
    plan = plan_of(query)
    assert plan.count("Exchange") == shuffles
    assert "Broadcast" not in plan and "SinglePartition" not in plan


@pytest.mark.parametrize("query", [alarms.alarm_states, alarms.alarm_episodes])
def test_series_without_rules_are_filtered_before_first_shuffle(plan_of, query):
    plan = plan_of(query)
    plan_above_scan = plan[: plan.index("metric_points.parquet")]
    assert plan_above_scan.rindex("BroadcastHashJoin") > plan_above_scan.rindex(
        "Exchange"
    )
    # Three shuffles for the sums and two for the rules. Only the rules' hash buckets are broadcast.
    assert (
        plan.count("Exchange hashpartitioning"),
        plan.count("BroadcastExchange"),
    ) == (5, 1)
    assert "SinglePartition" not in plan


def test_triangle_mismatches_reuse_rates_exchange_and_do_not_shuffle_by_date(
    spark, plan_of
):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        plan = plan_of(market.triangle_rate_mismatches)
    assert not re.search(r"hashpartitioning\([^)]*\b(date|day)#", plan)
    assert len(re.findall(r"ReusedExchange \[[^\]]*rates", plan)) == 2


def test_loaded_at_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(curation.rates_as_known_at)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(loaded_at", plan)
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [
        market.top_daily_movers,
        audit.top_denied_principals,
        curation.stratified_rate_sample,
    ],
)
def test_top_k_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_currency_conversion_does_not_shuffle_purchases(plan_of):
    plan = plan_of(market.convert_purchases_asof)
    assert "Exchange" not in plan[: plan.index("BroadcastExchange")]
