"""Metric, alarm and workflow operator tests using boundary cases with hand-computed results."""

import math
from datetime import date

from cambist import schemas
from cambist.operators import alarms, dashboards, metrics, watchers, workflow
from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_sorted_rows

DAY_S = 86_400
FUNCTION = ("FunctionName", "f")
REGION = ("Region", "r")


def make_metric_point(
    seconds, value, metric_name="Errors", dimensions=(), account=1, unit="Count"
) -> tuple:
    return (
        account,
        at(seconds),
        "Cloud/Function",
        metric_name,
        list(dimensions),
        value,
        unit,
    )


def rule(
    rule_id,
    metric_name="Errors",
    dimensions=(),
    period_s=60,
    evaluation_periods=1,
    datapoints_to_alarm=1,
    threshold=0.0,
) -> tuple:
    return (
        rule_id,
        1,
        "rule",
        "Cloud/Function",
        metric_name,
        list(dimensions),
        period_s,
        evaluation_periods,
        datapoints_to_alarm,
        threshold,
    )


def make_points_df(spark, *points):
    return make_df(spark, schemas.METRIC_POINTS, list(points))


def make_rules_df(spark, *rules):
    return make_df(spark, schemas.ALARM_RULES, list(rules))


def assert_result_rows(result_df, expected: list[tuple], *columns: str) -> None:
    assert_same_rows(collect_sorted_rows(result_df, *columns), expected)


def test_rollup_mean_is_weighted_by_point_count(spark):
    points = [
        make_metric_point(0, 1.0),
        make_metric_point(3599.9, 2.0),
        make_metric_point(3600, 6.0, account=2),
        make_metric_point(1, math.nan),
    ]
    assert_result_rows(
        metrics.rollups(make_points_df(spark, *points)),
        [
            *[("hour", at(0), account, 2, 1.0, 2.0, 1.5) for account in (1, None)],
            *[("hour", at(3600), account, 1, 6.0, 6.0, 6.0) for account in (2, None)],
            ("day", at(0), 1, 2, 1.0, 2.0, 1.5),
            ("day", at(0), 2, 1, 6.0, 6.0, 6.0),
            ("day", at(0), None, 3, 1.0, 6.0, 3.0),
        ],
        *(
            "grain",
            "period_start",
            "account_id",
            "points",
            "min_value",
            "max_value",
            "mean_value",
        ),
    )


def test_error_rates_are_uncapped_and_ignore_series_with_extra_dimensions(spark):
    points_df = make_points_df(
        spark,
        make_metric_point(0, 3.0, "Errors", [FUNCTION]),
        make_metric_point(1, 2.0, "Invocations", [FUNCTION, FUNCTION]),
        make_metric_point(2, 9.0, "Invocations", [FUNCTION, REGION]),
        make_metric_point(3600, 1.0, "Errors", [FUNCTION]),
    )
    expected = [(1, "f", at(0), 3.0, 2.0, 1.5), (1, "f", at(3600), 1.0, 0.0, None)]
    assert_result_rows(metrics.compute_function_error_rates(points_df), expected)


def test_duration_bands_are_fitted_only_on_points_before_cutoff(spark):
    # The logarithms of the first three values have mean ln 4 and standard deviation ln 2.
    values = {0: 2.0, 1: 4.0, 99.9: 8.0, 100: 33.0, 101: 31.0, 102: 0.4, 103: 0.0}
    points_df = make_points_df(
        spark,
        *(make_metric_point(*sample, unit="Milliseconds") for sample in values.items()),
    )
    bands_df = metrics.fit_duration_bands(points_df, at(100), min_points=3)
    outliers_df = metrics.find_duration_outliers(points_df, bands_df, at(100))
    assert_result_rows(
        outliers_df,
        [(33.0, 0.5, 32.0), (0.4, 0.5, 32.0)],
        "value",
        "band_low",
        "band_high",
    )
    assert_result_rows(metrics.fit_duration_bands(points_df, at(100), min_points=4), [])


def test_sum_equal_to_threshold_is_healthy_and_day_without_data_is_missing(spark):
    points_df = make_points_df(
        spark,
        make_metric_point(DAY_S - 120, 1.0),
        make_metric_point(DAY_S - 1, 1.5),
        make_metric_point(2 * DAY_S, 0.0),
    )
    daily_counts_df = alarms.daily_period_counts(
        alarms.sum_by_rule_period(
            points_df, make_rules_df(spark, rule(1, threshold=1.0))
        )
    )
    expected_counts = [(1, 1, 0), (0, 0, 1440), (0, 1, 0)]
    assert_result_rows(
        daily_counts_df,
        [(1, date(2024, 6, day), *row) for day, row in enumerate(expected_counts, 1)],
    )


def test_alerts_exactly_fifteen_minutes_apart_are_one_incident(spark):
    points_df = make_points_df(
        spark,
        *(make_metric_point(s, 1.0) for s in (0, 900, 1860)),
        make_metric_point(0, 1.0, "Other"),
    )
    rules_df = make_rules_df(spark, rule(7), rule(3, "Other"))
    assert_result_rows(
        alarms.group_incidents(
            alarms.sum_by_rule_period(points_df, rules_df), rules_df
        ),
        [(1, at(60), at(960), 3, 2, 3), (1, at(1920), at(1920), 1, 1, 7)],
    )


def test_higher_threshold_can_split_one_alarm_into_two(spark):
    points_df = make_points_df(
        spark,
        make_metric_point(0, 6.0),
        make_metric_point(60, 4.0),
        make_metric_point(120, 7.0),
    )
    rules_df = make_rules_df(
        spark, rule(1, threshold=2.0), rule(2, "Unsent", threshold=0.5)
    )
    assert_result_rows(
        alarms.threshold_backtest(
            alarms.sum_by_rule_period(points_df, rules_df), rules_df
        ),
        [(1, 0, 2.0, 3, 1), (1, 1, 4.0, 2, 2), (1, 2, 6.0, 1, 1), (1, 5, 12.0, 0, 0)]
        + [(2, uplift, 0.5 + uplift, 0, 0) for uplift in (0, 1, 2, 5)],
    )


def test_nonstandard_period_reduces_slot_size_only_for_its_own_series(spark):
    points_df = make_points_df(
        spark,
        *(
            make_metric_point(s, 1.0, metric_name)
            for s in range(60)
            for metric_name in ("A", "B", "C")
        ),
    )
    rules_df = make_rules_df(spark, rule(1, "A"), rule(2, "B", period_s=45))
    assert (
        watchers.watched_values(points_df, rules_df).filter("rule_id = 1").count() == 1
    )
    sums_df = alarms.sum_by_rule_period(points_df, rules_df)
    assert_result_rows(sums_df, [(1, 60.0), (2, 45.0), (2, 15.0)], "rule_id", "value")


def test_each_tile_shows_its_latest_period_before_as_of_time(spark):
    dimensions = [FUNCTION, REGION]
    values = {10: 1.0, 130: math.nan, 200: 8.0}
    points = [make_metric_point(*sample, "A", dimensions) for sample in values.items()]
    points.append(make_metric_point(70, 2.0, "A", dimensions[::-1]))
    tile_specs = [(dimensions, 60), (dimensions, 300), ([], 60)]
    rows = [
        (tile_id, 1, None, "Cloud/Function", "A", *spec)
        for tile_id, spec in enumerate(tile_specs)
    ]
    tiles_df = make_df(spark, schemas.DASHBOARD_TILES, rows)
    tile_values_df = dashboards.tile_values(
        make_points_df(spark, *points), tiles_df, at(200)
    )
    assert [row[3:] for row in collect_sorted_rows(tile_values_df)] == [
        (at(60), 2.0),
        (at(0), 3.0),
        (None, None),
    ]


def test_diagnose_watchers_reports_reason_for_unmatched_rules(spark):
    two_dim_point = make_metric_point(0, None, "A", [FUNCTION, REGION])
    one_dim_point = make_metric_point(0, 1.0, "A", [FUNCTION])
    points_df = make_points_df(spark, two_dim_point, one_dim_point)
    rule_series = [
        ("A", [FUNCTION]),
        ("A", [REGION]),
        ("A", []),
        ("A", [("Region", "R")]),
        ("a", []),
    ]
    rules_df = make_rules_df(
        spark, *(rule(rule_id, *series) for rule_id, series in enumerate(rule_series))
    )
    diagnostics_df = watchers.diagnose_watchers(
        rules_df, make_df(spark, schemas.DASHBOARD_TILES, []), points_df
    )
    assert [row[3:] for row in collect_sorted_rows(diagnostics_df)] == [
        (1, 1, "matched"),
        (0, 1, "too_few_dimensions"),
        (0, 2, "too_few_dimensions"),
        (0, 0, "other_dimensions"),
        (0, 0, "no_metric"),
    ]


def test_run_outcome_uses_event_with_highest_sequence_number(spark):
    events = [
        (1, 1, 1, at(5), "StepStarted", "validate", 8),
        (1, 2, 1, at(9), "RunFailed"),
        (1, 3, 1, at(7), "RunSucceeded"),
        (2, 1, 1, at(0), "StepFailed", "ingest", 9),
        (2, 2, 1, at(1), "StepTimedOut", "query"),
    ]
    executions = [(8, 1, None, "q", at(0), at(1), "SUCCEEDED", ["header"])]
    executions += [(9, 1, None, "q", at(0), at(1), "FAILED", [])]
    outcomes_df = workflow.summarize_run_outcomes(
        make_df(spark, schemas.WORKFLOW_EVENTS, events * 2),
        make_df(spark, schemas.QUERY_EXECUTIONS, executions),
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, 1, at(5), at(9), "succeeded", None, True),
        (1, 2, at(0), at(1), "unfinished", "query", None),
    ]


def test_step_is_near_timeout_only_above_80_percent_of_limit(spark):
    end_events = [(2, s, "StepSucceeded") for s in (1, 2, 24, 24.000001)]
    end_events += [
        (2, 5, "StepFailed"),
        (2, 30, "StepTimedOut"),
        (3, 1, "StepSucceeded"),
    ]
    events = [
        (run_id, 1, 1, at(0), "StepStarted", "ingest")
        for run_id in range(len(end_events))
    ]
    events += [
        (run_id, seq, 1, at(s), event_type, "ingest")
        for run_id, (seq, s, event_type) in enumerate(end_events)
    ]
    durations_df = workflow.summarize_step_durations(
        make_df(spark, schemas.WORKFLOW_EVENTS, events * 2)
    )
    assert_result_rows(
        durations_df, [("ingest", date(2024, 6, 1), 7, 1, 1, 1, 2.0, 24.000001, 1)]
    )


def test_missed_days_extend_to_next_success_or_end_of_log(spark):
    runs = [(1, 0, "RunFailed"), (1, 0, "RunSucceeded"), (1, 1, "RunFailed")]
    runs += [(1, 3, "RunSucceeded"), (1, 4, "RunSucceeded"), (2, 2, "RunStarted")]
    events = [
        (run_id, 1, account, at(day * DAY_S), event_type)
        for run_id, (account, day, event_type) in enumerate(runs)
    ]
    assert collect_sorted_rows(
        workflow.find_missed_days(make_df(spark, schemas.WORKFLOW_EVENTS, events))
    ) == [
        (1, date(2024, 6, 2), date(2024, 6, 3), 1, False, 2),
        (2, date(2024, 6, 3), date(2024, 6, 5), 0, True, 3),
    ]
