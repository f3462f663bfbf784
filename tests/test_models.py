"""Tests for the ML models, using holdout data and synthetic scenarios."""

import json
import math
import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from cambist import schemas
from cambist.jobs import monitor
from cambist.operators import habits, risk, run_failures
from cambist.plans import audit, market, runs
from cambist.plans.shared_sql import DENIALS_CTE, QUOTES_CTE
from cambist.sources.inputs import read_table
from tests.builders import at, make_df
from tests.compare import assert_same_rows, connect, collect_sorted_rows

DAY_S = 86_400


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    """Return the ROC AUC: the probability that a positive example outscores a negative one."""
    positives, negatives = (
        np.array(scores)[np.array(labels) == label] for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_failure_model_beats_random_baseline_on_holdout_runs(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    predictions = collect_sorted_rows(runs.predict_run_failures(spark, data_dir))
    _, labels, probabilities = zip(*predictions)
    assert min(labels.count(True), labels.count(False)) >= 100
    assert area_under_curve(labels, probabilities) >= 0.62
    assert predictions == collect_sorted_rows(
        runs.predict_run_failures(spark, data_dir)
    )


def test_each_holdout_run_gets_one_prediction_on_dirty_data(spark, awkward_dir):
    with connect(awkward_dir) as connection:
        expected = connection.sql(
            """SELECT run_id, bool_or(event_type = 'RunFailed') FROM workflow_events GROUP BY run_id
            HAVING bool_or(event_type IN ('RunFailed', 'RunSucceeded'))
               AND min(ts) FILTER (event_type = 'StepSucceeded' AND step = 'ingest') >= '2024-12-12'
            """
        ).fetchall()
    predictions = collect_sorted_rows(runs.predict_run_failures(spark, awkward_dir))
    assert_same_rows([row[:2] for row in predictions], expected)
    assert predictions and all(0 <= row[2] <= 1 for row in predictions)


def test_features_do_not_leak_future_events(spark, sample_dir):
    events = read_table(spark, sample_dir, "workflow_events")
    columns = ("decided_at", "run_id", *run_failures.FEATURES)
    all_features = collect_sorted_rows(
        run_failures.build_run_features(events), *columns
    )
    cutoff = all_features[len(all_features) // 2][0]
    as_of_features = run_failures.build_run_features(
        events.filter(F.col("ts") <= F.lit(cutoff))
    )
    assert collect_sorted_rows(as_of_features, *columns) == [
        row for row in all_features if row[0] <= cutoff
    ]


def test_model_trained_without_failures_is_saved_and_scores_open_runs(spark, tmp_path):
    rows = [(run, 3, 1, at(run), "StepSucceeded", "ingest") for run in range(20)]
    rows += [(run, 4, 1, at(run + 1), "RunSucceeded") for run in range(19)]
    events = make_df(spark, schemas.WORKFLOW_EVENTS, rows)
    model_path = str(tmp_path / "model")
    assert monitor.backtest_failure_model(events, model_path, until=at(15)).count() == 4
    ((run_id, probability),) = monitor.score_open_runs(events, model_path).collect()
    assert run_id == 19 and 0 <= probability < 0.1


def test_risk_clusters_are_compact_and_converged(spark, data_dir):
    profiles = market.cluster_currency_pairs(spark, data_dir)
    with connect(data_dir) as connection:
        expected = connection.sql(f"""WITH {QUOTES_CTE}
            SELECT base_currency, target_currency, avg(y), stddev_samp(y)
            FROM (SELECT *, ln(rate / lag(rate) OVER (
                PARTITION BY base_currency, target_currency ORDER BY date)) AS y FROM quotes)
            WHERE abs(y) <= 0.05 GROUP BY ALL HAVING count(*) >= 30""").fetchall()
    rows = collect_sorted_rows(profiles)
    assert_same_rows([row[:4] for row in rows], expected)

    points, labels = np.array([row[2:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95


def test_pairs_with_identical_features_share_one_cluster(spark):
    rows = [
        ("EUR", target, 2.0, f"2024-01-{day:02d}")
        for target in "AB"
        for day in range(1, 32)
    ]
    profiles = risk.cluster_risk_profiles(make_df(spark, schemas.RATES, rows))
    assert collect_sorted_rows(profiles) == [
        ("EUR", "A", 0.0, 0.0, 0),
        ("EUR", "B", 0.0, 0.0, 0),
    ]


def test_account_takeover_ranks_above_roaming_and_new_principals(spark):
    # Synthetic principals and IP addresses.
    calls = [("steady", day, 9, "Read", "192.0.2.1") for day in range(32)]
    calls += [
        ("traveller", day, 9, "Read", f"192.0.2.{100 + day}") for day in range(32)
    ]
    calls += [("newcomer", 31, 9, "Read", "192.0.2.1")]
    calls += [("steady", 31, 3, "Delete", "203.0.113.5")] * 50

    def make_record(
        record_id: int, principal: str, day: int, hour: int, action: str, address: str
    ) -> tuple:
        fields = {
            "userIdentity": {"principalId": principal},
            "eventName": action,
            "sourceIPAddress": address,
        }
        return record_id, 1, at(day * DAY_S + hour * 3600), json.dumps(fields)

    log = [make_record(record_id, *call) for record_id, call in enumerate(calls)]
    scores = habits.compute_anomaly_scores(
        make_df(spark, schemas.AUDIT_LOG, log + log[-5:])
    )
    assert Counter(
        collect_sorted_rows(scores, "position", "principal", "action", "score")
    ) == {
        (1, "steady", "Delete", 40.0): 50,
        (51, "traveller", "Read", 5.977): 32,
        (83, "steady", "Read", 0.0): 32,
        (83, "newcomer", "Read", 0.0): 1,
    }


def test_external_addresses_get_higher_anomaly_scores(spark, sample_dir):
    scored = (
        audit.audit_anomaly_scores(spark, sample_dir)
        .dropna(subset=["address"])
        .collect()
    )
    is_external = [not call.address.startswith("10.") for call in scored]
    assert area_under_curve(is_external, [call.score for call in scored]) >= 0.9


def test_anomaly_scores_match_reference_implementation(spark, data_dir):
    with connect(data_dir) as connection:
        calls = connection.sql(f"""WITH {DENIALS_CTE}
            SELECT DISTINCT record_id, account_id, principal, ts::DATE,
                   action, address, string_split(address, '.')[1], hour(ts)
            FROM calls WHERE principal IS NOT NULL""").fetchall()
    days_seen = defaultdict(lambda: defaultdict(set))
    for _, account_id, principal, day, *values in calls:
        for feature, value in enumerate(values):
            if value is not None:
                days_seen[account_id, principal, feature][value].add(day)
                days_seen[account_id, feature][value].add(day)

    @cache
    def compute_surprisal(
        account_id: int, principal: str, day, feature: int, value
    ) -> float:
        principal_days = days_seen[account_id, principal, feature]
        account_days = days_seen[account_id, feature]
        prior = len(account_days[value]) / len(set().union(*account_days.values()))
        weight = 1 + len(
            set().union(*(days for days in principal_days.values() if len(days) == 1))
            - {day}
        )
        other_day_count = len(set().union(*principal_days.values()) - {day})
        return -math.log2(
            (len(principal_days[value] - {day}) + weight * prior)
            / (other_day_count + weight)
        )

    expected = {
        call[0]: sum(
            compute_surprisal(*call[1:4], *feature)
            for feature in enumerate(call[4:])
            if None not in feature
        )
        for call in calls
    }
    scores = collect_sorted_rows(
        audit.audit_anomaly_scores(spark, data_dir), "record_id", "score"
    )
    assert dict(scores) == pytest.approx(expected, abs=0.00051)


def make_varied_audit_log(spark):
    def make_record(record_id: int) -> tuple:
        # Synthetic principals and IP addresses; some addresses and actions are null.
        user_index, day = record_id % 3, record_id % 7
        address = f"{10 + record_id % 2}.0.2.{record_id % (1 + 20 * user_index)}"
        fields = {
            "userIdentity": {"principalId": f"user{user_index}"},
            "eventName": ["Read", "Write", "Read", None][record_id % 4],
            "sourceIPAddress": address if record_id % 11 else None,
        }
        return record_id, 1, at(day * DAY_S + record_id % 2 * 3600), json.dumps(fields)

    return make_df(spark, schemas.AUDIT_LOG, [make_record(i % 200) for i in range(210)])


def test_anomaly_scoring_does_not_explode_calls_by_feature(spark, monkeypatch):
    plans, materialize = [], habits.materialize

    def materialize_spy(df):
        if "score" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(habits, "materialize", materialize_spy)
    assert habits.compute_anomaly_scores(make_varied_audit_log(spark)).count() == 200
    (plan,) = plans
    assert "Generate" not in plan and "hashpartitioning(record_id" not in plan


def test_anomaly_scores_are_unchanged_when_days_exceed_packing_limit(spark):
    log = make_varied_audit_log(spark)
    expected = Counter(habits.compute_anomaly_scores(log).collect())
    assert len(expected) == 200
    assert (
        Counter(habits.compute_anomaly_scores(log, packed_values=10).collect())
        == expected
    )
