"""Tests for alarms, the audit log filter and related jobs, using hand-computed cases."""

import json

import pytest

from cambist import schemas
from cambist.jobs import monitor, retention
from cambist.operators import alarms, audit
from cambist.sources.audit_files import export_audit_log, scan_audit_lines
from cambist.sources.inputs import read_table
from cambist.sources.metric_store import MetricStore
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows

DAY_S = 86_400


def make_rule_with_points(
    spark, sums: str, m: int | None, n: int, threshold: float, policy: str | None
):
    """Build metric points from per-minute sums, and an M-of-N alarm rule. A dash means no data."""
    series = ("Cloud/Function", "Errors", None)
    points = [
        (1, at(60 * minute + 59), *series, float(value))
        for minute, value in enumerate(sums.split())
        if value != "-"
    ]
    rule = (1, 1, "rule", *series, 60, n, m, threshold, policy)
    return make_df(spark, schemas.METRIC_POINTS, points), make_df(
        spark, schemas.ALARM_RULES, [rule]
    )


@pytest.mark.parametrize(
    ("sums", "rule", "states", "alert_minutes"),
    [
        ("1 - 1 1 1 0 1", (None, 2, 0.0, "notBreaching"), "OOOAAOOOO", [3]),
        ("0 2 1 - 3", (1, 1, 0.0, "notBreaching"), "OAAOAO", [1, 4]),
        ("2 1 2 - - - 1 1", (2, 3, 1.0, None), "OOAOOIOOOOI", [2]),
        ("5 - - - 5", (1, 3, 1.0, None), "AAAIAAAI", [0, 4]),
    ],
)
def test_alarm_states_and_alerts(spark, sums, rule, states, alert_minutes):
    points, rules = make_rule_with_points(spark, sums, *rule)
    period_sums = alarms.sum_by_rule_period(points, rules)
    state_rows = collect_sorted_rows(
        alarms.states(period_sums), "period_start", "state"
    )
    assert "".join(state[0] for _, state in state_rows) == states
    alerts = collect_sorted_rows(alarms.alerts(period_sums, rules), "period_start")
    assert alerts == [(at(60 * minute),) for minute in alert_minutes]


def test_alarm_episodes_scale_to_large_lookback_window(spark):
    period_sums = alarms.sum_by_rule_period(
        *make_rule_with_points(spark, "1", 1, 1_000_000_000, 0.0, None)
    )
    assert (
        alarms.find_alarm_episodes(period_sums).select("periods").first().periods
        == 1_000_000_000
    )


def test_rerun_does_not_duplicate_alert_shifted_by_late_data(spark, tmp_path):
    for sums in ("- 1 1", "1 1 1"):
        table = monitor.write_alarm_alerts(
            *make_rule_with_points(spark, sums, 2, 2, 0.0, None), str(tmp_path)
        )
    assert collect_sorted_rows(table.read(), "period_start") == [(at(60),)]


def test_filter_unauthorized_requires_matching_top_level_error_code_string(spark):
    # Synthetic messages, some intentionally malformed.
    matching = [
        '{"errorCode": "AccessDenied"}',
        '{"errorCode": "AccessDeniedException"}',
        '{"error\\u0043ode": "Unauthorized\\u004fperation"}',
        '{"errorCode": null,\n "errorCode": "AccessDenied"}',
    ]
    non_matching = [
        '{"errorCode": "Client.UnauthorizedOperation"}',
        '{"errorCode": "UnauthorizedOperationException"}',
        '{"errorCode": "accessdenied"}',
        '{"errorcode": "AccessDenied"}',
        '{"errorCode": "AccessDenied", "errorCode": null}',
        '{"detail": {"errorCode": "AccessDenied"}}',
        '{"errorCode": ["AccessDenied"]}',
        '{"errorCode": "AccessDenied"} and more',
        '{"errorCode": "AccessDenied", "region": "we',
        None,
    ]
    log = make_df(
        spark,
        schemas.AUDIT_LOG,
        [(1, 1, at(0), text) for text in matching + non_matching],
    )
    assert {row.message for row in audit.filter_unauthorized(log).collect()} == set(
        matching
    )


def test_json_audit_log_produces_alerts_and_metric_points(spark, tmp_path, caplog):
    # Synthetic records, one exceeding the parser's nesting limit, plus two malformed lines.
    message = '{"errorCode": "AccessDenied"}'
    lines = [
        json.dumps(
            {
                "record_id": n,
                "account_id": 7,
                "ts": at(s).isoformat(),
                "message": message,
            }
        )
        for n, s in enumerate([0, 1, 300, 600, 601, 602])
    ]
    nested_message = f'{{"errorCode": "AccessDenied", "requestParameters": {"[" * 1000}{"]" * 1000}}}'
    lines += [
        json.dumps(
            {"account_id": 7, "ts": at(0).isoformat(), "message": nested_message}
        )
    ]
    (tmp_path / "log.json").write_text(
        "\n".join([*lines, "log rotated", "", '{"account_id": 7}'])
    )

    log_path = str(tmp_path / "log.json")
    alerts = monitor.write_unauthorized_alerts(log_path, str(tmp_path / "alerts"))

    assert collect_sorted_rows(alerts.read()) == [(7, at(600), 3, 6)]
    quarantined = monitor.get_audit_quarantine(spark, alerts.path).read()
    assert dict(collect_sorted_rows(quarantined, "message", "reason")) == {
        nested_message: "over_parser_limit",
        "log rotated": "not_a_record",
        '{"account_id": 7}': "not_a_record",
    }
    assert "3 row(s) of the audit log cannot be read" in caplog.text
    assert monitor.publish_unauthorized_points(log_path, str(tmp_path), "today")
    totals = MetricStore(spark, str(tmp_path)).daily_totals()
    assert collect_sorted_rows(totals, "metric_name", "total") == [
        ("UnauthorizedAPICallCount", 6.0)
    ]


def test_audit_log_export_round_trip(spark, awkward_dir, tmp_path):
    log = read_table(spark, awkward_dir, "audit_log")
    path = str(tmp_path / "archive")
    export_audit_log(log, path)
    assert collect_sorted_rows(scan_audit_lines(spark, path)) == collect_sorted_rows(
        log
    )


def test_retention_keeps_rows_at_cutoff_and_is_idempotent(spark, tmp_path):
    offsets_s = [-9 * DAY_S, -2 * DAY_S + 59.999999, -2 * DAY_S + 60, -DAY_S, 5 * DAY_S]
    log = [
        (record_id, 1, at(seconds), None, at(0))
        for record_id, seconds in enumerate(offsets_s)
    ]
    output_dir = str(tmp_path)
    retention_days = {"audit_log": 2}
    table = retention.get_retained_table(spark, output_dir, "audit_log")

    def apply_retention_and_count(df) -> tuple:
        report = retention.apply_retention(
            {"audit_log": df}, output_dir, at(60), retention_days
        )
        return tuple(report.groupBy().sum().first())

    assert apply_retention_and_count(make_df(spark, schemas.AUDIT_LOG, log)) == (3, 2)
    assert apply_retention_and_count(table.read()) == (3, 0)
    assert collect_sorted_rows(table.read()) == log[2:]
    retention.delete_expired_rows(spark, output_dir, at(61), retention_days)
    assert collect_sorted_rows(table.read()) == log[3:]


def test_retention_rerun_rewrites_only_cutoff_partition(spark, tmp_path):
    log = [(n, 1, at(n * DAY_S / 2), None, at(0)) for n in range(8)]
    output_dir = str(tmp_path)
    retention_days = {"audit_log": 3}
    table = retention.get_retained_table(spark, output_dir, "audit_log")

    def apply_retention_and_list_files(rows: list[tuple], as_of_s: int) -> set[str]:
        tables = {"audit_log": make_df(spark, schemas.AUDIT_LOG, rows)}
        retention.apply_retention(tables, output_dir, at(as_of_s), retention_days)
        return set(table.read().inputFiles())

    (rewritten,) = apply_retention_and_list_files(
        log[:6], 3 * DAY_S
    ) - apply_retention_and_list_files(log, 3 * DAY_S + 1)
    assert "day=2024-06-01" in rewritten
    assert collect_sorted_rows(table.read()) == log[1:]
