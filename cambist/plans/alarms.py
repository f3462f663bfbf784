"""Queries that evaluate alarm rules and dashboard tiles against metric points."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from cambist.functions.dimensions import format_dimensions
from cambist.jobs import monitor, watch
from cambist.jobs.pipeline import PipelineConfig
from cambist.operators import alarms, watchers
from cambist.plans.shared_sql import DENIALS_CTE, DIMENSIONS_EXPR, POINTS_CTE
from cambist.sources.inputs import read_table, ensure_parallelism, stream_table
from cambist.sources.scratch import create_scratch_folder
from cambist.streaming import closed_periods
from cambist.streaming.alarms import AlarmTables, stream_alarms
from cambist.streaming.dashboard import dashboard_table, stream_dashboard

_ON_TIME_CONDITION = "received_at <= to_timestamp((period + 1) * period_s + 600)"


def _build_sums_cte(watcher_table: str, condition: str = "true") -> str:
    """Build the "sums" CTE: the sum of points matching ``condition`` per rule or tile and period."""
    return f"""{POINTS_CTE},
sums AS (
    SELECT w.*, floor(epoch(ts) / period_s)::BIGINT AS period, sum(value) AS value
    FROM (SELECT * EXCLUDE (dimensions), {DIMENSIONS_EXPR} AS dims FROM {watcher_table}) w
    JOIN points USING (account_id, namespace, metric_name, dims)
    WHERE {condition} GROUP BY ALL
)"""


def _build_states_cte(rule_table: str = "alarm_rules", condition: str = "true") -> str:
    """Build the "states" CTE: the alarm state for each period with points and the next n periods.

    Each state is evaluated over a lookback window of n periods.
    """
    return f"""{_build_sums_cte(rule_table, condition)},
grid AS (
    SELECT DISTINCT * EXCLUDE (period, value), unnest(generate_series(period, period + n)) AS period
    FROM sums
),
judged AS (
    SELECT g.*, max(s.value) FILTER (s.period = g.period) AS value, count(s.value) AS reporting,
           (count(*) FILTER (s.value > g.threshold))::INT AS breaching
    FROM grid g LEFT JOIN sums s
        ON s.rule_id = g.rule_id AND s.period > g.period - g.n AND s.period <= g.period
    GROUP BY ALL
),
states AS (
    SELECT *, to_timestamp(period * period_s) AS period_start,
           CASE WHEN breaching >= coalesce(m, n) THEN 'ALARM'
                WHEN reporting = 0 AND treat_missing IS NULL THEN 'INSUFFICIENT_DATA'
                ELSE 'OK' END AS state,
           lag(state, 1, 'INSUFFICIENT_DATA') OVER (PARTITION BY rule_id ORDER BY period)
               AS previous_state,
           state = 'ALARM' AND previous_state <> 'ALARM' AS raised
    FROM judged
)"""


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def _read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "alarm_rules")


def _read_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dashboard_tiles")


def _compute_rule_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return alarms.sum_by_rule_period(
        _read_points(spark, data_dir), _read_rules(spark, data_dir)
    )


def metric_alarm_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every alarm rule and write the alerts to send."""
    points = _read_points(spark, data_dir)
    rules = _read_rules(spark, data_dir)
    return monitor.write_alarm_alerts(
        points, rules, create_scratch_folder(spark, "alerts")
    ).read()


METRIC_ALARM_ALERTS_SQL = f"""
WITH {_build_states_cte()}
SELECT rule_id, period_start, account_id, rule_name, value, breaching FROM states WHERE raised"""


def alarm_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's state history for the periods in which its state can change."""
    return alarms.states(_compute_rule_sums(spark, data_dir))


ALARM_STATES_SQL = f"""
WITH {_build_states_cte()}
SELECT rule_id, period_start, value,
       CASE WHEN value > threshold THEN 'breaching' WHEN value IS NULL THEN 'missing'
            ELSE 'not_breaching' END AS mark,
       state
FROM states"""


def stream_alarm_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track alarm states over a stream of metric points and write each state transition."""
    scratch_dir = create_scratch_folder(spark, "alarms")
    points = stream_table(spark, data_dir, "metric_points")
    stream_alarms(points, _read_rules(spark, data_dir), scratch_dir).awaitTermination()
    return AlarmTables(spark, scratch_dir).transitions.read().drop("settles_at")


STREAM_ALARM_TRANSITIONS_SQL = f"""
WITH {_build_states_cte(condition=_ON_TIME_CONDITION)}
SELECT rule_id, period_start, previous_state, state FROM states WHERE state <> previous_state"""


def stream_alarm_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each alarm state transition once its period is closed to late data."""
    scratch_dir = create_scratch_folder(spark, "notifications")
    points = stream_table(spark, data_dir, "metric_points")
    closed_periods.append_notifications(
        points, _read_rules(spark, data_dir), scratch_dir, datetime.now(UTC)
    )
    return closed_periods.notifications_table(spark, scratch_dir).read()


STREAM_ALARM_NOTIFICATIONS_SQL = f"""{STREAM_ALARM_TRANSITIONS_SQL}
    AND period_start + to_seconds(period_s + 600) < now()"""


def monitor_own_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive metric points from the lake's own logs and evaluate the standard alarms and tiles."""
    table_names = ("workflow_events", "query_executions", "audit_log")
    events, executions, audit_log = (
        read_table(spark, data_dir, name) for name in table_names
    )
    config = PipelineConfig.under(create_scratch_folder(spark, "lake"))
    return watch.monitor_logs(
        events, executions, ensure_parallelism(audit_log), config
    ).summary()


MONITOR_OWN_RUNS_SQL = f"""
WITH {DENIALS_CTE},
log AS (SELECT DISTINCT * EXCLUDE (received_at) FROM workflow_events),
steps (step, metric_name) AS (VALUES
    ('ingest', 'Errors'), ('transform', 'driver.aggregate.numFailedTasks'), ('query', 'QueryFailed')
),
derived (account_id, ts, metric_name, value) AS (
    SELECT account_id, ts, metric_name, (event_type <> 'StepSucceeded')::DOUBLE
    FROM log JOIN steps USING (step)
    WHERE event_type IN ('StepFailed', 'StepTimedOut', 'StepSucceeded')
    UNION ALL SELECT account_id, ts, 'ExecutionsFailed', (event_type = 'RunFailed')::DOUBLE
    FROM log WHERE event_type IN ('RunFailed', 'RunSucceeded')
    UNION ALL SELECT account_id, ts, 'ExecutionThrottled', 1
    FROM log WHERE starts_with(error_text, 'Throttled')
    UNION ALL SELECT log.account_id, ts, 'EmptyQueryResults', if(len(result_lines) > 1, 0, 1)
    FROM log JOIN query_executions USING (query_execution_id)
    WHERE event_type = 'StepStarted' AND step = 'validate' AND state = 'SUCCEEDED'
    UNION ALL SELECT account_id, ts, 'UnauthorizedAPICallCount', 1 FROM denials
),
breaches AS (
    SELECT account_id, metric_name,
           CASE metric_name WHEN 'ExecutionThrottled' THEN 1 WHEN 'UnauthorizedAPICallCount' THEN 3
                ELSE 2 END AS n,
           if(n = 2, 60, 300) AS period_s, floor(epoch(ts) / period_s)::BIGINT AS period
    FROM derived GROUP BY ALL HAVING sum(value) > if(n = 3, 1, 0)
),
in_alarm AS (
    SELECT account_id, metric_name, n, period_s, period
    FROM (SELECT * EXCLUDE (period), period + unnest(range(n)) AS period FROM breaches)
    GROUP BY ALL HAVING count(*) >= least(n, 2)
),
alerts AS (
    SELECT account_id, metric_name, to_timestamp((period + 1) * period_s) AS ts FROM in_alarm
    QUALIFY period - 1 IS DISTINCT FROM
        lag(period) OVER (PARTITION BY account_id, metric_name ORDER BY period)
),
minutes AS (
    SELECT account_id, metric_name, to_timestamp(floor(epoch(ts) / 60) * 60) AS minute,
           sum(value) AS minute_sum
    FROM (
        FROM derived
        UNION ALL SELECT account_id, ts, 'NumberOfNotificationsDelivered', 1 FROM alerts
    )
    GROUP BY ALL
)
SELECT account_id, metric_name, sum(minute_sum) AS total, coalesce(raised, 0) AS alerts,
       max(minute) AS period_start, arg_max(minute_sum, minute) AS value
FROM minutes
LEFT JOIN (SELECT account_id, metric_name, count(*) AS raised FROM alerts GROUP BY ALL)
    USING (account_id, metric_name)
GROUP BY ALL"""


def period_marks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's breaching, non-breaching and missing periods per day."""
    return alarms.daily_period_counts(_compute_rule_sums(spark, data_dir))


PERIOD_MARKS_DAILY_SQL = f"""
WITH {_build_sums_cte("alarm_rules")},
grid AS (
    SELECT rule_id, period_s, unnest(generate_series(min(period), max(period))) AS period
    FROM sums GROUP BY rule_id, period_s
)
SELECT rule_id, make_timestamp(period * period_s * 1000000)::DATE AS day,
       count(*) FILTER (value > threshold) AS breaching,
       count(*) FILTER (value <= threshold) AS not_breaching,
       count(*) FILTER (value IS NULL) AS missing
FROM grid LEFT JOIN sums USING (rule_id, period_s, period) GROUP BY ALL"""


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule's contiguous intervals in ALARM, to measure recovery time and flapping."""
    return alarms.find_alarm_episodes(_compute_rule_sums(spark, data_dir))


ALARM_EPISODES_SQL = f"""
WITH {_build_states_cte()},
in_alarm AS (
    SELECT *, period - row_number() OVER (PARTITION BY rule_id ORDER BY period) AS episode
    FROM states WHERE state = 'ALARM'
)
SELECT rule_id, min(period_start) AS started_at,
       max(period_start) + to_seconds(period_s) AS ended_at, count(*) AS periods,
       max(value) AS peak_value,
       date_diff('second', lag(ended_at) OVER (PARTITION BY rule_id ORDER BY episode), started_at)
           AS calm_before_s
FROM in_alarm GROUP BY rule_id, period_s, episode"""


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's alerts into incidents and identify the rule that fired first."""
    return alarms.group_incidents(
        _compute_rule_sums(spark, data_dir), _read_rules(spark, data_dir)
    )


ALERT_INCIDENTS_SQL = f"""
WITH {_build_states_cte()},
fired AS (
    SELECT account_id, rule_id, period_start + to_seconds(period_s) AS ts,
           ts > lag(ts) OVER (PARTITION BY account_id ORDER BY ts) + INTERVAL 900 SECONDS AS opens
    FROM states WHERE raised
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY ts) AS incident
    FROM fired
)
SELECT account_id, min(ts) AS first_alert_at, max(ts) AS last_alert_at, count(*) AS alerts,
       count(DISTINCT rule_id) AS rules, first(rule_id ORDER BY ts, rule_id) AS first_rule_id
FROM numbered GROUP BY account_id, incident"""


def alarm_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest higher thresholds and count the alerts each would have sent."""
    return alarms.threshold_backtest(
        _compute_rule_sums(spark, data_dir), _read_rules(spark, data_dir)
    )


ALARM_THRESHOLD_BACKTEST_SQL = f"""
WITH variants AS (
    SELECT * REPLACE (
               rule_id || '+' || uplift AS rule_id,
               threshold + uplift * greatest(1, threshold) AS threshold
           ),
           rule_id AS original_id
    FROM (SELECT *, unnest([0, 1, 2, 5]) AS uplift FROM alarm_rules)
), {_build_states_cte("variants")}
SELECT v.original_id AS rule_id, v.uplift, v.threshold,
       count(*) FILTER (state = 'ALARM') AS alarm_periods, count(*) FILTER (raised) AS alerts
FROM variants v LEFT JOIN states USING (rule_id) GROUP BY ALL"""


def dashboard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each tile's value (the sum for its latest period) as of the end of 2024."""
    points = _read_points(spark, data_dir)
    tiles = _read_tiles(spark, data_dir)
    as_of = datetime(2025, 1, 1, tzinfo=UTC)
    return monitor.write_dashboard(
        points, tiles, create_scratch_folder(spark, "dashboard"), as_of
    ).read()


DASHBOARD_VALUES_SQL = f"""
WITH {_build_sums_cte("dashboard_tiles", "ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'")}
SELECT tile_id, t.account_id, t.title, to_timestamp(max(period * t.period_s)) AS period_start,
       arg_max(value, period) AS value
FROM dashboard_tiles t LEFT JOIN sums USING (tile_id) GROUP BY ALL"""


def stream_dashboard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update tile values from a stream, with ten minutes of allowed lateness."""
    path = create_scratch_folder(spark, "dashboard")
    points = stream_table(spark, data_dir, "metric_points")
    stream_dashboard(points, _read_tiles(spark, data_dir), path).awaitTermination()
    return (
        dashboard_table(spark, path)
        .read()
        .select("tile_id", "title", "period_start", "value")
    )


STREAM_DASHBOARD_VALUES_SQL = f"""
WITH {_build_sums_cte("dashboard_tiles", _ON_TIME_CONDITION)}
SELECT tile_id, t.title, to_timestamp(max(period * t.period_s)) AS period_start,
       arg_max(value, period) AS value
FROM dashboard_tiles t LEFT JOIN sums USING (tile_id) GROUP BY ALL"""


def unmatched_rules_and_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rule and tile matches a published metric series, and if not, why."""
    rules = _read_rules(spark, data_dir)
    tiles = _read_tiles(spark, data_dir)
    return watchers.diagnose_watchers(rules, tiles, _read_points(spark, data_dir))


UNMATCHED_RULES_AND_TILES_SQL = """
WITH watchers AS (
    SELECT 'rule' AS kind, rule_id AS id, * FROM alarm_rules
    UNION ALL BY NAME
    SELECT 'tile' AS kind, tile_id AS id, * FROM dashboard_tiles
),
compared AS (
    SELECT kind, id, account_id, ts,
           list_has_all(coalesce(p.dimensions, []), coalesce(w.dimensions, [])) AS has_all,
           list_has_all(coalesce(w.dimensions, []), coalesce(p.dimensions, [])) AS has_no_more
    FROM watchers w LEFT JOIN metric_points p USING (account_id, namespace, metric_name)
)
SELECT kind, id, account_id, count(ts) FILTER (has_all AND has_no_more) AS matched_points,
       count(ts) FILTER (has_all AND NOT has_no_more) AS wider_points,
       CASE WHEN matched_points > 0 THEN 'matched' WHEN wider_points > 0 THEN 'too_few_dimensions'
            WHEN count(ts) > 0 THEN 'other_dimensions' ELSE 'no_metric' END AS diagnosis
FROM compared GROUP BY kind, id, account_id"""


def missing_standard_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a standard alarm for each eligible metric series that has no rule."""
    proposed_rules = watchers.find_missing_standard_rules(
        _read_points(spark, data_dir), _read_rules(spark, data_dir)
    )
    return proposed_rules.withColumn("dims", format_dimensions("dimensions")).drop(
        "rule_id", "dimensions"
    )


MISSING_STANDARD_ALARMS_SQL = f"""
WITH standard (rule_name, namespace, metric_name, names) AS (VALUES
    ('ingest_errors', 'Cloud/Function', 'Errors', ['FunctionName']),
    ('transform_failures', 'Cloud/Batch', 'driver.aggregate.numFailedTasks', ['JobName']),
    ('query_failures', 'Lake/Query', 'QueryFailed', ['Pipeline', 'WorkGroup']),
    ('empty_results', 'Lake/Query', 'EmptyQueryResults', ['Pipeline', 'WorkGroup']),
    ('workflow_failures', 'Cloud/Workflow', 'ExecutionsFailed', ['StateMachineArn']),
    ('workflow_throttles', 'Cloud/Workflow', 'ExecutionThrottled', ['StateMachineArn']),
    ('unauthorized_calls', 'Cloud/Audit', 'UnauthorizedAPICallCount', [])
),
sent AS (
    SELECT DISTINCT account_id, namespace, metric_name, {DIMENSIONS_EXPR} AS dims,
           list_sort(list_transform(list_distinct(coalesce(dimensions, [])), lambda d: d.name))
               AS names
    FROM metric_points
)
SELECT account_id, namespace, metric_name, rule_name,
       if(rule_name IN ('workflow_throttles', 'unauthorized_calls'), 300, 60) AS period_s,
       CASE rule_name WHEN 'workflow_throttles' THEN 1 WHEN 'unauthorized_calls' THEN 3 ELSE 2 END
           AS n,
       least(n, 2) AS m, (rule_name = 'unauthorized_calls')::DOUBLE AS threshold,
       if(rule_name = 'unauthorized_calls', NULL, 'notBreaching') AS treat_missing, dims
FROM sent JOIN standard USING (namespace, metric_name, names)
ANTI JOIN (SELECT *, {DIMENSIONS_EXPR} AS dims FROM alarm_rules)
    USING (account_id, namespace, metric_name, dims)"""
