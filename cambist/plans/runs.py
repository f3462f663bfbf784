"""Plans for workflow runs, query executions and log retention."""

import posixpath
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.functions.dimensions import format_dimensions
from cambist.jobs import monitor, retention, validate
from cambist.operators import arrivals, reuse, validation, workflow
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.results import ResultStore
from cambist.sources.scratch import create_scratch_folder
from cambist.streaming import workflow as workflow_streams

_RETENTION_AS_OF = datetime(2025, 1, 1, 6, tzinfo=UTC)

_SUCCEEDED_CTE = """
succeeded AS (
    SELECT * REPLACE (coalesce(workgroup, 'default') AS workgroup),
           greatest(coalesce(len(result_lines), 0) - 1, 0) AS rows
    FROM query_executions WHERE state = 'SUCCEEDED'
)"""
_STEP_STARTS_CTE = """
log AS (SELECT DISTINCT * EXCLUDE (received_at) FROM workflow_events),
limits (step, limit_s) AS (
    VALUES ('ingest', 30), ('transform', 180), ('query', 90), ('validate', 30)
),
starts AS (SELECT * FROM log JOIN limits USING (step) WHERE event_type = 'StepStarted')"""


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workflow_events")


def _read_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "query_executions")


def validate_query_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's query and publish a metric point and record per validation result."""
    events = _read_events(spark, data_dir)
    executions = _read_executions(spark, data_dir)
    return validate.validate_runs(
        events, executions, create_scratch_folder(spark, "monitoring"), "all-runs"
    )


VALIDATE_QUERY_RESULTS_SQL = f"""
WITH {_SUCCEEDED_CTE}, {_STEP_STARTS_CTE}
SELECT run_id, seq, query_execution_id,
       CASE WHEN query_execution_id IS NULL THEN 'missing_id'
            WHEN query_execution_id NOT IN (SELECT query_execution_id FROM query_executions)
                THEN 'unknown_id'
            WHEN rows IS NULL THEN 'not_succeeded' END AS error,
       rows, rows = 0 AS is_empty,
       CASE WHEN rows = 0 THEN 'FAILED' WHEN rows > 0 THEN 'SUCCEEDED' END AS status, workgroup
FROM starts LEFT JOIN succeeded USING (query_execution_id) WHERE step = 'validate'"""


def empty_result_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the empty-result metric point and log record for each successful query."""
    succeeded_executions = validation.get_succeeded_executions(
        _read_executions(spark, data_dir)
    )
    return validation.with_empty_result_metric(succeeded_executions).select(
        "query_execution_id",
        "account_id",
        "ts",
        "namespace",
        "metric_name",
        format_dimensions("dimensions").alias("dims"),
        "value",
        "unit",
        F.to_json(validation.build_validation_record()).alias("record"),
    )


EMPTY_RESULT_POINTS_SQL = f"""
WITH {_SUCCEEDED_CTE}
SELECT query_execution_id, account_id, coalesce(finished_at, submitted_at) AS ts,
       'Lake/Query' AS namespace, 'EmptyQueryResults' AS metric_name,
       'Pipeline=rates-etl,WorkGroup=' || workgroup AS dims, (rows = 0)::DOUBLE AS value,
       'Count' AS unit,
       json_object('query_execution_id', query_execution_id, 'rows_returned', rows,
                   'namespace', namespace, 'workgroup', workgroup)::VARCHAR AS record
FROM succeeded"""


def result_reuse_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag past executions that could have reused a cached result under ten minutes old."""
    return reuse.simulate_result_reuse(_read_executions(spark, data_dir))


RESULT_REUSE_DECISIONS_SQL = f"""
WITH RECURSIVE {_SUCCEEDED_CTE},
ordered AS (
    SELECT query_execution_id AS id, epoch_us(submitted_at) AS micros,
           dense_rank() OVER (ORDER BY account_id, workgroup, query_text) AS query,
           row_number() OVER (
               PARTITION BY account_id, workgroup, query_text ORDER BY submitted_at, id
           ) AS position
    FROM succeeded
),
replay AS (
    SELECT *, id AS served_by, micros AS fresh_micros FROM ordered WHERE position = 1
    UNION ALL
    SELECT o.*, if(o.micros - fresh_micros < 600e6, served_by, o.id),
           if(o.micros - fresh_micros < 600e6, fresh_micros, o.micros)
    FROM replay r JOIN ordered o ON o.query = r.query AND o.position = r.position + 1
)
SELECT id AS query_execution_id, id <> served_by AS reused, served_by,
       (micros - fresh_micros) / 1e6 AS age_s
FROM replay"""


def workflow_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run from its events, flagging successful runs with an empty result."""
    return workflow.summarize_run_outcomes(
        _read_events(spark, data_dir), _read_executions(spark, data_dir)
    )


WORKFLOW_RUN_OUTCOMES_SQL = f"""
WITH {_SUCCEEDED_CTE},
runs AS (
    SELECT account_id, run_id, min(ts) AS started_at, max(ts) AS last_event_at,
           CASE arg_max(event_type, seq) FILTER (event_type IN ('RunSucceeded', 'RunFailed'))
               WHEN 'RunSucceeded' THEN 'succeeded' WHEN 'RunFailed' THEN 'failed'
               ELSE 'unfinished' END AS outcome,
           last(step ORDER BY seq) FILTER (event_type IN ('StepFailed', 'StepTimedOut'))
               AS failed_step,
           arg_max(query_execution_id, seq) AS query_execution_id
    FROM workflow_events GROUP BY ALL
)
SELECT runs.* EXCLUDE (query_execution_id), rows = 0 AS empty_result
FROM runs LEFT JOIN succeeded USING (query_execution_id)"""


def workflow_step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily duration statistics per step, including attempts close to the timeout."""
    return workflow.summarize_step_durations(_read_events(spark, data_dir))


WORKFLOW_STEP_DURATIONS_SQL = f"""
WITH {_STEP_STARTS_CTE},
attempts AS (
    SELECT s.step, s.ts::DATE AS day, limit_s, e.event_type AS ending,
           CASE WHEN ending = 'StepSucceeded' THEN (epoch_us(e.ts) - epoch_us(s.ts)) / 1e6 END
               AS seconds
    FROM starts s LEFT JOIN log e ON e.run_id = s.run_id AND e.step = s.step AND e.seq = s.seq + 1
        AND e.event_type IN ('StepSucceeded', 'StepFailed', 'StepTimedOut')
)
SELECT step, day, count(*) AS attempts, count(*) FILTER (ending = 'StepFailed') AS failed,
       count(*) FILTER (ending = 'StepTimedOut') AS timed_out,
       count(*) FILTER (ending IS NULL) AS unfinished,
       list(seconds ORDER BY seconds)[(count(seconds) * 50 + 99) // 100] AS p50_s,
       list(seconds ORDER BY seconds)[(count(seconds) * 95 + 99) // 100] AS p95_s,
       count(*) FILTER (seconds > 0.8 * limit_s) AS near_limit
FROM attempts GROUP BY ALL"""


def missed_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days with no successful pipeline run, per account."""
    return workflow.find_missed_days(_read_events(spark, data_dir))


MISSED_DAILY_RUNS_SQL = """
WITH expected AS (
    SELECT account_id, final_day,
           unnest(generate_series(min(ts)::DATE, final_day, INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT *, max(ts::DATE) OVER () AS final_day FROM workflow_events)
    GROUP BY account_id, final_day
),
missed AS (
    SELECT x.account_id, day, final_day,
           count(DISTINCT run_id) FILTER (event_type = 'RunFailed') AS failed_runs,
           day - (row_number() OVER (PARTITION BY x.account_id ORDER BY day))::INT AS stretch
    FROM expected x LEFT JOIN workflow_events e ON e.account_id = x.account_id AND ts::DATE = day
    GROUP BY x.account_id, day, final_day HAVING count(*) FILTER (event_type = 'RunSucceeded') = 0
)
SELECT account_id, min(day) AS first_day, max(day) AS last_day,
       sum(failed_runs)::BIGINT AS failed_runs, max(day) = final_day AS ongoing,
       count(*)::INT AS days
FROM missed GROUP BY account_id, stretch, final_day"""


def stream_overdue_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream workflow events to detect steps that did not finish within their timeout."""
    output_dir = create_scratch_folder(spark, "steps")
    events = stream_table(spark, data_dir, "workflow_events")
    workflow_streams.stream_overdue_steps(events, output_dir).awaitTermination()
    return workflow_streams.StepTables(spark, output_dir).unmet.read()


STREAM_OVERDUE_STEPS_SQL = f"""
WITH {_STEP_STARTS_CTE}
SELECT run_id, seq, account_id, step, ts AS started_at, ts + to_seconds(limit_s) AS deadline
FROM starts s
WHERE NOT EXISTS (
    SELECT 1 FROM log e
    WHERE e.run_id = s.run_id AND e.step = s.step
      AND e.event_type IN ('StepSucceeded', 'StepFailed')
      AND e.ts BETWEEN s.ts AND s.ts + to_seconds(limit_s)
)"""


def predict_run_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on runs before 12 December 2024 and predict which later runs fail after ingestion."""
    model_path = posixpath.join(create_scratch_folder(spark, "models"), "run_failures")
    cutoff = datetime(2024, 12, 12, tzinfo=UTC)
    return monitor.backtest_failure_model(
        _read_events(spark, data_dir), model_path, cutoff
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival delay statistics for metrics and logs."""
    table_names = ("metric_points", "audit_log", "workflow_events")
    return arrivals.late_arrivals(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH arrivals AS (
    SELECT 'metric_points' AS table_name, ts, received_at FROM metric_points
    UNION ALL SELECT 'audit_log', ts, received_at FROM audit_log
    UNION ALL SELECT 'workflow_events', ts, received_at FROM workflow_events
)
SELECT table_name, ts::DATE AS day, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS early_rows, count(*) FILTER (delay > 60) AS over_60_s,
       count(*) FILTER (delay > 600) AS over_600_s, count(*) FILTER (delay > 3600) AS over_3600_s,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99_delay_s,
       max(delay) AS max_delay_s
FROM (SELECT *, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM arrivals)
GROUP BY ALL"""


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire query results and logs as of 1 January 2025, 06:00; count kept and expired rows."""
    tables = {
        name: read_table(spark, data_dir, name) for name in retention.RETENTION_DAYS
    }
    return retention.apply_retention(
        tables, create_scratch_folder(spark, "retained"), _RETENTION_AS_OF
    )


APPLY_RETENTION_SQL = """
WITH timed (table_name, ts, days) AS (
    SELECT 'query_executions', coalesce(finished_at, submitted_at), 1 FROM query_executions
    UNION ALL SELECT 'workflow_events', ts, 30 FROM workflow_events
    UNION ALL SELECT 'audit_log', ts, 90 FROM audit_log
)
SELECT table_name, ts::DATE AS day,
       count(*) FILTER (ts >= TIMESTAMPTZ '2025-01-01 06:00:00+00' - to_days(days)) AS kept_rows,
       count(*) - kept_rows AS expired_rows
FROM timed GROUP BY table_name, day"""


def expire_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store query results, expire those over a day old and read the rest back by execution ID."""
    succeeded_executions = validation.get_succeeded_executions(
        _read_executions(spark, data_dir)
    )
    results = succeeded_executions.withColumnRenamed("ts", "stored_at")
    store = ResultStore(spark, create_scratch_folder(spark, "queries"))
    store.record(results)
    store.expire(_RETENTION_AS_OF)
    return store.recorded_lines(results.select("query_execution_id", "stored_at"))


EXPIRE_STORED_RESULTS_SQL = """
WITH stored AS (
    SELECT query_execution_id, coalesce(finished_at, submitted_at) AS stored_at,
           stored_at < TIMESTAMPTZ '2024-12-31 06:00:00+00' AS expired,
           CASE WHEN NOT expired AND len(result_lines) > 0 THEN result_lines END AS lines
    FROM query_executions WHERE state = 'SUCCEEDED'
)
SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS position, unnest(lines) AS line
FROM stored
UNION ALL SELECT * EXCLUDE (lines), 0, NULL FROM stored WHERE lines IS NULL"""
