"""Queries for denied and anomalous API calls in the audit log."""

from pyspark.sql import DataFrame, SparkSession

from cambist.jobs import monitor
from cambist.operators import audit, habits, workflow
from cambist.plans.shared_sql import DENIALS_CTE
from cambist.sources.inputs import read_table, ensure_parallelism, stream_table
from cambist.sources.scratch import create_scratch_folder
from cambist.streaming import audit as audit_streams

_DEDUPLICATED_DENIALS_CTE = f"""{DENIALS_CTE},
refused AS (SELECT DISTINCT * EXCLUDE (received_at) FROM denials)"""


def _read_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "audit_log"))


def unauthorized_call_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each denied call to a metric point."""
    points = audit.log_to_metric(_read_audit_log(spark, data_dir))
    return points.select(
        "record_id", "account_id", "ts", "error_code", "metric_name", "value"
    )


UNAUTHORIZED_CALL_POINTS_SQL = f"""
WITH {DENIALS_CTE}
SELECT record_id, account_id, ts, error_code, 'UnauthorizedAPICallCount' AS metric_name,
       1::DOUBLE AS value
FROM denials"""


def unauthorized_call_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an account has more than one denied call in two of three five-minute periods."""
    path = create_scratch_folder(spark, "alerts")
    return monitor.write_unauthorized_alerts(
        _read_audit_log(spark, data_dir), path
    ).read()


UNAUTHORIZED_CALL_ALERTS_SQL = f"""
WITH {DENIALS_CTE},
counts AS (
    SELECT account_id, floor(epoch(ts) / 300)::BIGINT AS period, count(*) AS calls
    FROM denials GROUP BY ALL
)
SELECT account_id, to_timestamp(period * 300) AS period_start, calls,
       (sum(calls) OVER these)::BIGINT AS window_calls
FROM counts
WINDOW by_period AS (PARTITION BY account_id ORDER BY period),
       these AS (by_period RANGE 2 PRECEDING),
       earlier AS (by_period RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) FILTER (calls > 1) OVER these >= 2
    AND count(*) FILTER (calls > 1) OVER earlier < 2"""


def stream_unauthorized_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream denied-call counts per five-minute window, with ten minutes of allowed lateness."""
    path = create_scratch_folder(spark, "unauthorized-sums")
    audit_log = stream_table(spark, data_dir, "audit_log")
    audit_streams.stream_unauthorized_sums(audit_log, path).awaitTermination()
    return audit_streams.unauthorized_sums_table(spark, path).read().drop("batch_id")


STREAM_UNAUTHORIZED_SUMS_SQL = f"""
WITH {DENIALS_CTE}
SELECT account_id, to_timestamp(floor(epoch(ts) / 300) * 300) AS period_start, count(*) AS calls
FROM denials WHERE received_at <= period_start + INTERVAL 900 SECONDS GROUP BY ALL"""


def stream_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the audit log stream into a typed, deduplicated table."""
    scratch_dir = create_scratch_folder(spark, "audit")
    audit_log = stream_table(spark, data_dir, "audit_log")
    audit_streams.stream_audit_table(audit_log, scratch_dir).awaitTermination()
    return audit_streams.AuditTables(spark, scratch_dir).calls.read()


STREAM_AUDIT_TABLE_SQL = f"""
WITH {DENIALS_CTE} SELECT DISTINCT * EXCLUDE (received_at, is_success) FROM calls"""


def top_denied_principals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five principals with the most denied calls in each account."""
    return audit.top_denied_principals(_read_audit_log(spark, data_dir))


TOP_DENIED_PRINCIPALS_SQL = f"""
WITH {_DEDUPLICATED_DENIALS_CTE},
principals AS (
    SELECT account_id, coalesce(principal, 'unknown') AS principal, count(*) AS denials,
           count(DISTINCT action) AS actions, min(ts) AS first_ts, max(ts) AS last_ts
    FROM refused GROUP BY ALL
)
SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY denials DESC, principal))::INT
           AS position,
       * EXCLUDE (account_id)
FROM principals QUALIFY position <= 5"""


def denial_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize denied calls by address to distinguish probing from misconfigured permissions."""
    return audit.denial_bursts(_read_audit_log(spark, data_dir))


DENIAL_BURSTS_SQL = f"""
WITH {_DEDUPLICATED_DENIALS_CTE},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY address ORDER BY ts) + INTERVAL 300 SECONDS AS opens
    FROM refused WHERE address IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY address ORDER BY ts) AS burst FROM marked
)
SELECT address, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS denials,
       count(DISTINCT account_id) AS accounts, count(DISTINCT action) AS actions
FROM numbered GROUP BY address, burst HAVING count(*) >= 5"""


def denied_then_allowed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful calls that were denied at least three times in the preceding hour."""
    return audit.denied_then_allowed(_read_audit_log(spark, data_dir))


DENIED_THEN_ALLOWED_SQL = f"""
WITH {_DEDUPLICATED_DENIALS_CTE}
SELECT s.record_id, account_id, principal, action, s.ts, count(*) AS denials,
       max(r.ts) AS last_denied_at
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM calls WHERE is_success) s
JOIN refused r USING (account_id, principal, action)
WHERE r.ts < s.ts AND r.ts >= s.ts - INTERVAL 3600 SECONDS
GROUP BY ALL HAVING count(*) >= 3"""


def failed_runs_with_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the denied calls in each failed run's account during or shortly before the run."""
    runs = workflow.failed_runs(read_table(spark, data_dir, "workflow_events"))
    return audit.denials_during_runs(runs, _read_audit_log(spark, data_dir))


FAILED_RUNS_WITH_DENIALS_SQL = f"""
WITH {_DEDUPLICATED_DENIALS_CTE},
runs AS (
    SELECT account_id, run_id, min(ts) AS started_at,
           max(ts) FILTER (event_type = 'RunFailed') AS failed_at
    FROM workflow_events GROUP BY ALL HAVING failed_at IS NOT NULL
)
SELECT runs.*, count(ts) AS denials, min(ts) AS first_denied_at
FROM runs LEFT JOIN refused ON refused.account_id = runs.account_id
    AND ts BETWEEN started_at - INTERVAL 300 SECONDS AND failed_at
GROUP BY ALL"""


def approx_distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct principal and address counts for each account, per month and overall."""
    return audit.distinct_callers(_read_audit_log(spark, data_dir))


def approx_heavy_denied_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: addresses that account for at least 1% of all denied calls."""
    return audit.heavy_denied_addresses(_read_audit_log(spark, data_dir))


def audit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calls by deviation from their principal's baseline actions, addresses and hours."""
    return habits.compute_anomaly_scores(_read_audit_log(spark, data_dir))
