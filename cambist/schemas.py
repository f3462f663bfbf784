"""Explicit schemas for the tables that the library reads. Schema inference is never used."""

DIMENSIONS = "array<struct<name: string, value: string>>"

FETCH_REQUESTS = (
    "request_id bigint, requested_at timestamp, api_url string, base_currency string, "
    "start_date string, end_date string, source string"
)
API_RESPONSES = "url string, http_status int, elapsed_ms int, body string"
FETCH_RECEIPTS = (
    "request_id bigint, requested_at timestamp, source string, url string, raw_key string, "
    "status string, http_status int, error_text string"
)
RAW_DOCUMENTS = (
    "raw_key string, body string, start_date string, end_date string, base_currency string, "
    "source string, landed_at timestamp"
)
RATES = "base_currency string, target_currency string, rate double, date string"
EXCHANGE_RATES = f"{RATES}, source_file string, loaded_at timestamp"
EVENTS = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string"
)

WORKFLOW_EVENTS = (
    "run_id bigint, seq int, account_id bigint, ts timestamp, event_type string, step string, "
    "query_execution_id bigint, error_text string, received_at timestamp"
)
QUERY_EXECUTIONS = (
    "query_execution_id bigint, account_id bigint, workgroup string, query_text string, "
    "submitted_at timestamp, finished_at timestamp, state string, result_lines array<string>"
)
AUDIT_LOG = "record_id bigint, account_id bigint, ts timestamp, message string, received_at timestamp"
METRIC_POINTS = (
    "account_id bigint, ts timestamp, namespace string, metric_name string, "
    f"dimensions {DIMENSIONS}, value double, unit string, received_at timestamp"
)
ALARM_RULES = (
    "rule_id bigint, account_id bigint, rule_name string, namespace string, metric_name string, "
    f"dimensions {DIMENSIONS}, period_s int, n int, m int, threshold double, treat_missing string"
)
DASHBOARD_TILES = (
    "tile_id bigint, account_id bigint, title string, namespace string, metric_name string, "
    f"dimensions {DIMENSIONS}, period_s int"
)

TABLES = {
    "fetch_requests": FETCH_REQUESTS,
    "api_responses": API_RESPONSES,
    "raw_documents": RAW_DOCUMENTS,
    "exchange_rates": EXCHANGE_RATES,
    "events": EVENTS,
    "workflow_events": WORKFLOW_EVENTS,
    "query_executions": QUERY_EXECUTIONS,
    "audit_log": AUDIT_LOG,
    "metric_points": METRIC_POINTS,
    "alarm_rules": ALARM_RULES,
    "dashboard_tiles": DASHBOARD_TILES,
}
