"""Common table expressions (CTEs) shared by multiple plans."""

# Defines "usable" (valid rates) and "quotes" (deduplicated by currency pair and date).
QUOTES_CTE = """
usable AS (
    SELECT * FROM exchange_rates
    WHERE base_currency IS NOT NULL AND isfinite(rate) AND rate > 0
      AND length(date) = 10 AND try_cast(date AS DATE)::VARCHAR = date
),
quotes AS (
    SELECT base_currency, target_currency, date, rate, loaded_at, source_file FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY base_currency, target_currency, date
        ORDER BY loaded_at DESC, rate DESC, source_file DESC
    ) = 1
)"""


def _json_string_sql(path: str) -> str:
    return f"CASE WHEN json_type(json, '$.{path}') = 'VARCHAR' THEN json ->> '$.{path}' END"


# Defines "calls" (parseable audit log rows) and "denials". Neither is deduplicated.
DENIALS_CTE = f"""
calls AS (
    SELECT record_id, account_id, ts, received_at,
           {_json_string_sql("userIdentity.principalId")} AS principal,
           {_json_string_sql("eventName")} AS action,
           {_json_string_sql("sourceIPAddress")} AS address,
           {_json_string_sql("errorCode")} AS error_code,
           coalesce(json_type(json, '$.errorCode'), 'NULL') = 'NULL' AS is_success
    FROM (SELECT *, CASE WHEN json_valid(message) THEN message END AS json FROM audit_log)
    WHERE json_type(json) = 'OBJECT'
),
denials AS (
    SELECT * FROM calls
    WHERE starts_with(error_code, 'AccessDenied') OR error_code = 'UnauthorizedOperation'
)"""

DIMENSIONS_EXPR = """coalesce(array_to_string(list_sort(list_distinct(
    list_transform(dimensions, lambda pair: pair.name || '=' || pair.value))), ','), '')"""

# Defines "points": metric points with finite values, with dimensions serialized in "dims".
POINTS_CTE = f"points AS (SELECT *, {DIMENSIONS_EXPR} AS dims FROM metric_points WHERE isfinite(value))"


def build_documents_cte(table: str) -> str:
    """Build CTEs "documents", "days", "entries" and "winners" (deduplicated valid documents)."""
    return f"""
bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS json
    FROM {table} WHERE ends_with(raw_key, '.json')
),
fields AS (
    SELECT raw_key, e.key, e.value, e.type FROM bodies, json_each(json) e
    QUALIFY e.id = max(e.id) OVER (PARTITION BY raw_key, e.key)
),
days AS (
    SELECT raw_key, e.key AS date, e.value, e.type FROM fields f, json_each(f.value) e
    WHERE f.key = 'rates' AND f.type = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY raw_key, e.key)
),
entries AS (
    SELECT raw_key, date, e.key AS target_currency, e.type,
           try_cast(e.value::VARCHAR AS DOUBLE) AS rate
    FROM days d, json_each(d.value) e WHERE d.type = 'OBJECT'
    QUALIFY e.id = max(e.id) OVER (PARTITION BY raw_key, date, e.key)
),
documents AS (
    SELECT b.*, string_split(raw_key, '/')[-1] AS source_file,
           (SELECT value ->> '$' FROM fields f
            WHERE f.raw_key = b.raw_key AND key = 'base' AND type = 'VARCHAR') AS base,
           (SELECT count(*) FROM entries e WHERE e.raw_key = b.raw_key) AS entry_count,
           CASE WHEN json IS NULL THEN 'not_json'
                WHEN json_type(json) <> 'OBJECT' THEN 'root_not_object'
                WHEN raw_key IN (
                    SELECT raw_key FROM fields WHERE key = 'rates' AND type <> 'OBJECT'
                ) THEN 'rates_not_object'
                WHEN raw_key IN (SELECT raw_key FROM days WHERE type <> 'OBJECT')
                    THEN 'day_not_object'
                WHEN raw_key IN (
                    SELECT raw_key FROM entries
                    WHERE type NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
                ) THEN 'rate_not_number'
           END AS reason
    FROM bodies b
),
winners AS (
    SELECT * FROM documents WHERE reason IS NULL
    QUALIFY raw_key = max(raw_key) OVER (PARTITION BY source_file)
)"""
