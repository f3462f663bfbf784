"""Small edge-case input tables with many ties, duplicates, boundary values and hot keys.

All data is synthetic, including the principals, the addresses and the malformed JSON.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from urllib.parse import quote_plus

import pyarrow.parquet as pq

from cambist import schemas
from tests.builders import make_arrow_table

NAN, INF = float("nan"), float("inf")
NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)

# The last two sort one way by code point and the other way in UTF-16.
CODES = ["EUR", "USD", "GBP", "JPY", "AAA", "eur", "USD ", "Ａ", "\U0001f4b6"]
BAD_DATES = [
    "latest",
    "2024-02-30",
    "2024-9-3",
    "20240903",
    "2024-09-03\n",
    " 2024-09-03",
    "",
]
RESPONSE_BODIES = [
    "",
    "<html>",
    '{"rates": {"2024-09-02": {"USD": 1',
    '{"rates": {}} {"rates": {}}',
    '[{"rates": {}}]',
    "null",
    '{"base": "EUR"}',
    '{"base": 7, "rates": {"2024-09-02": {}}}',
    '{"rates": null}',
    '{"rates": {"2024-09-02": null}}',
    '{"rates": {"USD": 1.5}}',
    '{"rates": {"2024-09-02": {"USD": "1.5"}}}',
    '{"base": 7, "rates": {"2024-09-02": {"USD": NaN, "GBP": null, "": 3}}}',
    '{"rates": 1, "base": "", "rates": {"x": [], "x": {"USD": true, "USD": 2, "a,\\"\\n": 1e-7}}}',
    '{"base": "EUR", "rates": {"2024-09-02": {"USD": 1.0, "GBP": 2.0}, "2024-09-03": {"USD": 1}}}',
    '\n{"base": "USD",\r\n "rates": {"2024-09-04": {" EUR ": -0.5, "NULL": 0}}}\t',
]
DIMENSION_SETS = [
    None,
    [],
    [("FunctionName", "f")],
    [("FunctionName", "f"), ("FunctionName", "f")],
    [("FunctionName", "F")],
    [("FunctionName", "f"), ("FunctionName", "g")],
    [("FunctionName", "f"), ("Resource", "r")],
    [("Resource", "r"), ("FunctionName", "f")],
]


def append_parquet_file(data_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a table's folder as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(schemas.TABLES[table_name], rows), path)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    rng = random.Random(seed)
    requests = _generate_requests(rng)
    tables = {
        "fetch_requests": _with_duplicates(rng, requests),
        "api_responses": _generate_responses(rng, requests),
        "raw_documents": _generate_documents(rng),
        "exchange_rates": _generate_rates(rng),
        "events": _with_duplicates(rng, _generate_purchases(rng)),
        "workflow_events": _with_duplicates(rng, _generate_workflow_events(rng)),
        "query_executions": _generate_executions(rng),
        "audit_log": _with_duplicates(rng, _generate_audit_log(rng)),
        "metric_points": _with_duplicates(rng, _generate_metric_points(rng)),
        "alarm_rules": _generate_alarm_rules(rng),
        "dashboard_tiles": _generate_tiles(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)


def _random_timestamp_near(
    rng: random.Random, anchor: datetime, step_s: int, max_steps: int
) -> datetime:
    """Return a timestamp up to ``max_steps`` steps from ``anchor``, with up to 1 microsecond of jitter."""
    seconds = step_s * rng.randint(-max_steps, max_steps)
    return anchor + timedelta(
        seconds=seconds, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def _iso_date(offset: int) -> str:
    return (date(2024, 8, 1) + timedelta(days=offset)).isoformat()


def _generate_requests(rng: random.Random) -> list[tuple]:
    dates = [_iso_date(offset) for offset in (-400, 10, 11, 40, 80)] + [
        "2024-02-30",
        "1/9/2024",
    ]
    base_currencies = ["EUR", "EUR", "GBP", "ZZZ", "a b&€~*"]
    return [
        (
            request_id,
            _random_timestamp_near(rng, NEW_YEAR, 3600, 1),
            f"https://{(feed := rng.choice(['one', 'two']))}.example",
            rng.choice(base_currencies),
            rng.choice(dates),
            rng.choice(dates[2:5]),
            feed,
        )
        for request_id in range(150)
    ]


def _generate_responses(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    urls = {
        f"{api}/{start}..{end}?base={quote_plus(base)}"
        for _, _, api, base, start, end, _ in requests
    }
    return [
        (
            url,
            rng.choice([200] * 9 + [399, 400, 599, 600]),
            rng.choice([5] * 6 + [30000, 30001]),
            rng.choice([None, *RESPONSE_BODIES, *RESPONSE_BODIES[-4:] * 3]),
        )
        for url in sorted(urls)
        if rng.random() < 0.9
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    file_names = [f"s{i}.json" for i in range(24)] + [
        "a.JSON",
        "é #1.json.json",
        "b.json.tmp",
    ]
    keys = [
        prefix + name
        for name in file_names
        for prefix in ("", "a/", "z/y/")
        if rng.random() < 0.6
    ]
    keys += ["exchange_rates_EUR_2024-09-03_to_2024-09-04.json"]
    keys += [
        "_a.json",
        ".json",
        "_old/x/a.json",
        "z/.b.json",
        "_k=v/c.json",
        "z/d_.json",
    ]
    return [
        (
            key,
            rng.choice([*RESPONSE_BODIES, *RESPONSE_BODIES[-4:] * 2]),
            rng.choice(["2024-09-03"] * 5 + [None]),
            "2024-09-04",
            "EUR",
            "one",
            _random_timestamp_near(rng, datetime(2024, 10, 1, tzinfo=UTC), 2400, 4),
        )
        for key in keys
    ]


def _generate_rates(rng: random.Random) -> list[tuple]:
    dense_pairs = [
        ("EUR", "USD"),
        ("EUR", "GBP"),
        ("GBP", "USD"),
        ("USD", "EUR"),
        ("PEG", "USD"),
    ]
    chain = ["JPY", *rng.sample("BCDEF", 5)]
    sparse_pairs = [(rng.choice([None, *CODES]), rng.choice(CODES)) for _ in range(30)]
    sparse_pairs += [*zip(chain, chain[1:]), ("X", "Y"), ("Z", "Z")]
    pair_dates = [
        (pair, _iso_date(offset))
        for pair in dense_pairs
        for offset in range(85)
        if offset % 7 != 3
    ]
    pair_dates += [
        (pair, _iso_date(rng.randint(27, 36)))
        for pair in sparse_pairs
        for _ in range(8)
    ]
    pair_dates += [(rng.choice(sparse_pairs), bad_date) for bad_date in BAD_DATES]
    pair_dates += [(dense_pairs[0], _iso_date(rng.randint(32, 33))) for _ in range(300)]

    rows_by_key = {}
    for (base, target), rate_date in pair_dates:
        rate = (
            2.0
            if base == "PEG"
            else rng.choice([1.0, 1.0, 1.0, 1.0005, 1.01, 1.02, 0.98])
        )
        if rng.random() < 0.06:
            rate = rng.choice([None, NAN, INF, 0.0, -1.0] + [10.0] * (base != "PEG"))
        source = f"s{rng.randint(12, 160)}.json"
        loaded_at = _random_timestamp_near(
            rng, datetime(2024, 10, 1, tzinfo=UTC), 2400, 4
        )
        rows_by_key[source, rate_date, target] = (
            base,
            target,
            rate,
            rate_date,
            source,
            loaded_at,
        )
    return list(rows_by_key.values())


def _generate_purchases(rng: random.Random) -> list[tuple]:
    return [
        (
            event_id,
            rng.choice(
                [None]
                + [_random_timestamp_near(rng, datetime(2024, 9, 10), 86400, 70)] * 9
            ),
            1,
            rng.choice(["purchase", "purchase", "Purchase", None]),
            rng.choice([None, 0.0, 12.5, 99.99]),
        )
        for event_id in range(80)
    ]


def _generate_workflow_events(rng: random.Random) -> list[tuple]:
    step_outcomes = ["StepSucceeded"] * 5 + [
        "StepFailed",
        "StepTimedOut",
        "StepStarted",
    ]
    steps = [
        "ingest",
        "ingest",
        "transform",
        "query",
        "validate",
        "validate",
        "other",
        None,
    ]
    rows = []
    for run_id in range(60):
        account_id = rng.choice([1, 1, 2, 3])
        ts = _random_timestamp_near(
            rng, NEW_YEAR - timedelta(days=rng.choice([0, 0, 0, 3, 29.75])), 60, 5
        )
        events = [("RunStarted", None)]
        for step in rng.choices(steps, k=60 if run_id == 0 else 3):
            events += [("StepStarted", step), (rng.choice(step_outcomes), step)]
        events += [
            (outcome, None)
            for outcome in rng.choices(["RunSucceeded", "RunFailed"], k=2)
        ]
        for seq, (event_type, step) in enumerate(events, 1):
            ts = _random_timestamp_near(
                rng,
                ts + timedelta(seconds=rng.choice([-30, 0, 1, 24, 30, 90, 180])),
                0,
                0,
            )
            execution_id = rng.choice([None, rng.randint(0, 450)])
            if rng.random() < 0.85:
                row = (
                    run_id,
                    seq,
                    account_id,
                    ts,
                    event_type,
                    step,
                    execution_id,
                    None,
                )
                rows.append((*row, _random_timestamp_near(rng, ts, 60, 60)))
    return rows


def _generate_executions(rng: random.Random) -> list[tuple]:
    return [
        (
            execution_id,
            rng.choice([1, 1, 1, 2]),
            rng.choice([None, "default", "default", "Default"]),
            rng.choice(["SELECT 1", "SELECT 1", "SELECT  1"]),
            submitted_at := _random_timestamp_near(
                rng, NEW_YEAR - timedelta(hours=18), 200, 40
            ),
            rng.choice([None, submitted_at + timedelta(seconds=200)]),
            rng.choice(["SUCCEEDED"] * 6 + ["FAILED", "succeeded"]),
            rng.choice([None, [], ["header"], ["header", None], ["header", "a", "b"]]),
        )
        for execution_id in range(400)
    ]


def _generate_audit_log(rng: random.Random) -> list[tuple]:
    error_codes = ["AccessDenied", "AccessDeniedException", "UnauthorizedOperation"] * 4
    error_codes += [
        "accessdenied",
        "UnauthorizedOperation ",
        "",
        403,
        ["AccessDenied"],
    ] + [None] * 8
    identities = [
        {"principalId": name} for name in ["ann"] * 12 + ["", "unknown", 7, *CODES[-4:]]
    ]
    rows = []
    for record_id in range(900):
        fields = {
            "userIdentity": rng.choice([*identities, "ann", None]),
            "eventName": rng.choice(["Read"] * 4 + ["Write", 1, None]),
            "sourceIPAddress": rng.choice(
                ["192.0.2.1"] * 3 + ["192.0.2.2", "", 5, None]
            ),
            "errorCode": rng.choice(error_codes),
        }
        payload = json.dumps(
            {k: v for k, v in fields.items() if v is not None or rng.random() < 0.5}
        )
        malformed = [
            None,
            payload[:-1],
            f"[{payload}]",
            f"{payload} x",
            f'{{"in": {payload}}}',
            "AccessDenied",
        ]
        message = rng.choice(
            [payload] * 30 + [payload.replace("Access", "\\u0041ccess")] * 3 + malformed
        )
        ts = _random_timestamp_near(
            rng, NEW_YEAR - timedelta(days=rng.choice([0] * 9 + [89.75])), 150, 60
        )
        rows.append(
            (
                record_id,
                rng.choice([1, 1, 2]),
                ts,
                message,
                _random_timestamp_near(rng, ts, 150, 7),
            )
        )
    return rows


def _random_series_key(rng: random.Random) -> tuple:
    metric_name = rng.choice(["Errors"] * 4 + ["Invocations", "errors"])
    return (
        rng.choice([1, 1, 1, 2]),
        "Cloud/Function",
        metric_name,
        rng.choice(DIMENSION_SETS),
    )


def _generate_metric_points(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1500):
        account_id, *metric = _random_series_key(rng)
        if rng.random() < 0.02:
            account_id = 3
        ts = _random_timestamp_near(
            rng, NEW_YEAR - timedelta(days=rng.choice([0, 0, 4, 7])), 30, 80
        )
        value = rng.choice(
            [0.0, 0.5, 1.0, 1.0, 2.0] * 9 + [-1.0, 500.0, None, NAN, INF, -INF]
        )
        unit = rng.choice(["Milliseconds"] * 6 + ["Count", None])
        rows.append(
            (
                account_id,
                ts,
                *metric,
                value,
                unit,
                _random_timestamp_near(rng, ts, 30, 32),
            )
        )
    return rows


def _generate_alarm_rules(rng: random.Random) -> list[tuple]:
    rows = [(0, 9, "silent", "Cloud/Function", "Errors", None, 60, 1, None, 0.0, None)]
    for rule_id in range(1, 30):
        account_id, *metric = _random_series_key(rng)
        period_s = rng.choice([60, 60, 300, 97, 200_000])
        n_periods = rng.randint(1, 5)
        breach_criteria = (
            rng.choice([None, rng.randint(1, n_periods)]),
            rng.choice([-1.0, 0.0, 1.0, 2.5]),
        )
        policy = rng.choice([None, "notBreaching"])
        rows.append(
            (
                rule_id,
                account_id,
                "rule",
                *metric,
                period_s,
                n_periods,
                *breach_criteria,
                policy,
            )
        )
    return rows


def _generate_tiles(rng: random.Random) -> list[tuple]:
    rows = [
        (0, 1, "too few", "Cloud/Function", "Errors", [("Resource", "r")], 60),
        (
            1,
            1,
            "others",
            "Cloud/Function",
            "Errors",
            [("Resource", "r"), ("Zone", "z")],
            60,
        ),
    ]
    for tile_id in range(2, 20):
        account_id, *metric = _random_series_key(rng)
        rows.append(
            (
                tile_id,
                account_id,
                rng.choice([None, "t"]),
                *metric,
                rng.choice([20, 300]),
            )
        )
    return rows
