"""Tests for ingestion, SQL, validation and the full pipeline. Feeds and responses are synthetic."""

import json
from datetime import timedelta
from io import BytesIO
from pathlib import Path
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from cambist import schemas
from cambist.jobs import pipeline, validate, watch
from cambist.jobs.ingest import ingest
from cambist.jobs.transform import load_changed, transform_all
from cambist.operators import fetches
from cambist.plans import curation
from cambist.plans.ingest import FAILURE_REASONS_SQL, failed_fetch_receipts
from cambist.sources.catalog import register_rates, run_sql, generate_database_name
from cambist.sources.inputs import read_table
from cambist.sources.metric_store import MetricStore
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_zone import raw_table, receipt_table
from cambist.sources.results import ResultStore
from cambist.sources.transports import http_transport, recorded_transport
from tests.builders import SimulatedFailure, at, make_rate_document, make_df, stop
from tests.compare import assert_matches_sql, collect_sorted_rows

FEED_URL = "https://feed.example"


def make_requests_df(spark, *bases):
    rows = [
        (request_id, at(request_id), FEED_URL, base, "s", "e", "feed")
        for request_id, base in enumerate(bases)
    ]
    return make_df(spark, schemas.FETCH_REQUESTS, rows)


def make_stub_transport(spark, **bodies):
    rows = [
        (f"{FEED_URL}/s..e?base={base}", 200, 1, body) for base, body in bodies.items()
    ]
    return recorded_transport(make_df(spark, schemas.API_RESPONSES, rows))


def make_document_with_n_rates(count: int) -> str:
    return make_rate_document({"d": {f"C{i}": 1.0 for i in range(count)}})


@pytest.fixture
def config(tmp_path) -> pipeline.PipelineConfig:
    lake_path = str(tmp_path / "it's a lake")
    return pipeline.PipelineConfig.under(lake_path, database=generate_database_name())


def test_reingest_overwrites_only_successfully_fetched_documents(spark, tmp_path):
    path = str(tmp_path)
    ingest(
        make_requests_df(spark, "A", "B", "C"),
        make_stub_transport(spark, A="1", B="1", C="1"),
        path,
        at(0),
    )
    ingest(
        make_requests_df(spark, "A", "B"),
        make_stub_transport(spark, A="2", B="<html>"),
        path,
        at(9),
    )
    statuses = collect_sorted_rows(
        receipt_table(spark, path).read(), "request_id", "status"
    )
    assert statuses == [(0, "ok"), (1, "not_json"), (2, "ok")]
    assert collect_sorted_rows(raw_table(spark, path).read()) == [
        ("exchange_rates_A_s_to_e.json", "2", "s", "e", "A", "feed", at(9)),
        ("exchange_rates_B_s_to_e.json", "1", "s", "e", "B", "feed", at(0)),
        ("exchange_rates_C_s_to_e.json", "1", "s", "e", "C", "feed", at(0)),
    ]


def test_http_fetches_each_url_once_on_the_executors(spark, tmp_path):
    call_log_path = tmp_path / "calls.txt"

    def fake_urlopen(url: str, timeout: float):
        base = url.rpartition("=")[2]
        with call_log_path.open("a") as log:
            log.write(f"{base}:{timeout}\n")
        if base == "SLOW":
            raise TimeoutError("timed out")
        if base == "DOWN":
            raise HTTPError(url, 503, "Unavailable", {}, None)
        body = "<html>" if base == "HTML" else '{"base": "€"}'
        return addinfourl(BytesIO(body.encode()), {}, url, 200)

    file_request_df = make_df(
        spark, schemas.FETCH_REQUESTS, [(5, at(5), "file://", "X", "s", "e", "x")]
    )
    requests_df = make_requests_df(spark, "EUR", "EUR", "SLOW", "DOWN", "HTML").union(
        file_request_df
    )
    transport = http_transport(connections=2, open_url=fake_urlopen)
    receipts_df = ingest(requests_df, transport, str(tmp_path / "raw"))

    assert collect_sorted_rows(receipts_df, "request_id", "status", "is_landed") == [
        (0, "ok", False),
        (1, "ok", True),
        (2, "timeout", False),
        (3, "http_error", False),
        (4, "not_json", False),
        (5, "timeout", False),
    ]
    assert sorted(call_log_path.read_text().split()) == [
        "DOWN:30",
        "EUR:30",
        "HTML:30",
        "SLOW:30",
    ]
    assert (
        raw_table(spark, str(tmp_path / "raw")).read().first().body == '{"base": "€"}'
    )
    failed_df = fetches.failed_requests(
        receipt_table(spark, str(tmp_path / "raw")).read()
    )
    assert collect_sorted_rows(
        failed_df, "request_id", "reason", "http_status", "error_text"
    ) == [
        (2, "timeout", None, "TimeoutError: timed out"),
        (3, "http_error", 503, "HTTP Error 503: Unavailable"),
        (4, "not_json", 200, "Expecting value: line 1 column 1 (char 0)"),
        (5, "no_response", None, "The URL was not answered"),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_failed_requests_have_reason_and_error_text(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    failed_df = failed_fetch_receipts(spark, data_dir)
    assert_matches_sql(failed_df.drop("error_text"), FAILURE_REASONS_SQL, data_dir)
    for row in failed_df.collect():
        assert row.error_text
        assert row.reason != "http_error" or str(row.http_status) in row.error_text


def test_failed_run_emits_failure_metrics_and_can_be_retried(
    spark, config, monkeypatch
):
    requests_df = make_requests_df(spark, "EUR", "BAD", "LOST")
    transport = make_stub_transport(
        spark, EUR=make_document_with_n_rates(250), BAD="[]"
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ResultStore, "execute", stop)
        pipeline.run_pipeline(requests_df, transport, config, at(0))

    for _ in range(2):
        summary_df = pipeline.run_pipeline(requests_df, transport, config, at(0))
        assert collect_sorted_rows(summary_df) == [
            (3, 1, 2, 250, 100, False, "SUCCEEDED")
        ]

    points_df = MetricStore(spark, config.monitoring_path).points.read()
    assert collect_sorted_rows(points_df, "metric_name", "value") == [
        ("EmptyQueryResults", 0.0),
        ("ExecutionsFailed", 1.0),
        ("QueryFailed", 1.0),
    ]
    assert len(list(Path(config.results_path, "results").iterdir())) == 1
    assert ProcessedZone(spark, config.processed_path).quarantine.read().count() == 1


@pytest.mark.parametrize("left_at", [at(1), at(-1)], ids=["later", "backdated"])
def test_run_loads_backlog_from_interrupted_run_and_skips_loaded_documents(
    spark, config, left_at
):
    def run_for_base(base: str, seconds: int):
        transport = make_stub_transport(spark, **{base: make_document_with_n_rates(1)})
        return pipeline.run_pipeline(
            make_requests_df(spark, base), transport, config, at(seconds)
        )

    rates_table = ProcessedZone(spark, config.processed_path).rates
    run_for_base("EUR", 0)
    initial_files = set(rates_table.read().inputFiles())
    gbp_transport = make_stub_transport(spark, GBP=make_document_with_n_rates(1))
    ingest(make_requests_df(spark, "GBP"), gbp_transport, config.raw_path, left_at)

    assert run_for_base("USD", 2).first().table_rows == 3
    assert initial_files < set(rates_table.read().inputFiles())


def test_transform_after_pipeline_leaves_rows_unchanged(spark, config):
    transport = make_stub_transport(
        spark,
        **{
            "A%2FB": make_document_with_n_rates(1),
            "C%2FB": make_document_with_n_rates(2),
        },
    )
    pipeline.run_pipeline(
        make_requests_df(spark, "A/B", "C/B"), transport, config, at(0)
    )
    raw = raw_table(spark, config.raw_path)
    zone = ProcessedZone(spark, config.processed_path)
    loaded_rows = collect_sorted_rows(zone.rates.read())

    assert load_changed(raw.read(), zone).count() == 0
    transform_all(raw.read(), zone)
    assert (
        len(loaded_rows) == 3 and collect_sorted_rows(zone.rates.read()) == loaded_rows
    )


def test_two_consecutive_empty_runs_trigger_empty_results_alarm(spark, config):
    for seconds in (0, 60):
        summary_df = pipeline.run_pipeline(
            make_requests_df(spark), make_stub_transport(spark), config, at(seconds)
        )
        assert collect_sorted_rows(summary_df) == [(0, 0, 0, 0, 0, True, "FAILED")]

    monitoring = watch.monitor_metric_store(spark, config)
    assert (monitoring.rules.count(), monitoring.tiles.count()) == (7, 8)
    alerts = collect_sorted_rows(monitoring.alerts.read(), "rule_name", "period_start")
    assert alerts == [("empty_results", at(60))]
    tile_values = collect_sorted_rows(
        monitoring.dashboard.read().dropna(), "title", "period_start", "value"
    )
    assert tile_values == [
        ("Alerts sent", at(120), 1.0),
        ("Empty results", at(60), 1.0),
    ]


def test_cached_result_is_reused_while_under_ten_minutes_old(spark, tmp_path):
    database = generate_database_name()
    path = str(tmp_path / "rates")
    store = ResultStore(spark, str(tmp_path))

    def add_row_and_count(seconds: float, **options) -> tuple[int, bool]:
        make_df(spark, schemas.RATES, [("EUR", "USD", 1.0, "d")]).write.parquet(
            path, mode="append"
        )
        register_rates(spark, database, path)
        sql = "SELECT count(*) FROM exchange_rates;"
        execution = store.execute(sql, database, at(seconds), **options)
        return store.read(execution.id).first()[0], execution.reused

    assert add_row_and_count(0) == (1, False)
    assert add_row_and_count(599.999) == (1, True)
    assert add_row_and_count(600) == (3, False)
    assert add_row_and_count(601) == (3, True)
    assert add_row_and_count(602, max_age=timedelta(0)) == (5, False)
    assert spark.catalog.currentDatabase() == "default"
    assert len(list(Path(store.path).rglob("*.parquet"))) == 1


def test_result_allows_duplicate_column_names_and_is_deleted_when_replaced(
    spark, tmp_path
):
    store = ResultStore(spark, str(tmp_path))
    sql = "SELECT 1 AS rate, 2 AS rate, 3 AS `a.b c`"
    first_execution = store.execute(sql, "default", at(0))
    second_execution = store.execute(sql, "default", at(600))
    assert store.read(second_execution.id).columns == ["rate", "rate", "a.b c"]
    assert store.read(second_execution.id).collect() == [(1, 2, 3)]
    with pytest.raises(RuntimeError):
        store.read(first_execution.id)


def test_results_expire_after_exactly_one_day(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    day_s = 86_400
    older_execution, newer_execution = (
        store.execute(f"SELECT {s}", "default", at(s)) for s in (9, 10)
    )
    rows = [(1, at(9), ["gone"]), (2, at(10), ["h", None, "h"]), (3, at(3 * day_s), [])]
    recorded_df = make_df(spark, store.recorded.schema, rows)
    store.record(recorded_df)

    store.expire(at(day_s + 10))
    remaining_files = set(tmp_path.rglob("*.parquet"))
    store.expire(at(day_s + 10))

    assert set(tmp_path.rglob("*.parquet")) == remaining_files
    assert collect_sorted_rows(
        store.recorded_lines(recorded_df.select("query_execution_id"))
    ) == [
        (1, True, 0, None),
        *[(2, False, position, line) for position, line in enumerate(rows[1][2], 1)],
        (3, False, 0, None),
    ]
    assert store.read(newer_execution.id).collect() == [(10,)]
    with pytest.raises(RuntimeError):
        store.read(older_execution.id)
    assert not store.execute("SELECT 9", "default", at(day_s), timedelta(days=9)).reused


def test_only_successful_executions_can_be_read(spark, tmp_path):
    store = ResultStore(spark, str(tmp_path))
    Path(store.path, "unfinished").mkdir(parents=True)
    with pytest.raises(ValueError):
        store.read("")
    with pytest.raises(RuntimeError):
        store.read("unfinished")


def test_reregistering_updates_table_location(spark, tmp_path):
    database = generate_database_name()
    for name in ("first", "second"):
        row = (name, "USD", 1.0, "d", "a.json", at(0))
        make_df(spark, schemas.EXCHANGE_RATES, [row]).write.parquet(
            str(tmp_path / name)
        )
        register_rates(spark, database, str(tmp_path / name))
        assert collect_sorted_rows(run_sql(spark, pipeline.SAMPLE_QUERY, database)) == [
            row[:4]
        ]
    assert list((tmp_path / "first").glob("*.parquet"))


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_sample_query_returns_100_rows_from_rates_table(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sample_df = curation.sample_rates_query(spark, data_dir)
    rates_df = read_table(spark, data_dir, "exchange_rates").drop(
        "source_file", "loaded_at"
    )
    assert sample_df.dtypes == rates_df.dtypes
    assert (sample_df.count(), sample_df.exceptAll(rates_df).count()) == (100, 0)


@pytest.fixture
def validated(spark):
    events = [
        (run_id, 8, 1, at(run_id), "StepStarted", "validate", run_id or None)
        for run_id in range(4)
    ]
    executions = [
        (1, 1, None, "q", at(0), at(1), "SUCCEEDED", ["header"]),
        (2, 1, "lake", "q", at(0), at(1), "SUCCEEDED", ["header", "row"]),
        (3, 1, "lake", "q", at(0), None, "RUNNING", None),
    ]
    events_df = make_df(spark, schemas.WORKFLOW_EVENTS, events)
    executions_df = make_df(spark, schemas.QUERY_EXECUTIONS, executions)
    return lambda monitoring_dir: collect_sorted_rows(
        validate.validate_runs(events_df, executions_df, str(monitoring_dir), "today")
    )


def test_validation_publishes_results_but_not_errors(spark, validated, tmp_path):
    validated(tmp_path)
    points_df = MetricStore(spark, str(tmp_path)).points.read()
    assert collect_sorted_rows(points_df, "ts", "value", "dimensions.value") == [
        (at(1), 1.0, ["rates-etl", "default"]),
        (at(2), 0.0, ["rates-etl", "lake"]),
    ]
    lines = sorted(line for path in tmp_path.rglob("*.json") for line in path.open())
    assert list(map(json.loads, lines)) == [
        {
            "query_execution_id": execution_id,
            "rows_returned": execution_id - 1,
            "namespace": "Lake/Query",
            "workgroup": workgroup,
        }
        for execution_id, workgroup in [(1, "default"), (2, "lake")]
    ]


def test_monitoring_write_failure_is_logged_and_does_not_affect_validation(
    validated, tmp_path, caplog
):
    (tmp_path / "broken").write_text("a file where the folder should be")
    assert validated(tmp_path / "broken") == validated(tmp_path / "healthy")
    assert "Could not store delivery today" in caplog.text
    assert "Could not store the validation records of today" in caplog.text
