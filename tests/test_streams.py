"""Check that streams match batch results regardless of micro-batch boundaries and restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cambist import schemas
from cambist.functions.dimensions import format_dimensions
from cambist.jobs.pipeline import PipelineConfig
from cambist.plans import alarms, audit, curation, ingest, metrics, runs, transform
from cambist.sources.inputs import read_table, stream_table
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_files import stream_raw_json
from cambist.sources.transports import recorded_transport
from cambist.streaming import audit as audit_streams
from cambist.streaming import closed_periods
from cambist.streaming.alarms import AlarmTables, stream_alarms
from cambist.streaming.dashboard import dashboard_table, stream_dashboard
from cambist.streaming.rates import (
    latest_rates_table,
    stream_latest_rates,
    stream_rates,
)
from cambist.streaming.requests import RequestTables, stream_requests
from cambist.streaming.workflow import StepTables, stream_overdue_steps
from tests.awkward_tables import append_parquet_file
from tests.builders import at, make_rate_document, make_df
from tests.compare import assert_matches_sql, connect, collect_sorted_rows

# Stream function -> (input tables with the streaming source first, sink factory, reference SQL).
STREAMS = {
    stream_rates: (
        ["raw_documents"],
        lambda spark, output_dir: ProcessedZone(spark, output_dir).rates,
        transform.STREAM_RATES_LOAD_SQL,
    ),
    stream_latest_rates: (
        ["exchange_rates"],
        latest_rates_table,
        curation.STREAM_LATEST_RATES_SQL,
    ),
    audit_streams.stream_unauthorized_sums: (
        ["audit_log"],
        audit_streams.unauthorized_sums_table,
        audit.STREAM_UNAUTHORIZED_SUMS_SQL,
    ),
    audit_streams.stream_audit_table: (
        ["audit_log"],
        lambda spark, output_dir: audit_streams.AuditTables(spark, output_dir).calls,
        audit.STREAM_AUDIT_TABLE_SQL,
    ),
    stream_alarms: (
        ["metric_points", "alarm_rules"],
        lambda spark, output_dir: AlarmTables(spark, output_dir).transitions,
        alarms.STREAM_ALARM_TRANSITIONS_SQL,
    ),
    stream_dashboard: (
        ["metric_points", "dashboard_tiles"],
        dashboard_table,
        alarms.STREAM_DASHBOARD_VALUES_SQL,
    ),
    stream_overdue_steps: (
        ["workflow_events"],
        lambda spark, output_dir: StepTables(spark, output_dir).unmet,
        runs.STREAM_OVERDUE_STEPS_SQL,
    ),
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch's last write."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def piecewise_runs(request, spark, awkward_rows, awkward_dir, tmp_path_factory):
    """Run each selected stream over three out-of-order batches, replaying one of them."""

    def run_and_verify(start_stream, work_dir: Path) -> None:
        (source_table, *static_tables), get_sink_table, sql = STREAMS[start_stream]
        static_dfs = [read_table(spark, awkward_dir, name) for name in static_tables]
        output_dir = work_dir / "out"
        for batch_index in range(3):
            append_parquet_file(
                work_dir, source_table, awkward_rows[source_table][batch_index::3]
            )
            start_stream(
                stream_table(spark, str(work_dir), source_table),
                *static_dfs,
                str(output_dir),
            ).awaitTermination()
            if batch_index == 1:
                delete_last_commit(output_dir)
        with connect(awkward_dir) as connection:
            columns = connection.sql(sql).columns
        assert_matches_sql(
            get_sink_table(spark, str(output_dir)).read().select(columns),
            sql,
            awkward_dir,
        )

    selected_streams = [
        item.callspec.params["start"]
        for item in request.session.items
        if "piecewise_runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            stream: pool.submit(
                run_and_verify, stream, tmp_path_factory.mktemp("stream")
            )
            for stream in selected_streams
        }


@pytest.mark.parametrize("start", STREAMS)
def test_batches_and_restarts_do_not_change_the_result(piecewise_runs, start):
    piecewise_runs[start].result()


def error_point(seconds: float, delay_s: float = 1) -> tuple:
    return (
        1,
        at(seconds),
        "Cloud/Function",
        "Errors",
        None,
        1.0,
        "Count",
        at(seconds + delay_s),
    )


def test_alarm_recovers_on_missing_data_and_new_errors_delay_recovery(spark, tmp_path):
    rule = (
        1,
        1,
        "errors",
        "Cloud/Function",
        "Errors",
        [],
        60,
        2,
        None,
        0.0,
        "notBreaching",
    )
    rules_df = make_df(spark, schemas.ALARM_RULES, [rule])
    output_dir = str(tmp_path / "out")

    def run_and_collect_transitions(*points: tuple) -> list[tuple]:
        append_parquet_file(tmp_path, "metric_points", list(points))
        stream_df = stream_table(spark, str(tmp_path), "metric_points")
        stream_alarms(stream_df, rules_df, output_dir).awaitTermination()
        transitions_df = AlarmTables(spark, output_dir).transitions.read()
        return collect_sorted_rows(
            transitions_df, "period_start", "previous_state", "state"
        )

    alarm_transition = (at(60), "OK", "ALARM")
    assert run_and_collect_transitions(error_point(0), error_point(60)) == [
        (at(0), "INSUFFICIENT_DATA", "OK"),
        alarm_transition,
        (at(120), "ALARM", "OK"),
    ]
    on_time = error_point(120, 660)
    too_late = error_point(180, 661)
    backfilled = error_point(-3e5)
    assert run_and_collect_transitions(on_time, too_late, backfilled) == [
        (at(-3e5), "INSUFFICIENT_DATA", "OK"),
        alarm_transition,
        (at(180), "ALARM", "OK"),
    ]
    assert AlarmTables(spark, output_dir).settled(at(721)).count() == 2


def test_overdue_step_is_cleared_when_end_event_arrives(spark, tmp_path):
    tables = StepTables(spark, str(tmp_path / "out"))

    def process_batch(*events: tuple) -> None:
        append_parquet_file(tmp_path, "workflow_events", list(events))
        stream_df = stream_table(spark, str(tmp_path), "workflow_events")
        stream_overdue_steps(stream_df, str(tmp_path / "out")).awaitTermination()

    process_batch((1, 2, 1, at(-10), "StepStarted", "ingest"))
    assert (tables.overdue(at(20)).count(), tables.overdue(at(21)).count()) == (0, 1)
    process_batch((1, 3, 1, at(20), "StepFailed", "ingest"))
    assert tables.overdue(at(21)).count() == 0


def test_notifications_are_append_only_and_alarm_recovers_without_new_points(
    spark, tmp_path
):
    rule = (1, 1, "errors", "Cloud/Function", "Errors", [], 300, 2, None, 1.0, None)
    rules_df = make_df(spark, schemas.ALARM_RULES, [rule])
    output_dir = tmp_path / "out"

    def run_and_collect_states(as_of_s: int, *points: tuple) -> list[tuple]:
        if points:
            append_parquet_file(tmp_path, "metric_points", list(points))
        stream_df = stream_table(spark, str(tmp_path), "metric_points")
        closed_periods.append_notifications(
            stream_df, rules_df, str(output_dir), at(as_of_s)
        )
        notifications_df = closed_periods.notifications_table(
            spark, str(output_dir)
        ).read()
        return collect_sorted_rows(notifications_df, "period_start", "state")

    expected_states = [
        (at(0), "OK"),
        (at(300), "ALARM"),
        (at(600), "OK"),
        (at(900), "INSUFFICIENT_DATA"),
    ]
    future_dated_point = (2, *error_point(1e7, delay_s=-1e7)[1:])
    assert (
        run_and_collect_states(901, *map(error_point, (0, 70, 300)), future_dated_point)
        == expected_states[:1]
    )
    delete_last_commit(output_dir)
    assert (
        run_and_collect_states(1200, error_point(400, delay_s=800))
        == expected_states[:1]
    )
    assert run_and_collect_states(1201) == expected_states[:2]
    assert (
        run_and_collect_states(1801) == run_and_collect_states(1801) == expected_states
    )


def test_period_is_appended_once_after_allowed_lateness(spark, tmp_path, caplog):
    output_dir = str(tmp_path / "out")

    def run_and_collect_sums(as_of_s: int, *points: tuple) -> list[tuple]:
        append_parquet_file(tmp_path, "metric_points", list(points))
        stream_df = stream_table(spark, str(tmp_path), "metric_points")
        closed_periods.append_period_sums(stream_df, output_dir, at(as_of_s))
        return collect_sorted_rows(
            closed_periods.period_sums_table(spark, output_dir).read(),
            "period_start",
            "value",
        )

    assert run_and_collect_sums(900, error_point(0), error_point(300)) == []
    assert run_and_collect_sums(
        901, error_point(1, delay_s=899), error_point(2, delay_s=899)
    ) == [(at(0), 2)]
    delayed_points = error_point(-9e4), error_point(3)
    assert run_and_collect_sums(1201, *delayed_points) == [
        (at(-9e4), 1),
        (at(0), 2),
        (at(300), 1),
    ]
    assert caplog.text.count("too late for 1 row(s)") == 1


def test_final_rows_do_not_depend_on_batch_size_or_file_order(
    spark, awkward_rows, awkward_dir, tmp_path
):
    newest_first = sorted(
        awkward_rows["metric_points"], key=lambda row: row[1], reverse=True
    )
    rows_per_file = len(newest_first) // 3 + 1
    for offset in range(0, len(newest_first), rows_per_file):
        append_parquet_file(
            tmp_path, "metric_points", newest_first[offset : offset + rows_per_file]
        )
    per_file_stream_df = stream_table(
        spark, str(tmp_path), "metric_points", max_batch_bytes=1
    )
    rules_df = read_table(spark, awkward_dir, "alarm_rules")
    far_future = at(3e7)

    closed_periods.append_period_sums(
        per_file_stream_df, f"{tmp_path}/sums", far_future
    )
    sums_df = closed_periods.period_sums_table(spark, f"{tmp_path}/sums").read()
    sums_df = sums_df.withColumnRenamed("dimensions", "dims").withColumn(
        "dims", format_dimensions("dims")
    )
    assert_matches_sql(sums_df, metrics.STREAM_PERIOD_SUMS_SQL, awkward_dir)

    closed_periods.append_notifications(
        per_file_stream_df, rules_df, f"{tmp_path}/sent", far_future
    )
    notifications_df = closed_periods.notifications_table(
        spark, f"{tmp_path}/sent"
    ).read()
    assert_matches_sql(
        notifications_df, alarms.STREAM_ALARM_NOTIFICATIONS_SQL, awkward_dir
    )


def get_rewritten_partitions(table, apply_change) -> set[str]:
    """Call `apply_change` and return the partitions in which it replaced or removed a file."""
    files_before = set(table.read().inputFiles())
    apply_change()
    return {
        path.split("=")[-1].split("/")[0]
        for path in files_before - set(table.read().inputFiles())
    }


def test_single_point_rewrites_one_hourly_partition_only_if_transitions_change(
    spark, tmp_path
):
    rule = (
        1,
        1,
        "errors",
        "Cloud/Function",
        "Errors",
        [],
        60,
        1,
        None,
        0.0,
        "notBreaching",
    )
    rules_df = make_df(spark, schemas.ALARM_RULES, [rule])
    output_dir = str(tmp_path / "out")

    def process_batch(*seconds: int) -> None:
        append_parquet_file(tmp_path, "metric_points", list(map(error_point, seconds)))
        stream_df = stream_table(spark, str(tmp_path), "metric_points")
        stream_alarms(stream_df, rules_df, output_dir, buckets=24).awaitTermination()

    process_batch(600, 4200, 7800)
    transitions_table = AlarmTables(spark, output_dir).transitions
    assert get_rewritten_partitions(transitions_table, lambda: process_batch(4260)) == {
        "2024-06-01.1of24"
    }
    assert (
        get_rewritten_partitions(transitions_table, lambda: process_batch(4261))
        == set()
    )


def test_single_point_rewrites_one_dashboard_bucket(spark, tmp_path):
    rows = [
        (account, account, None, "Cloud/Function", "Errors", [], 60)
        for account in range(40)
    ]
    tiles_df = make_df(spark, schemas.DASHBOARD_TILES, rows)
    output_dir = str(tmp_path / "out")

    def process_batch() -> None:
        append_parquet_file(tmp_path, "metric_points", [error_point(0)])
        stream_df = stream_table(spark, str(tmp_path), "metric_points")
        stream_dashboard(stream_df, tiles_df, output_dir, buckets=5).awaitTermination()

    process_batch()
    table = dashboard_table(spark, output_dir)
    assert (
        len(table.partitions()),
        len(get_rewritten_partitions(table, process_batch)),
    ) == (5, 1)
    assert collect_sorted_rows(
        table.read().filter("value > 0"), "tile_id", "value"
    ) == [(1, 2.0)]


def test_request_stream_loads_same_rows_regardless_of_batching(
    spark, awkward_rows, awkward_dir, tmp_path
):
    config = PipelineConfig.under(str(tmp_path / "lake"))
    transport = recorded_transport(read_table(spark, awkward_dir, "api_responses"))
    for batch_index in range(3):
        append_parquet_file(
            tmp_path, "fetch_requests", awkward_rows["fetch_requests"][batch_index::3]
        )
        stream_df = stream_table(spark, str(tmp_path), "fetch_requests")
        stream_requests(stream_df, transport, config).awaitTermination()
        if batch_index == 1:
            delete_last_commit(Path(RequestTables(spark, config).folder))
    tables = RequestTables(spark, config)
    assert_matches_sql(
        tables.rates_by_request(), ingest.STREAM_FETCH_AND_LOAD_SQL, awkward_dir
    )
    assert_matches_sql(
        tables.raw.read().drop("landed_at"), ingest.LAND_RAW_SQL, awkward_dir
    )


def test_only_newer_valid_document_overwrites_rows_even_if_empty(spark, tmp_path):
    config = PipelineConfig.under(str(tmp_path / "lake"))
    bodies = {
        "rates": make_rate_document({"d": {"USD": 1}}),
        "invalid": "[]",
        "empty": "{}",
    }
    responses = [
        (f"{feed}/s..e?base=A%2FB", 200, 1, body) for feed, body in bodies.items()
    ]
    transport = recorded_transport(make_df(spark, schemas.API_RESPONSES, responses))

    def run_and_collect_rates(**request_times: int) -> list[tuple]:
        requests = [
            (s, at(s), feed, "A/B", "s", "e", feed) for feed, s in request_times.items()
        ]
        append_parquet_file(tmp_path, "fetch_requests", requests)
        stream_df = stream_table(spark, str(tmp_path), "fetch_requests")
        stream_requests(stream_df, transport, config).awaitTermination()
        return collect_sorted_rows(
            RequestTables(spark, config).rates_by_request(), "request_id", "rate"
        )

    assert (
        run_and_collect_rates(rates=2, invalid=5)
        == run_and_collect_rates(empty=1, unanswered=6)
        == [(2, 1.0)]
    )
    assert run_and_collect_rates(empty=3) == []
    tables = RequestTables(spark, config)
    assert collect_sorted_rows(tables.raw.read(), "body", "source") == [
        ("[]", "invalid")
    ]
    assert collect_sorted_rows(tables.invalid.read(), "request_id", "reason") == [
        (5, "root_not_object")
    ]


def test_running_stream_processes_files_regardless_of_modification_time(
    spark, tmp_path
):
    def write_rate_file(rate: float, date: str) -> None:
        append_parquet_file(
            tmp_path / "upload",
            "exchange_rates",
            [("EUR", "USD", rate, date, "a", at(0))],
        )
        (staged_file,) = (tmp_path / "upload").rglob("part-*")
        os.utime(staged_file, (0, 2e9 - rate * 1e8))
        staged_file.rename(tmp_path / "exchange_rates.parquet" / f"{date}.parquet")

    (tmp_path / "exchange_rates.parquet").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "exchange_rates")
    output_dir = str(tmp_path / "out")
    query = stream_latest_rates(stream_df, output_dir, every="100 milliseconds")
    try:
        for rate, date in [(1.0, "2024-01-02"), (2.0, "2024-01-03")]:
            write_rate_file(rate, date)
            query.processAllAvailable()
            assert collect_sorted_rows(
                latest_rates_table(spark, output_dir).read(), "rate"
            ) == [(rate,)]
    finally:
        query.stop()


def test_raw_json_stream_reads_each_file_once(spark, tmp_path):
    raw_dir = tmp_path / "raw zone"
    output_dir = str(tmp_path / "out")
    (raw_dir / "sub").mkdir(parents=True)
    # The second body is intentionally truncated.
    for key, body in [
        ("a é.json", make_rate_document({"d": {"USD": 1}})),
        ("sub/b.json", "{"),
    ]:
        (raw_dir / key).write_text(body)
        query = stream_rates(stream_raw_json(spark, str(raw_dir)), output_dir)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 1
    zone = ProcessedZone(spark, output_dir)
    assert collect_sorted_rows(zone.rates.read(), "source_file", "rate") == [
        ("a é.json", 1.0)
    ]
    assert collect_sorted_rows(zone.quarantine.read(), "raw_key", "reason") == [
        ("sub/b.json", "not_json")
    ]


def test_malformed_messages_are_quarantined_once(spark, tmp_path):
    # Synthetic records: a truncated message delivered twice, and a null message.
    audit_rows = [
        (1, 1, at(0), "{", at(9)),
        (1, 1, at(0), "{", at(1)),
        (2, 1, at(0), None, at(1)),
    ]
    append_parquet_file(tmp_path, "audit_log", audit_rows)
    stream_df = stream_table(spark, str(tmp_path), "audit_log")
    output_dir = str(tmp_path / "out")
    audit_streams.stream_audit_table(stream_df, output_dir).awaitTermination()
    assert (
        collect_sorted_rows(
            audit_streams.AuditTables(spark, output_dir).quarantine.read()
        )
        == audit_rows[1:]
    )
