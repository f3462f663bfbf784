"""End-to-end tests for the CLI commands, from argument parsing to their output."""

import os
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from cambist import cli
from cambist.cli import main
from cambist.plans import all_plans
from tests.builders import SimulatedFailure


@pytest.fixture
def data_dir(spark, data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def replay(data_dir) -> list[str]:
    tables = {"--requests": "fetch_requests", "--replay": "api_responses"}
    return [f"{option}={data_dir}/{name}.parquet" for option, name in tables.items()]


def test_separate_parquet_steps_match_full_csv_pipeline(replay, tmp_path, capsys):
    pipeline_args = [
        "--lake",
        str(tmp_path / "whole"),
        "--format",
        "CSV",
        "--database",
        "in_csv",
    ]
    assert main(["pipeline", *pipeline_args, *replay]) == 0
    assert "'status': 'SUCCEEDED'" in capsys.readouterr().out
    step_args = ["--lake", str(tmp_path / "steps")]
    assert main(["ingest", *step_args, *replay]) == 0
    assert main(["transform", *step_args, "--changed-only"]) == 0

    def compute_checksum(lake_args: list[str]) -> str:
        main(["sql", *lake_args, "SELECT count(*), sum(hash(*)) FROM exchange_rates"])
        return capsys.readouterr().out.strip().splitlines()[-2]

    assert compute_checksum(step_args) == compute_checksum(pipeline_args)


def test_lake_built_by_follow_supports_sql_export_and_watch(
    data_dir, replay, tmp_path, capsys
):
    def run_command(command: str, *options: str) -> str:
        assert main([command, "--lake", str(tmp_path / "lake"), *options]) == 0
        return capsys.readouterr().out

    run_command("follow", "--data", data_dir, replay[1], "--buckets", "1")
    assert "success_rate" in run_command("receipts")
    run_command("compact")
    monthly_query_args = (
        "--database",
        "followed",
        "SELECT min(month) FROM exchange_rates_by_month",
    )
    assert "2024-01" in run_command("sql", *monthly_query_args)
    run_command("expire", "--hours", "0")
    assert "reused=False" in run_command("sql", *monthly_query_args)
    assert list(
        Path(run_command("export", "--out", str(tmp_path)).strip()).glob("*.csv")
    )
    assert "ExecutionsFailed" in run_command("watch", "--data", data_dir)


@pytest.mark.parametrize(
    ("command", "written"),
    [
        (["monitor"], "alarm_alerts"),
        (["retain"], "query_executions"),
        (["stream", "dashboard"], "."),
        (["stream", "period-sums"], "period_sums"),
        (["stream", "notifications", "--buckets", "1"], "notifications"),
        (["query", "latest_rates"], "."),
    ],
)
def test_commands_write_output_tables(spark, data_dir, tmp_path, command, written):
    output_dir = tmp_path / "out"
    assert (
        main(
            [
                "--now",
                "2025-01-01",
                *command,
                "--data",
                data_dir,
                "--out",
                str(output_dir),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(output_dir / written)).count() > 0


def test_closing_stream_reruns_after_each_interval(data_dir, tmp_path, monkeypatch):
    run_times, sleep_calls = [], []

    def fail_on_second_run(_points, _output_dir, as_of, buckets):
        run_times.append(as_of)
        if len(run_times) == 2:
            raise SimulatedFailure

    monkeypatch.setitem(
        cli.CLOSING_STREAMS, "period-sums", (fail_on_second_run, "metric_points")
    )
    monkeypatch.setattr(cli, "time", SimpleNamespace(sleep=sleep_calls.append))
    path_args = ["--data", data_dir, "--out", str(tmp_path)]
    with pytest.raises(SimulatedFailure):
        main(["stream", "period-sums", *path_args, "--every", "2 minutes"])
    assert sleep_calls == [120] and run_times[0] < run_times[1]


def test_retention_without_inputs_expires_stored_rows(spark, data_dir, tmp_path):
    assert (
        main(
            [
                "--now",
                "2025-01-01",
                "retain",
                "--data",
                data_dir,
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert main(["--now", "2025-01-04", "retain", "--out", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "query_executions")).count() == 0
    assert spark.read.parquet(str(tmp_path / "audit_log")).count() > 0


def test_unknown_format_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["transform", "--lake", "nowhere", "--format", "orc"])
    assert "orc" in capsys.readouterr().err


def test_readme_query_descriptions_match_docstrings():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    descriptions = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", readme.partition("## Ready")[2], re.M)
    )
    assert descriptions == {name: plan.__doc__ for name, plan in all_plans().items()}
