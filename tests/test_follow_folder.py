"""Tests for incremental loads from a directory, both one-off and by polling."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from cambist import cli
from cambist.jobs import transform
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_files import list_raw_files
from cambist.sources.scratch import materialize, short_lived_tables
from tests.compare import collect_sorted_rows


def write_rate_document(path: Path, rate: float) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text(json.dumps({"base": "EUR", "rates": {"2024-01-02": {"USD": rate}}}))


def test_incremental_load_skips_unchanged_files(spark, tmp_path, monkeypatch):
    raw_dir = tmp_path / "raw"
    zone = ProcessedZone(spark, str(tmp_path / "processed"))
    write_rate_document(raw_dir / "old.json", 1.0)
    transform.load_changed(str(raw_dir), zone)
    write_rate_document(raw_dir / "new.json", 2.0)

    # Delete the old file after listing it, so any attempt to read it fails.
    listing = list_raw_files(spark, str(raw_dir))
    (raw_dir / "old.json").unlink()
    monkeypatch.setattr(transform, "list_raw_files", lambda *_: listing)
    changes = transform.load_changed(str(raw_dir), zone)
    assert collect_sorted_rows(changes, "raw_key", "action") == [("new.json", "insert")]
    assert collect_sorted_rows(zone.rates.read(), "rate") == [(1.0,), (2.0,)]


def test_polling_loads_hidden_and_overwritten_files(
    spark, tmp_path, monkeypatch, shared
):
    raw_dir, sleep_calls = tmp_path / "files", []
    write_rate_document(raw_dir / "a.json", 1.0)

    def fake_sleep(seconds: float) -> None:
        sleep_calls.append(seconds)
        if len(sleep_calls) == 3:
            raise KeyboardInterrupt
        if len(sleep_calls) == 1:
            for name, rate in {
                "a.json": 2.0,
                "_b.json": 3.0,
                ".hidden/c.json": 4.0,
            }.items():
                write_rate_document(raw_dir / name, rate)

    monkeypatch.setattr(cli, "time", SimpleNamespace(sleep=fake_sleep))
    with pytest.raises(KeyboardInterrupt):
        cli.main(
            [
                "transform",
                "--lake",
                str(tmp_path),
                "--files",
                str(raw_dir),
                "--every",
                "1 minute",
            ]
        )
    rates = ProcessedZone(spark, str(tmp_path / "processed")).rates.read()
    assert collect_sorted_rows(rates, "rate") == [(2.0,), (3.0,), (4.0,)]
    assert sleep_calls == [60, 60, 60]
    assert not list(shared.iterdir())


def test_scratch_scope_deletes_only_its_own_tables(spark, shared):
    before = materialize(spark.range(1))
    with short_lived_tables():
        outer = materialize(spark.range(2))
        with short_lived_tables():
            materialize(spark.range(3))
        assert outer.count() == len(list(shared.iterdir())) == 2
    after = materialize(spark.range(4))
    assert (before.count(), after.count(), len(list(shared.iterdir()))) == (1, 4, 2)
