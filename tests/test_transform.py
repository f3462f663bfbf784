"""Tests for loading the raw zone into the rate table. The malformed JSON is synthetic."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cambist import schemas
from cambist.jobs.transform import InvalidDocumentsError, load_changed, transform_all
from cambist.sources.processed_zone import ProcessedZone
from cambist.sources.raw_files import list_raw_files, scan_raw_json, write_raw_files
from cambist.sources.tables import Table
from tests.builders import SimulatedFailure, at, make_rate_document, make_df, raw_zone
from tests.compare import assert_same_rows, collect_sorted_rows

ONE_RATE = make_rate_document({"d1": {"USD": 1.1}})
TWO_RATES = make_rate_document({"d1": {"USD": 1.1}, "d2": {"USD": 2}})


@pytest.fixture
def zone(spark, tmp_path) -> ProcessedZone:
    return ProcessedZone(spark, str(tmp_path / "processed"))


def count_rows_by_source_file(zone: ProcessedZone) -> dict[str, int]:
    return dict(zone.rates.read().groupBy("source_file").count().collect())


@pytest.mark.parametrize("file_format", ["parquet", "CSV"])
def test_each_document_replaces_only_its_own_rows(spark, tmp_path, file_format):
    zone = ProcessedZone(spark, str(tmp_path), file_format)
    a = "a_2024-01.json"
    b = "b_2024-01.json"
    c = "c_2024-02.json"
    d = "d.json"
    transform_all(raw_zone(spark, dict.fromkeys([a, b, c, d], TWO_RATES)), zone)

    transform_all(raw_zone(spark, {a: ONE_RATE, c: "{}", d: "{"}), zone)

    assert count_rows_by_source_file(zone) == {a: 1, b: 2, d: 2}


def test_parquet_files_use_snappy_and_consistent_schema(spark, zone):
    documents = {
        "2024-01.json": make_rate_document({"d": {"IDR": 17000}}),
        "2024-02.json": make_rate_document({"d": {"USD": None}}, base=None),
    }
    transform_all(raw_zone(spark, documents), zone)
    first_file, second_file = map(
        pq.ParquetFile, Path(zone.rates.path).rglob("*.parquet")
    )
    assert first_file.schema_arrow == second_file.schema_arrow
    assert first_file.schema_arrow.field("rate").type == "double"
    assert first_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_csv_round_trips_special_strings_and_numbers(spark, tmp_path):
    texts = [",", '"', '""', "\\", '\\"', "a\nb", "a\r\nb", "\r"]
    texts += [" a ", "\t", "NULL", "#", "元", "\x00"]
    numbers = [None, math.nan, math.inf, 1e-5, 0.1 + 0.2, -1.0, 0.0] * 2
    rates = {text: {text: number} for text, number in zip(texts, numbers)}
    zone = ProcessedZone(spark, str(tmp_path), "csv")

    transform_all(
        raw_zone(spark, {" a,\n.json": make_rate_document(rates, base="#\\")}), zone
    )

    expected = [
        ("#\\", text, number, text, " a,\n.json")
        for text, number in zip(texts, numbers)
    ]
    assert_same_rows(collect_sorted_rows(zone.rates.read().drop("loaded_at")), expected)
    (csv_path,) = Path(zone.rates.path).rglob("*.csv")
    assert csv_path.read_text().startswith("base_currency,target_currency,rate,date,")
    assert ProcessedZone(spark, str(tmp_path)).rates.read().count() == 0


def test_unsupported_format_fails_fast(spark):
    with pytest.raises(ValueError, match="orc"):
        ProcessedZone(spark, "nowhere", "orc")


def test_strict_transform_writes_nothing_on_invalid_document(spark, zone, tmp_path):
    with pytest.raises(InvalidDocumentsError, match="b.json: rates_not_object"):
        transform_all(
            raw_zone(spark, {"a.json": ONE_RATE, "b.json": '{"rates": 1}'}), zone, True
        )
    assert not (tmp_path / "processed").exists()


def test_document_stays_quarantined_until_fixed(spark, zone):
    transform_all(raw_zone(spark, {"a.json": "[]", "b.json": "{"}), zone)
    transform_all(raw_zone(spark, {"a.json": "[]", "b.json": ONE_RATE}), zone)
    assert collect_sorted_rows(zone.quarantine.read()) == [
        ("a.json", at(0), "root_not_object", "[]")
    ]


def test_transform_handles_empty_raw_zone(spark, zone, tmp_path):
    assert transform_all(str(tmp_path), zone).count() == 0
    assert count_rows_by_source_file(zone) == {}


def test_reads_raw_zone_from_directory(spark, zone, tmp_path):
    raw_dir = str(tmp_path / "raw 100% é")
    included = {
        "a.json": ONE_RATE,
        "k=v/deep/a.json": TWO_RATES,
        "by hand/b+c%20 (é).json": "x\r\ny\n",
    }
    excluded = {"c.JSON": ONE_RATE, "c.json.gz": ONE_RATE}
    write_raw_files(raw_zone(spark, included | excluded), raw_dir)

    assert (
        dict(collect_sorted_rows(scan_raw_json(spark, raw_dir), "raw_key", "body"))
        == included
    )
    sizes = dict(
        collect_sorted_rows(list_raw_files(spark, raw_dir), "raw_key", "size_bytes")
    )
    assert sizes == {key: len(body) for key, body in included.items()}
    transform_all(raw_dir, zone)
    assert count_rows_by_source_file(zone) == {"a.json": 2}


def test_files_with_hidden_or_special_names_are_read_once(spark, zone, tmp_path):
    keys = [
        "a.json",
        "_k=v/c.json",
        "z/d_.json",
        "16:00/e.json",
        "z/16:00.json",
        "i.json/j.json",
    ]
    keys += ["_a.json", ".json", ".a.json", "_old/x/f.json", "z/.b.json"]
    keys += ["_metadata/g.json", "x._COPYING_/h.json"]
    raw_dir = str(tmp_path / "raw")
    write_raw_files(
        raw_zone(spark, dict.fromkeys([*keys, "_a.txt"], ONE_RATE)), raw_dir
    )

    for files_df in (list_raw_files(spark, raw_dir), scan_raw_json(spark, raw_dir)):
        assert_same_rows(
            collect_sorted_rows(files_df, "raw_key"), [(key,) for key in keys]
        )
    transform_all(raw_dir, zone, strict=True)
    assert count_rows_by_source_file(zone) == {
        key.rpartition("/")[2]: 1 for key in keys
    }


def test_strict_transform_rejects_empty_file(spark, zone, tmp_path):
    write_raw_files(
        raw_zone(spark, {"a.json": ONE_RATE, "b.json": ""}), str(tmp_path / "raw")
    )
    with pytest.raises(InvalidDocumentsError, match="b.json: not_json"):
        transform_all(str(tmp_path / "raw"), zone, strict=True)


def test_replacing_source_file_rewrites_only_its_bucket(spark, tmp_path):
    file_names = [f"{i}_2024-01.json" for i in range(60)]
    initial_zone = ProcessedZone(spark, str(tmp_path), buckets=6)
    transform_all(raw_zone(spark, dict.fromkeys(file_names, TWO_RATES)), initial_zone)
    original_files = set(initial_zone.rates.read().inputFiles())

    reopened_zone = ProcessedZone(spark, str(tmp_path))
    transform_all(raw_zone(spark, {file_names[0]: ONE_RATE}), reopened_zone)

    assert (
        len(original_files),
        len(original_files - set(reopened_zone.rates.read().inputFiles())),
    ) == (6, 1)
    assert sum(count_rows_by_source_file(reopened_zone).values()) == 119
    with pytest.raises(ValueError, match="other buckets"):
        ProcessedZone(spark, str(tmp_path), buckets=7)


def test_valid_json_over_parser_limit_has_distinct_quarantine_reason(spark, zone):
    def with_ignored_field(value: str) -> str:
        return f'{{"ignored": {value}, "rates": {{"d": {{"USD": 1}}}}}}'

    documents = {
        f"depth {n}.json": with_ignored_field("[" * n + "]" * n)
        for n in range(996, 1002)
    }
    documents |= {
        f"number {n}.json": with_ignored_field("1" * n) for n in (1100, 50_000, 50_001)
    }
    documents |= {
        f"key {n}.json": with_ignored_field(f'{{"{"k" * n}": 1}}')
        for n in (50_000, 50_001)
    }
    documents |= {"string.json": with_ignored_field(f'"{"s" * 20_000_001}"')}
    documents |= {"cut off.json": with_ignored_field(f'"{"[1" * 2000}"')[:-1]}
    transform_all(raw_zone(spark, documents), zone)

    reasons = dict(collect_sorted_rows(zone.quarantine.read(), "raw_key", "reason"))
    assert reasons.pop("cut off.json") == "not_json"
    assert set(reasons.values()) == {"over_parser_limit"}
    assert {"depth 1001.json", "number 50001.json", "key 50001.json"} <= set(reasons)
    assert {"depth 996.json", "number 1100.json", "string.json"} <= set(
        count_rows_by_source_file(zone)
    )


def test_write_raw_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="leads out"):
        write_raw_files(
            raw_zone(spark, {"a/../../b.json": "{}"}), str(tmp_path / "raw")
        )
    assert not (tmp_path / "b.json").exists()


def test_incremental_load_resumes_after_failure_and_is_idempotent(
    spark, zone, monkeypatch
):
    load_times = {"old.json": at(0), "same.json": at(5)}
    existing_rows = [("EUR", "USD", 1.0, "d", *load) for load in load_times.items()]
    zone.adopt(make_df(spark, schemas.EXCHANGE_RATES, existing_rows))
    documents = {
        "old.json": TWO_RATES,
        "same.json": TWO_RATES,
        "new.json": ONE_RATE,
        "no.json": "{}",
    }
    raw_df = raw_zone(spark, documents, landed_s=5)

    def upsert_failing_on_loads(table, *args, original_upsert=Table.upsert, **kwargs):
        if table is zone.loads:
            raise SimulatedFailure
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "upsert", upsert_failing_on_loads)
        load_changed(raw_df, zone)

    actions = dict(
        collect_sorted_rows(load_changed(raw_df, zone), "source_file", "action")
    )
    assert actions == {"old.json": "replace", "new.json": "insert", "no.json": "insert"}
    assert load_changed(raw_df, zone).count() == 0
    assert count_rows_by_source_file(zone) == {
        "old.json": 2,
        "same.json": 1,
        "new.json": 1,
    }
