"""Tests for the corpus pipeline stages. The toxic term is a nonsense word made up for the tests."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cambist.sources.scratch import materialize
from tests.llm.corpus import (
    generate_text,
    make_docs_with_source,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(1)
    folder = tmp_path_factory.mktemp("corpus")
    rows = [(i, generate_text(rng, 100), "ab"[i % 2]) for i in range(60)]
    rows += [
        (i, f"snarfwit {generate_text(rng, 60)} snarfwit", "a") for i in range(60, 80)
    ]
    long_text = generate_text(rng, 50_000)
    rows += [
        rows[1],
        (80, rows[0][1], "a"),
        (81, long_text, None),
        (82, f"{long_text} more", "b"),
    ]
    rows += [(83, None, "a"), (84, "", "a"), (None, generate_text(rng, 100), "b")]
    docs = make_docs_with_source(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    conflicting_names = "toxicity fingerprint key row size token_ids"
    with_conflicting_columns(docs, conflicting_names).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(i, int(i >= 60)) for i in range(80)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir) -> list:
    stage_dfs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_filter_drops_only_expected_rows(outputs):
    row_counts = [Counter(rows) for rows in outputs[:4]]
    dropped_ids = [
        sorted(row.doc_id for row in before - after)
        for before, after in zip(row_counts, row_counts[1:])
    ]
    assert dropped_ids == [list(range(60, 80)), [0, 1, 83], [82]]
    assert all(after <= before for before, after in zip(row_counts, row_counts[1:]))


def test_source_mixing_reaches_target_word_counts(outputs):
    before, after = (
        Counter(row.source for row in rows for _ in split_words(row.text))
        for rows in outputs[3:5]
    )
    assert before == {"a": 3000, "b": 3100, None: 50_000}
    assert after == {"a": 6000, "b": 6200, None: 71_950}
    assert all(row.n_chars == len(row.text) for row in outputs[4])


def test_run_encodes_every_mixed_row(spark, corpus_dir, outputs):
    encoded_rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded_rows) == Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest())
        for row in outputs[4]
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded_rows)


def test_cli_writes_tokens_and_cleans_up_intermediate_tables(
    spark, corpus_dir, outputs, tmp_path, shared
):
    output_dir = str(tmp_path / "tokens")
    corpus_pipeline.main(["--data", corpus_dir, "--out", output_dir])
    assert not list(shared.iterdir())
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, corpus_dir, output_dir)
    written_rows = spark.read.parquet(output_dir).collect()
    assert Counter(row[:4] for row in written_rows) == Counter(
        row[:4] for row in outputs[5]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    empty_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0)
    assert stage(spark, empty_df, corpus_dir).collect() == []
