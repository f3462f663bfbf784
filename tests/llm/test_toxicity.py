"""Tests for the toxicity model on held-out rows. The insults are made-up nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cambist.llm import queries, toxicity
from cambist.llm.arrays import SLICE_SIZE
from cambist.llm.subwords import SubwordHasher
from tests.llm.corpus import (
    documents,
    collect_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grozzfink", "blarghead", "snarfwit"]
MISSPELT_INSULTS = ["grozzfinck", "BLARGHEADS", "snarfwitt"]


def generate_toxic_text(rng: random.Random, insults: list[str]) -> str:
    return " ".join(
        f"{generate_text(rng, 30)} {rng.choice(insults)}"
        for _ in range(rng.randint(1, 5))
    )


def make_labels_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def grams(text: str) -> list[int]:
    return sorted(
        int(b)
        for _, buckets in SubwordHasher().buckets(pa.array([text]))
        for b in buckets
    )


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    texts = [
        (
            generate_text(rng, rng.randint(5, 150))
            if n % 5
            else generate_toxic_text(rng, INSULTS)
        )
        for n in range(300)
    ]
    return documents(spark, texts), make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(300)]
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train_toxicity(*training)


def test_ngrams_stay_within_words_and_ignore_case_and_punctuation():
    # Expected n-grams: <ab, abc, bc>, <abc, abc> and <abc> for the first text; <é> for the second.
    assert len(set(grams("abc"))) == 6 and len(grams("É")) == 1 and grams(" .. ") == []
    assert grams("ABC,  É!") == sorted(grams("abc") + grams("é"))


def test_ngrams_are_preserved_across_slice_boundaries():
    assert grams(" " * (SLICE_SIZE - 4) + "straddling") == grams("straddling")


def test_generalizes_to_unseen_texts_and_misspellings(model):
    rng = random.Random(2)
    clean_texts = [generate_text(rng, n) for n in range(1, 200, 5)]
    toxic_texts = [
        generate_toxic_text(rng, insults)
        for insults in [INSULTS, MISSPELT_INSULTS] * 20
    ]
    assert max(model.score(pa.array(clean_texts)).to_pylist()) < 0.3
    assert min(model.score(pa.array(toxic_texts)).to_pylist()) >= 0.7


def test_text_embedding_is_padded_average_of_ngram_embeddings(model):
    ngrams = grams("a snarfwit, a snarfwit")
    vectors = dict(zip(model.vocabulary.tolist(), model.embeddings))
    average = sum(vectors.get(ngram, 0) for ngram in ngrams) / (
        len(ngrams) + model.padding
    )
    assert model.embed(pa.array(["a snarfwit, a snarfwit"]))[0] == pytest.approx(
        average
    )


def test_training_is_unaffected_by_duplicates_partitioning_and_invalid_labels(
    spark, training, model
):
    docs, labels = training
    duplicated_docs = with_conflicting_columns(
        docs.union(docs).repartition(5), "toxic label id order bag"
    )
    dirty_labels = labels.union(
        make_labels_df(spark, [(None, 1), (1, None), (2, 7), (0, 0), (999, 1)])
    )
    retrained = toxicity.train_toxicity(
        duplicated_docs, with_conflicting_columns(dirty_labels, "text")
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_training_sample_is_capped_per_class(training):
    settings = toxicity.TrainingSettings(max_rows_per_class=20)
    sample = toxicity._sample_training_examples(
        *training, "doc_id", "text", "toxic", settings
    )
    assert sorted(row.label for row in sample.collect()) == [0] * 20 + [1] * 20


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    text_with_toxic_suffix = generate_text(rng, 200_000) + " snarfwit" * 8000
    docs = with_conflicting_columns(
        documents(spark, [None, "", "snarfwit", "snarfwit", text_with_toxic_suffix]),
        "toxicity",
    )
    scores = collect_by_doc_id(toxicity.score_toxicity(docs, model), "toxicity")
    assert 0 <= scores[0] == scores[1] < 0.3 and 0.7 < scores[2] == scores[3] <= 1
    assert scores[4] > 0.7
    assert (
        toxicity.drop_toxic(docs, model, 0.7).collect()
        == docs.filter("doc_id < 2").collect()
    )
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "known, expected", [("false", 0.5), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_training_without_both_classes(training, known, expected):
    model = toxicity.train_toxicity(training[0], training[1].filter(known))
    scores = model.score(pa.array(["", "the snarfwit"])).to_pylist()
    assert scores == pytest.approx([expected] * 2, abs=0.01)


def test_report_accuracy_on_held_out_rows(spark, sample_dir):
    report = queries.toxicity_scores(spark, sample_dir)
    assert (
        report.count()
        == queries.read_corpus_table(spark, sample_dir, "documents").count()
    )
    labelled = report.join(
        queries.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    rows = labelled.filter("held_out").collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.75
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
