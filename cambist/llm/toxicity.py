"""Toxicity scoring with a bag-of-subword-embeddings classifier.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). A text is
represented by the mean of its character n-gram embeddings, which a linear softmax layer maps to a
probability. The embeddings and the classifier are trained jointly in NumPy. Unseen misspellings
share most of their n-grams, and therefore embeddings, with words seen in training.

Spark samples the labelled data, counts n-grams and builds the bag-of-n-grams features. Only n-grams
whose frequency differs between classes get an embedding; the rest map to the zero vector. Without
this feature selection, averaging would dilute a few abusive words in a long text, and the model
would overfit to the remaining words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.llm.arrays import (
    SLICE_SIZE,
    map_texts,
    merge_counts,
    lengths_to_offsets,
    iter_slices,
)
from cambist.llm.subwords import SubwordHasher
from cambist.llm.text import null_to_empty
from cambist.sources.scratch import materialized

_NGRAM_BAG_TYPE = pa.struct(
    {"grams": pa.list_(pa.int32()), "counts": pa.list_(pa.int32()), "size": pa.int64()}
)
# Vocabulary selection caps each n-gram's count per text, and requires an n-gram to be at least
# e times as frequent in one class as in the other.
_MAX_COUNT_PER_TEXT = 3
_MIN_LOG_RATIO = 1.0
# A discriminative n-gram makes up about 1/1000 of a bag, so scale its embedding up to compensate.
_MAX_FEATURE_SCALE = 1000


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling limits and training hyperparameters.

    ``max_rows_per_class`` caps the sample size and ``max_vocabulary`` the number of embeddings;
    together they bound the data collected to the driver. ``min_evidence`` is the minimum
    G-statistic for selecting an n-gram. ``padding`` zero vectors are added to every bag so that a
    single n-gram cannot dominate the score of a short text.
    """

    max_rows_per_class: int = 10_000
    max_vocabulary: int = 5_000
    min_evidence: float = 12.0
    padding: int = 500
    dimensions: int = 16
    steps: int = 400
    learning_rate: float = 0.05
    weight_decay: float = 1e-4
    seed: int = 0


class ToxicityModel(NamedTuple):
    """Embeddings for the sorted ``vocabulary`` buckets and a softmax classifier over their mean."""

    hasher: SubwordHasher
    padding: int
    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean n-gram embedding of each text."""
        rows, ngrams, counts, sizes = _count_ngrams(texts, self.hasher, self.vocabulary)
        sums = [
            np.bincount(rows, counts * dim[ngrams], len(texts))
            for dim in self.embeddings.T
        ]
        return np.transpose(sums) / np.maximum(sizes + self.padding, 1)[:, None]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(_softmax(self.embed(texts) @ self.weights + self.bias)[:, 1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a document-level ``toxicity`` score between 0 and 1, without a shuffle.

    The score depends only on the text, so identical texts and duplicate rows score the same. Null
    or empty text is scored like text with no in-vocabulary n-grams. An existing ``toxicity``
    column is replaced.
    """
    return docs.withColumn("toxicity", map_texts(model.score, text_col, pa.float64()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_col: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return docs.filter(map_texts(model.score, text_col, pa.float64()) < threshold)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train a model on a deterministic sample of the documents labelled 0 or 1 in ``labels``.

    Classes are weighted equally. Other labels, null ids and extra columns are ignored, and an id
    with both labels is treated as toxic. Examples are deduplicated by text and label. If only one
    class has examples, every score is close to that label; with no examples, every score is 0.5.
    """
    hasher = SubwordHasher()
    sample = _sample_training_examples(
        docs, labels, id_col, text_col, label_col, settings
    )
    with materialized(sample) as examples:
        vocabulary, relevance = _select_vocabulary(examples, hasher, settings)
        bags = _collect_ngram_bags(examples, hasher, vocabulary)
    return ToxicityModel(
        hasher, settings.padding, vocabulary, *_fit(bags, relevance, settings)
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    settings: TrainingSettings,
) -> DataFrame:
    text = F.make_valid_utf8(null_to_empty(text_col))
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    valid_labels = (
        labels.select(
            F.col(id_col).alias("id"),
            F.col(label_col).try_cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    hash_ordered = valid_labels.orderBy(F.xxhash64("id", F.lit(settings.seed)), "id")
    clean, toxic = (
        hash_ordered.filter(F.col("label") == label).limit(settings.max_rows_per_class)
        for label in (0, 1)
    )
    sampled = texts.join(F.broadcast(clean.unionByName(toxic)), "id")
    # Keep one text per id so that duplicate ids cannot push the sample over its limit.
    examples = (
        sampled.groupBy("id", "label").agg(F.min("text").alias("text")).drop("id")
    )
    return examples.distinct().repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )


def _count_ngrams(
    texts: pa.Array, hasher: SubwordHasher, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return sparse n-gram counts as row index, n-gram id and count arrays, plus per-text totals.

    An n-gram's id is its hash bucket, or its index in ``vocabulary`` if one is given.
    Out-of-vocabulary n-grams contribute only to the totals.
    """
    in_vocabulary = np.full(hasher.n_buckets, vocabulary is None)
    if vocabulary is not None:
        in_vocabulary[vocabulary] = True
    sizes, (keys, counts) = np.zeros(len(texts), np.int64), np.empty((2, 0), np.int64)
    for rows, buckets in hasher.buckets(texts):
        sizes += np.diff(
            np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.int32))
        )
        selected = np.flatnonzero(in_vocabulary.take(buckets))
        batch_keys = rows[selected].astype(np.int64) << 32 | buckets[selected]
        keys, counts = merge_counts(
            [(keys, counts), np.unique(batch_keys, return_counts=True)]
        )
    buckets = keys & 0xFFFFFFFF
    ngrams = buckets if vocabulary is None else np.searchsorted(vocabulary, buckets)
    return keys >> 32, ngrams, counts, sizes


def _select_vocabulary(
    examples: DataFrame, hasher: SubwordHasher, settings: TrainingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative hash buckets, in bucket order, and their relevance scores."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, hasher.n_buckets), np.int32)
        for batch in batches:
            for chunk in iter_slices(
                pc.binary_length(batch["text"]).to_numpy(), SLICE_SIZE
            ):
                rows, buckets, counts, _ = _count_ngrams(
                    batch["text"][chunk], hasher, None
                )
                indices = (
                    batch["label"][chunk].to_numpy()[rows] * hasher.n_buckets + buckets
                )
                np.add.at(
                    totals.ravel(),
                    indices,
                    counts.clip(max=_MAX_COUNT_PER_TEXT).astype(np.int32),
                )
        seen = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([seen, *totals[:, seen]], ["bucket", "clean", "toxic"])

    partial_counts = examples.mapInArrow(
        count_buckets, "bucket long, clean int, toxic int"
    )
    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    with materialized(partial_counts.groupBy("bucket").agg(*sums)) as counts:
        n_clean, n_toxic = ((total or 0) + 1 for total in counts.agg(*sums).first())
        toxic_share = n_toxic / (n_clean + n_toxic)
        clean = F.col("clean")
        toxic = F.col("toxic")

        def g_test_term(count: Column, expected_share: float) -> Column:
            return F.coalesce(
                count * F.log(count / (clean + toxic) / expected_share), F.lit(0.0)
            )

        g_statistic = 2 * (
            g_test_term(clean, 1 - toxic_share) + g_test_term(toxic, toxic_share)
        )
        log_ratio = F.abs(
            F.log1p(toxic / toxic_share) - F.log1p(clean / (1 - toxic_share))
        )
        selected = (
            counts.filter(
                (g_statistic >= settings.min_evidence) & (log_ratio >= _MIN_LOG_RATIO)
            )
            .orderBy(g_statistic.desc(), "bucket")
            .limit(settings.max_vocabulary)
            .select("bucket", (F.sqrt(g_statistic) * log_ratio).alias("relevance"))
            .toArrow()
            .sort_by("bucket")
        )
    return selected["bucket"].to_numpy(), selected["relevance"].to_numpy()


def _collect_ngram_bags(
    examples: DataFrame, hasher: SubwordHasher, vocabulary: np.ndarray
) -> pa.Table:
    """Collect each example's label, in-vocabulary counts and bag size, in a deterministic order."""

    def build_bags(texts: pa.Array) -> pa.Array:
        rows, ngrams, counts, sizes = _count_ngrams(texts, hasher, vocabulary)
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
        lists = [
            pa.ListArray.from_arrays(offsets, v.astype(np.int32))
            for v in (ngrams, counts)
        ]
        return pa.StructArray.from_arrays(
            [*lists, pa.array(sizes)], fields=list(_NGRAM_BAG_TYPE)
        )

    features = examples.withColumn(
        "bag", map_texts(build_bags, "text", _NGRAM_BAG_TYPE)
    )
    sort_key = F.xxhash64("text", "label").alias("order")
    return features.select("label", sort_key, "bag.*").toArrow().sort_by("order")


def _fit(
    bags: pa.Table, relevance: np.ndarray, settings: TrainingSettings
) -> list[np.ndarray]:
    """Fit the embeddings, weights and bias by minimising cross-entropy with full-batch Adam.

    Each embedding is scaled by its n-gram's relevance, so discriminative n-grams are learned
    fastest and regularised least (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    labels = bags["label"].to_numpy()
    rows = np.repeat(
        np.arange(len(labels)), pc.list_value_length(bags["grams"]).to_numpy()
    )
    ngrams, counts = (
        pc.list_flatten(bags[name]).to_numpy() for name in ("grams", "counts")
    )
    scales = _MAX_FEATURE_SCALE * relevance / relevance.max(initial=1)
    features = (
        counts / (bags["size"].to_numpy()[rows] + settings.padding) * scales[ngrams]
    )
    example_weights = 0.5 / np.bincount(labels, minlength=2)[labels, None]

    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((len(scales), settings.dimensions))
    weights = rng.normal(0, settings.dimensions**-0.5, (settings.dimensions, 2))
    bias = np.zeros(2)
    parameters = [embeddings, weights, bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )

    def sparse_matmul(
        values: np.ndarray, source: np.ndarray, target: np.ndarray, size: int
    ):
        return np.transpose(
            [np.bincount(target, features * col[source], size) for col in values.T]
        )

    for step in range(1, settings.steps + 1):
        # Averaging commutes with the linear layer, so project to two classes before the sparse sum.
        logits = sparse_matmul(embeddings @ weights, ngrams, rows, len(labels)) + bias
        logit_grads = (_softmax(logits) - np.eye(2)[labels]) * example_weights
        ngram_grads = sparse_matmul(logit_grads, rows, ngrams, len(scales))
        gradients = [
            ngram_grads @ weights.T + settings.weight_decay * embeddings,
            embeddings.T @ ngram_grads + settings.weight_decay * weights,
            logit_grads.sum(axis=0),
        ]
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        for param, grad, m, v in zip(
            parameters, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return [embeddings * scales[:, None], weights, bias]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
