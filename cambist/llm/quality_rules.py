"""Rule-based quality filtering at the document and host level.

If a host mostly publishes low-quality content, all its documents are rejected, including those that
pass the rules. The raw failure rate is noisy for hosts with few documents, so it is shrunk towards
a beta prior fitted across all hosts. Only built-in Spark expressions are used; text is read once
and never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.llm.hot_groups import join_groups
from cambist.llm.text import WORD_PATTERN, null_to_empty, words
from cambist.sources.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"

_WINDOW_WORDS = 3
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds that documents and hosts must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    min_mean_word_length: float = 3.0
    max_mean_word_length: float = 10.0
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Flag documents as ``kept`` if they pass every rule and their host is not rejected.

    ``host_col`` identifies the publisher: a document's source, or ``url_filter.url_host`` of its
    URL. Returns one row per input row with the columns of :func:`compute_text_stats`, plus
    ``failed_rules``, ``base_failed`` (too short or too repetitive), ``host_failure_rate``,
    ``host_rejected`` and ``kept``. Other input columns are not read.

    A null or empty text fails as too short. A document with a null host is evaluated on its text
    alone. Duplicate rows are counted separately, and a value equal to its threshold passes.
    """
    rules = _failure_conditions(thresholds)
    failed_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    evaluated_docs = materialize(
        compute_text_stats(docs, host_col, id_col, text_col)
    ).withColumns(
        {
            "failed_rules": failed_rules,
            "base_failed": rules["too_short"] | rules["repetitive"],
        }
    )
    host_rates = host_failure_rates(evaluated_docs).drop("n_failed")
    with_host_rates = join_groups(evaluated_docs, host_rates, "host", "n_docs").drop(
        "n_docs"
    )
    host_rejected = F.coalesce(
        F.col("host_failure_rate") > thresholds.max_host_failure_rate, F.lit(False)
    )
    return with_host_rates.withColumns(
        {
            "host_rejected": host_rejected,
            "kept": (F.size("failed_rules") == 0) & ~host_rejected,
        }
    )


def compute_text_stats(
    docs: DataFrame,
    host_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``host`` and the full-text statistics used by the quality rules.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    text = F.col("text")
    tokenized = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(host_col).alias("host"),
        null_to_empty(text_col).alias("text"),
    ).withColumn("words", words(text))
    # Use separate columns so each array is evaluated once, not on every reference in a lambda.
    features = tokenized.withColumn(
        "windows", _sorted_windows(F.col("words"))
    ).withColumn(
        "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return features.select("doc_id", "host", *count_cols)


def host_failure_rates(evaluated_docs: DataFrame) -> DataFrame:
    """Compute ``n_docs``, ``n_failed`` and a smoothed ``host_failure_rate`` for each ``host``.

    ``evaluated_docs`` must have ``host`` and ``failed_rules`` columns. The rate is the beta
    posterior mean: close to the observed rate for large hosts and to the global rate for small ones.
    """
    host_counts = materialize(
        evaluated_docs.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior_mean, prior_strength = _fit_beta_prior(host_counts)
    posterior_mean = (F.col("n_failed") + prior_mean * prior_strength) / (
        F.col("n_docs") + prior_strength
    )
    return host_counts.withColumn("host_failure_rate", posterior_mean)


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted by document count, and the variance expected from sampling alone is
    subtracted (Kleinman, "Proportions with Extraneous Variance", 1973).
    """
    n_docs = F.col("n_docs").cast("double")
    n_failed = F.col("n_failed").cast("double")
    total_docs = F.sum(n_docs)
    degrees_of_freedom = F.count("*") - 1
    mean = F.sum(n_failed) / total_docs
    sum_of_squares = F.sum(n_failed * n_failed / n_docs) - total_docs * mean * mean
    overdispersion = (
        F.try_divide(sum_of_squares, mean * (1 - mean)) - degrees_of_freedom
    )
    correlation = F.try_divide(
        overdispersion,
        total_docs - F.sum(n_docs * n_docs) / total_docs - degrees_of_freedom,
    )
    min_strength, max_strength = map(F.lit, _PRIOR_STRENGTH_BOUNDS)
    strength = F.greatest(
        min_strength,
        F.least(max_strength, F.when(correlation > 0, 1 / correlation - 1)),
    )
    return tuple(host_counts.agg(F.coalesce(mean, F.lit(0.0)), strength).first())


def _failure_conditions(thresholds: QualityThresholds) -> dict[str, Column]:
    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    max_duplicate_lines = thresholds.max_duplicate_line_share * F.col("n_lines")
    return {
        "too_short": n_words < thresholds.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > thresholds.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > thresholds.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines") > max_duplicate_lines,
        "short_words": word_chars < thresholds.min_mean_word_length * n_words,
        "long_words": word_chars > thresholds.max_mean_word_length * n_words,
    }


def _sorted_windows(all_words: Column) -> Column:
    """Return all word n-grams with their ``start`` offsets, sorted so duplicates are adjacent."""
    ngram_count = F.greatest(F.size(all_words) - (_WINDOW_WORDS - 1), F.lit(0))
    shifted_words = [
        F.slice(all_words, 1 + n, ngram_count).alias(f"word_{n}")
        for n in range(_WINDOW_WORDS)
    ]
    starts = F.slice(F.sequence(F.lit(0), ngram_count), 1, ngram_count).alias("start")
    return F.sort_array(F.arrays_zip(*shifted_words, starts))


def _count_repeated_words(ngrams: Column) -> Column:
    """Count the distinct word positions covered by duplicates in a sorted n-gram array."""

    def equals_previous(index: Column) -> Column:
        is_equal = F.lit(True)
        for n in reversed(range(_WINDOW_WORDS)):
            is_equal &= ngrams[index][f"word_{n}"] == ngrams[index - 1][f"word_{n}"]
        return is_equal

    def get_word_positions(index: Column) -> Column:
        starts = (ngrams[index]["start"], ngrams[index - 1]["start"])
        return F.array(*(start + n for start in starts for n in range(_WINDOW_WORDS)))

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(ngrams) - 1), equals_previous
    )
    covered_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_indices, get_word_positions))
    )
    return F.when(F.size(ngrams) > 1, F.size(covered_positions)).otherwise(0)
