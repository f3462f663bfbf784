"""Predefined corpus queries that run on a directory of tables with production settings.

Every public query takes ``(spark, data_dir)``, scans the full ``documents`` or ``pages`` table, and
returns one row per input row. Large outputs are reported as SHA-256 digests so that runs can be
compared. Where DuckDB can express a result, or its fixed part, that SQL follows the query.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.llm import (
    bpe,
    exact_dedup,
    html_extraction,
    license_scan,
    license_templates,
    mixing,
    quality_rules,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = mixing.MixSettings(total_share=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SITE_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out test split (one third of the corpus)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents' ``labels``, excluding the held-out split."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix 1.5 times the corpus size, with source weights 5, 2, 1 and at most two epochs."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_SETTINGS)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text.

    The vocabulary directory defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs, bpe.Tokenizer.from_file(path)).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests to verify its encoding and decoding."""
    return tokenize_documents(read_corpus_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filters."""
    evaluated = quality_rules.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    return evaluated.select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word, lead(word) OVER next AS second, lead(word, 2) OVER next AS third
    FROM places WINDOW next AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 3.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id of the copy to keep."""
    return exact_dedup.find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, with the positions of base phrases."""

    def format_labels(spans_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(spans_col)["label"])), ","
        )

    findings = license_scan.find_licenses(
        read_corpus_table(spark, data_dir, "documents")
    )
    base_spans = F.filter(
        "licenses", lambda s: s["template"] < len(license_templates.BASE_PHRASES)
    )
    return findings.withColumn("base", base_spans).select(
        "doc_id",
        "n_words",
        _array_size("base").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        F.col("license_score").alias("score"),
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), found AS (
    SELECT doc_id, place, list(word) OVER next AS ahead,
        CASE WHEN ahead = ['under', 'the', 'mit', 'license'] THEN 'mit'
            WHEN ahead = ['apache', 'license', 'version', '2'] THEN 'apache-2'
            WHEN ahead[:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM places
    WINDOW next AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM found WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its site ``rule``, falling back to a blocked URL ``pattern``."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = url_filter.classify_urls(
        pages, url_filter.build_rules_from_lists(spark, SITE_RULES)
    )
    site, pattern = (
        F.when(F.col("rule_kind") == k, F.col("rule")) for k in ("site", "pattern")
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


SITE_RULE_MATCHES_SQL = """
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(site, prefix) AS (
    VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'),
        ('net', '/fr/')
)
SELECT page_id, host, path, arg_max(site || prefix, length(site || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
GROUP BY ALL
"""


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
