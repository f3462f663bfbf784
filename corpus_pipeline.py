"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage processes the full output of the previous one and is materialized as Parquet in the
shared folder before the next starts, so losing an executor only reruns a few tasks of one stage.
All stages except the last preserve their input columns, including extra columns of any name.

Null text is treated as empty, a null source is treated as a separate source, and rows with null or
duplicate ids are evaluated by their text. Every stage returns empty output for empty input.
"""

import argparse
import posixpath
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.llm import exact_dedup, queries, simhash, toxicity
from cambist.session import build_session
from cambist.sources import files
from cambist.sources.scratch import (
    materialized,
    short_lived_tables,
    create_scratch_folder,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold; keep all if there are no labels."""
    model = queries.train_toxicity_model(docs, sf_dir)
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each SimHash near-duplicate cluster, keeping the row with the smallest id."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample and truncate documents to reach each source's target word count.

    A document gets one row per epoch that uses any of its words. Documents without words are dropped.
    """
    mixed_df = queries.build_standard_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row as token ids, with digests of the ids and of the decoded text."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    The output is written to ``output_dir``, which must not exist, or by default to a scratch folder
    that lasts until the application ends. A stage's temporary tables are deleted once its output is
    written, and that output is deleted once the next stage has written its own.
    """
    output_dir = output_dir or posixpath.join(
        create_scratch_folder(spark, "tokens"), "rows"
    )
    if files.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_stack = ExitStack()
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        with previous_stack, short_lived_tables(), ExitStack() as current_stack:
            docs = current_stack.enter_context(materialized(stage(spark, docs, sf_dir)))
            previous_stack = current_stack.pop_all()
    with previous_stack:
        final_stage(spark, docs, sf_dir).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Turn a folder's documents into training tokens."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder with documents and labels"
    )
    parser.add_argument("--out", required=True, help="a new folder for the tokens")
    args = parser.parse_args(argv)
    tokens_df = run(
        SparkSession.getActiveSession() or build_session(), args.data, args.out
    )
    tokens_df.agg(F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens")).show()


if __name__ == "__main__":
    main()
