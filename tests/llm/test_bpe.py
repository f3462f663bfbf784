"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cambist.llm import bpe, queries
from tests.llm.corpus import (
    documents,
    collect_by_doc_id,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def build_tokenizers(
    ranks: dict[bytes, int],
) -> tuple[bpe.Tokenizer, tiktoken.Encoding]:
    reference = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return bpe.Tokenizer(ranks), reference


def read_ranks(file_name: str) -> dict[bytes, int]:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], file_name), "rb") as vocab_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_file)
        }


@pytest.fixture(scope="module")
def standard():
    return build_tokenizers(read_ranks(queries.VOCABULARY_FILE))


def assert_tokenizers_match(tokenizers, texts: list[str]) -> None:
    tokenizer, reference = tokenizers
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


EDGE_CASE_TEXTS = [
    "",
    " ",
    "it's  we'LL\n\n\n  x \t\r\n",
    "<|endoftext|>",
    "aaaaaaa aaa ....... 0000000",
    "naïve 日本語 🙂🙂 \x00\x1c\x85\xa0\u2028 ½²",
]


def test_matches_tiktoken_on_edge_cases(standard):
    assert_tokenizers_match(standard, EDGE_CASE_TEXTS)
    assert_tokenizers_match(standard, [])
    assert_tokenizers_match(
        build_tokenizers(read_ranks("byte_bpe_multi_50k.tiktoken")), EDGE_CASE_TEXTS
    )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text("ab '\ns1.")
    )
)
def test_matches_tiktoken_on_arbitrary_text(standard, texts):
    assert_tokenizers_match(standard, texts)


def test_matches_tiktoken_on_pieces_around_max_row_width(standard):
    letters = "".join(random.Random(1).choices("etaoinsh", k=9000))
    assert_tokenizers_match(
        standard, [letters[:2048], letters[:2049], letters, "=" * 5001, "\n" * 2048]
    )


def test_ties_merge_leftmost_and_exact_vocabulary_matches_skip_merging():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 300}
    tokenizers = build_tokenizers(ranks)
    assert tokenizers[0].encode(pa.array(["aaa", "xyz"])).to_pylist() == [
        [256, 97],
        [300],
    ]
    assert_tokenizers_match(tokenizers, ["aaaaa", "xyz", "xyzxyz"])


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_round_trips_edge_case_rows(spark, standard):
    tokenizer, reference = standard
    texts = [None, "", "twice", "twice", generate_text(random.Random(2), 500_000)]
    docs = with_conflicting_columns(documents(spark, texts), "token_ids decoded")
    for result_df in (
        bpe.round_trip(docs, tokenizer),
        bpe.decode(bpe.encode(docs, tokenizer), tokenizer),
    ):
        assert result_df.columns == docs.columns
        table = result_df.toArrow().sort_by("doc_id")
        assert table["token_ids"].to_pylist() == [
            reference.encode_ordinary(t or "") for t in texts
        ]
        assert table["decoded"].to_pylist() == [(text or "").encode() for text in texts]
    assert bpe.round_trip(docs.limit(0), tokenizer).collect() == []


def test_unknown_ids_decode_to_null(spark, standard):
    id_lists = [None, [], [64], [64, 50256], [-1], [None], [127]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = collect_by_doc_id(bpe.decode(df, standard[0]), "decoded")
    assert decoded == [b"", b"", b"a", None, None, None, b"\xc3"]


def test_report_computes_digests_for_all_documents_in_one_pass(
    spark, sample_dir, standard
):
    def compute_expected(text: str) -> tuple:
        ids = standard[1].encode_ordinary(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return len(ids), *digests

    report_df = queries.token_digests(spark, sample_dir)
    assert get_executed_plan(report_df).count(
        "in_slices("
    ) == 1 and "Exchange" not in get_executed_plan(report_df)
    docs = queries.read_corpus_table(spark, sample_dir, "documents").collect()
    assert {r[0]: r[1:] for r in report_df.collect()} == {
        d.doc_id: compute_expected(d.text) for d in docs
    }
