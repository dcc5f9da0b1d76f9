"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import queries
from tallymill.llm.bpe import coding
from tallymill.llm.bpe.vocabulary import Vocabulary
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t'al1é\u00a0\u3000\x85\x1c😀中!\0²",
    "  ",
    "'s",
    "'ll",
    "re",
    "aaaa",
    "...",
    "<|",
    "<|endoftext|>",
]


def _pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def _reference_token_ids(tokenizer, texts):
    return [
        enc.ids
        for enc in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def _assert_same_ids(vocabulary, tokenizer, texts):
    encoded = coding.encode_texts(
        vocabulary, pa.array(texts).cast(pa.binary())
    ).to_pylist()
    for text, actual, expected in zip(
        texts, encoded, _reference_token_ids(tokenizer, texts), strict=True
    ):
        assert actual == _pack_ids(expected), repr(text[:80])


def test_sample_document_token_ids_match_reference(spark, sample_dir, tokenizer):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(_pack_ids(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            doc_ids, texts, _reference_token_ids(tokenizer, texts)
        )
    ]
    assert_rows(queries.token_round_trip(spark, sample_dir), expected)


def test_whitespace_contractions_and_special_tokens_match_reference(
    vocabulary, tokenizer
):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
        for _ in range(20_000)
    ]
    _assert_same_ids(vocabulary, tokenizer, texts)


def test_encoding_matches_reference_across_unicode_range(vocabulary, tokenizer):
    code_points = (
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x110000, 61),
    )
    _assert_same_ids(
        vocabulary,
        tokenizer,
        [f"a{chr(code_point)}'s  {chr(code_point)}1" for code_point in code_points],
    )


def test_repeated_tokens_merge_left_to_right(vocabulary, tokenizer):
    texts = [
        unit * n
        for unit in ("a", "0", "-", " ", "\n", "ab", "ÃÂ")
        for n in (*range(1, 70), 50_001)
    ]
    _assert_same_ids(vocabulary, tokenizer, texts)


def test_edge_case_documents_round_trip(spark, vocabulary, tokenizer):
    doc_ids, texts = zip(*edge_case_documents())
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents()), "token_ids", "decoded"
    )
    result_df = coding.decode(coding.encode(docs, vocabulary), vocabulary)
    expected = zip(
        doc_ids,
        map(_pack_ids, _reference_token_ids(tokenizer, texts)),
        (text or "" for text in texts),
    )
    assert_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_conflicting_columns_preserved(result_df)


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, tokenizer):
    rng = random.Random(4)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 50_257, 4_000_000_000], k=8)
        for _ in range(300)
    ]
    encoded_df = frame(
        spark, [(None,), *((_pack_ids(ids),) for ids in sequences)], "token_ids binary"
    )
    expected = [
        (_pack_ids(ids), tokenizer.decode(ids, skip_special_tokens=False))
        for ids in sequences
    ]
    assert_rows(coding.decode(encoded_df, vocabulary), [(None, ""), *expected])


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    # The text is corrupted on purpose.
    docs = spark.sql("SELECT cast(X'61FF62' AS string) AS text")
    assert (
        coding.round_trip(docs, vocabulary).select("decoded").first().decoded
        == "a\ufffdb"
    )


def test_filter_on_token_ids_does_not_encode_twice(spark, vocabulary):
    result_df = coding.encode(make_documents_df(spark, [(1, "a")]), vocabulary).where(
        "length(token_ids) > 0"
    )
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert coding.round_trip(make_documents_df(spark, []), vocabulary).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
