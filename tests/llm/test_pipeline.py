"""End-to-end pipeline tests on a corpus with injected test cases. The toxic words and password are fake."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import edge_case_documents, with_conflicting_columns, random_words
from tests.support import assert_rows, frame, collect_rows, write_parquet

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARY = random_words("common", 400)


def _random_text(seed, n_words=80):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def _rows(docs):
    return [
        (doc_id, text, "en", None, None if text is None else len(text))
        for doc_id, text in docs
    ]


CLEAN_DOCS = {doc_id: _random_text(doc_id) for doc_id in range(100, 300)}
TOXIC_DOCS = {
    doc_id: f"{_random_text(doc_id, 40)} zorch quaxle {_random_text(-doc_id - 1000, 40)}"
    for doc_id in range(300, 350)
}
INJECTED_DOCS = {
    400: f"{_random_text('unlabelled')} quaxle zorch",
    401: CLEAN_DOCS[100],
    402: CLEAN_DOCS[101].replace(" ", "\n").replace("a", "A"),
    403: f"opening {CLEAN_DOCS[102]} {_random_text('own', 200)}",
    404: f"{CLEAN_DOCS[103]} {CLEAN_DOCS[104]}",
    405: f"{_random_text('leak')} password = 'correct-horse-battery' end",
}
EXPECTED_DOCS = {
    **CLEAN_DOCS,
    403: f"opening {_random_text('own', 200)}",
    405: f"{_random_text('leak')} password = '[SECRET]' end",
}


@pytest.fixture
def corpus_dir(tmp_path):
    write_parquet(
        tmp_path / "documents.parquet",
        _rows((CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()),
        DOCUMENT_SCHEMA,
    )
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    write_parquet(tmp_path / "labels.parquet", labels, "doc_id bigint, toxic int")
    return str(tmp_path)


def test_packed_sequences_decode_to_cleaned_documents(spark, corpus_dir, tokenizer):
    token_ids = defaultdict(list)
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        token_ids[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(tokens[:-1]) for doc_id, tokens in token_ids.items()
    } == EXPECTED_DOCS


def test_failed_build_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path_factory, monkeypatch
):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.where("raise_error('stopped') IS NULL")

    output_dir = str(tmp_path_factory.mktemp("corpus"))
    stages = corpus_pipeline.STAGES
    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.build(spark, corpus_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    report = {
        row.stage: row
        for row in corpus_pipeline.build(spark, corpus_dir, output_dir).collect()
    }
    assert report["repeated_passages"].path.endswith("attempt-2") and report[
        "secrets"
    ].n_rows == len(EXPECTED_DOCS)
    assert_rows(
        spark.read.parquet(report["secrets"].path), _rows(EXPECTED_DOCS.items())
    )
    assert {
        piece.doc_id for piece in spark.read.parquet(report["packing"].path).collect()
    } == set(EXPECTED_DOCS)


def test_recomputes_n_chars_for_modified_text(spark, corpus_dir):
    docs_df = frame(
        spark,
        _rows(
            [
                (102, CLEAN_DOCS[102]),
                (403, INJECTED_DOCS[403]),
                (405, INJECTED_DOCS[405]),
            ]
        ),
        DOCUMENT_SCHEMA,
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, corpus_dir)
    assert_rows(
        corpus_pipeline.mask_secrets(spark, deduplicated_df, corpus_dir),
        _rows((n, EXPECTED_DOCS[n]) for n in (102, 403, 405)),
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stages_preserve_edge_case_rows_and_conflicting_columns(
    spark, corpus_dir, name, stage
):
    docs_df = with_conflicting_columns(
        frame(spark, _rows(edge_case_documents()), DOCUMENT_SCHEMA),
        "toxicity",
        "n_words",
        "removed",
        "secrets",
    )
    result = stage(spark, docs_df, corpus_dir)
    assert result.dtypes == docs_df.dtypes
    output_rows = collect_rows(result)
    assert set(output_rows) <= set(collect_rows(docs_df))
    assert len(output_rows) == len(edge_case_documents()) - 4 * (
        name == "near_duplicates"
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENT_SCHEMA)
    write_parquet(tmp_path / "labels.parquet", [], "doc_id bigint, toxic int")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
