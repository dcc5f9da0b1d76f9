"""Tests for license scanning against a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from tallymill.llm import queries
from tallymill.llm.license_scan import scan_licenses
from tallymill.llm.license_texts import PHRASES, TEMPLATES
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def _tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def _find_license_mentions(text):
    tokens = _tokenize(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(tokens))
        for words, label in phrases
        if tokens[i : i + len(words)] == words
    ]


def test_sample_labels_include_license_mentions_and_template_matches(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_rows(queries.license_labels(spark, sample_dir))
    assert len(rows) == len(texts)
    for doc_id, *stats, base_labels, labels, score in rows:
        offsets = [i for i, _ in _find_license_mentions(texts[doc_id])]
        mentioned_labels = {label for _, label in _find_license_mentions(texts[doc_id])}
        assert stats == [
            len(_tokenize(texts[doc_id])),
            len(offsets),
            min(offsets, default=None),
            max(offsets, default=None),
        ]
        assert base_labels == ",".join(
            sorted(mentioned_labels)
        ) and mentioned_labels <= set(labels.split(","))
        assert ("all-rights-reserved" in labels) == (
            "All rights reserved" in texts[doc_id]
        )
        assert (score >= 0.8) == bool(labels)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_candidate_filters_keep_all_blocks_meeting_threshold(spark, threshold):
    rng = random.Random(10)
    templates = {
        f"t{length}": [" ".join(rng.choices("abcde", k=length))]
        for length in (3, 5, 8, 11, 12)
    }
    rows = [
        (n, " ".join(rng.choices("abcde", [5, 4, 3, 2, 1], k=rng.randrange(70))))
        for n in range(150)
    ]
    expected = []
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        for label, [template] in templates.items():
            template_bigrams = set(pairwise(template.split()))
            scores = {
                i: len(template_bigrams & set(bigrams[i : i + 24]))
                / len(template_bigrams)
                for i in range(0, len(bigrams), 12)
            }
            expected += [
                (doc_id, offset, label, score)
                for offset, score in scores.items()
                if score >= threshold
            ]
    result_df = scan_licenses(make_documents_df(spark, rows), templates, {}, threshold)
    assert expected
    assert_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("is_best"), expected
    )


def test_detects_rewrapped_and_reworded_notice_at_every_offset(spark):
    notice = (
        TEMPLATES["bsd"][0]
        .upper()
        .replace("PERMITTED", "allowed")
        .replace(" ", "\n * ")
    )
    rows = [
        (n, f"{random_text(n, n)} {notice} {random_text(-n, 100)}") for n in range(80)
    ]
    result_df = scan_licenses(make_documents_df(spark, rows)).select("labels", "score")
    assert_rows(result_df, [(["bsd"], 18 / 20)] * 80)


def test_labels_only_best_match_among_similar_licenses(spark):
    labels = ["gpl", "lgpl", "agpl"]
    result_df = scan_licenses(
        make_documents_df(
            spark, [(n, TEMPLATES[label][-1]) for n, label in enumerate(labels)]
        )
    )
    expected = [(n, [label], True) for n, label in enumerate(labels)]
    assert_rows(result_df.selectExpr("doc_id", "labels", "size(matches) > 1"), expected)


def test_scans_all_edge_case_documents(spark, either_size):
    mention_rows = [
        (None, "CC_BY, cc\nby; MIT License"),
        *[(7, "an Apache-License")] * 3,
        (8, "mit licenseé SUBMIT LICENSE"),
    ]
    rows = [
        *edge_case_documents(),
        *mention_rows,
        (9, f"{random_text('book', 30_000)} GNU General Public License"),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, rows), "labels", "score")
    )
    mentions_per_doc = [_find_license_mentions(text) for _, text in rows]
    assert_rows(
        result_df.select("doc_id", "n_words", "mentions.word", "labels", "score"),
        [
            (
                doc_id,
                len(_tokenize(text)),
                [i for i, _ in mentions],
                sorted({label for _, label in mentions}),
                float(bool(mentions)),
            )
            for (doc_id, text), mentions in zip(rows, mentions_per_doc)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(make_documents_df(spark, []), {"short": ["Unlicense"]})
