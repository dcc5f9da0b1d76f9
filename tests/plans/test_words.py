"""Tests for tokenization, word counts and file rebalancing."""

from collections import Counter

import pytest

from tallymill.plans.words import queries, sql
from tallymill.streaming.changelog import Changelog
from tests.support import (
    assert_query,
    assert_rows,
    make_file_rows,
    read_output_lines,
    list_part_files,
    collect_rows,
    run_duckdb_query,
    write_files,
)

DOCUMENTS = [
    (1, "The cat, the CAT!"),
    (2, "Don't  stop_now\r\nthe\fend"),
    (3, "a\x0bb c\xa0d É—é"),
    (4, "--"),
    (5, ""),
    (6, None),
    (7, "The cat, the CAT!"),
]
WORD_COUNTS = {
    "the": 5,
    "cat": 4,
    **dict.fromkeys(["don", "t", "stop", "now", "end", "a", "b", "c\xa0d", "é—é"], 1),
}


def test_tokens_preserve_case_punctuation_and_uncommon_whitespace(spark, tables):
    repeated_tokens = ["The", "cat,", "CAT!"]
    single_tokens = ["Don't", "stop_now", "end", "a\x0bb", "c\xa0d", "É—é", "--"]
    expected = [
        ("the", 3),
        *((token, 2) for token in repeated_tokens),
        *((token, 1) for token in single_tokens),
    ]
    assert_query(
        spark,
        queries.word_count_raw,
        sql.TOKEN_COUNTS,
        tables(documents=DOCUMENTS),
        expected,
    )


def test_word_counts_ignore_case_and_ascii_punctuation_and_are_sorted(spark, tables):
    expected = sorted(WORD_COUNTS.items())
    data_dir = tables(documents=DOCUMENTS)
    assert_query(
        spark,
        queries.word_count_normalized,
        sql.WORD_COUNTS,
        data_dir,
        expected,
        ordered=True,
    )


def test_words_are_lowercased_after_tokenization(spark, tables):
    counts_df = queries.word_count_normalized(
        spark, tables(documents=[(1, "ΟΔΟΣ.ΟΔΟΣ İI")])
    )
    assert_rows(counts_df, [("οδος", 2), ("İI".lower(), 1)])


def test_every_occurrence_is_emitted_with_document_id(spark, tables):
    data_dir = tables(documents=[(1, "b a B"), (2, None), (3, "a")])
    assert_query(
        spark,
        queries.word_tokens,
        sql.WORD_OCCURRENCES,
        data_dir,
        [(1, "b"), (1, "a"), (1, "b"), (3, "a")],
    )


def test_long_document_is_not_truncated(spark, tables):
    data_dir = tables(documents=[(1, "word " * 300_000 + "x" * 100_000)])
    assert_rows(
        queries.word_count_raw(spark, data_dir), [("word", 300_000), ("x" * 100_000, 1)]
    )


def _assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert exact_counts[word] >= total / 2000
        assert abs(estimate - exact_counts[word]) <= total / 5000


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark, tables):
    common_words = [f"common{n}" for n in range(100, 400, 10) for _ in range(n)]
    occurrences = common_words + [f"rare{i}" for i in range(250_000)]
    documents = [(start, " ".join(occurrences[start::60])) for start in range(60)]
    estimates = dict(
        collect_rows(queries.word_frequent_approx(spark, tables(documents=documents)))
    )
    assert estimates
    _assert_frequency_estimates(estimates, Counter(occurrences))


def test_frequency_estimates_on_sample_data_are_within_error_bounds(spark, sample_dir):
    exact_counts = dict(collect_rows(run_duckdb_query(sample_dir, sql.WORD_COUNTS)))
    _assert_frequency_estimates(
        dict(collect_rows(queries.word_frequent_approx(spark, sample_dir))),
        exact_counts,
    )


def test_rebalance_preserves_lines_and_balances_file_sizes(spark, tables):
    lines = [f"line {i} " + "x" * (i % 90) for i in range(3000)] + [
        "the same line"
    ] * 1500
    lines += [f"{i}" + "long" * 20_000 for i in range(16 * 3)]
    edge_cases = ["", "  padded\t", "one\ntwo\r\nthree\r"]
    split_edge_cases = ["", "  padded\t", "one", "two", "three", ""]
    output_rows = collect_rows(
        queries.text_file_rebalance(
            spark, tables(comment_lines=make_file_rows("f", *lines, *edge_cases))
        )
    )
    assert Counter(line for line, _ in output_rows) == Counter(lines + split_edge_cases)
    file_sizes = Counter()
    for line, file_no in output_rows:
        file_sizes[file_no] += len(line)
    assert file_sizes == pytest.approx(
        dict.fromkeys(range(16), file_sizes.total() / 16), rel=0.01
    )


@pytest.fixture
def texts(tmp_path):
    return write_files(
        tmp_path / "in",
        make_file_rows("a.txt", "b a", "") + make_file_rows("deep/b.txt.gz", "A, b"),
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("count-tokens", ["A,\t1", "a\t1", "b\t2"]),
        ("emit-words", ["a\t1", "a\t1", "b\t1", "b\t1"]),
        ("frequent-words", ["a\t2", "b\t2"]),
        ("rebalance", ["", "A, b", "b a"]),
    ],
)
def test_jobs_read_plain_and_gzipped_files(run, texts, tmp_path, job, expected):
    run("words", job, texts, tmp_path / "out")
    assert sorted(read_output_lines(tmp_path / "out")) == expected


def test_word_counts_are_written_sorted(run, texts, tmp_path):
    run("words", "count-words", texts, tmp_path / "out")
    assert read_output_lines(tmp_path / "out") == ["a 2", "b 2"]


def test_rebalance_overwrites_previous_output(run, tmp_path):
    input_dir = write_files(tmp_path / "in", make_file_rows("a.txt", *range(100)))
    run("words", "rebalance", input_dir, tmp_path / "out", "--files", 5)
    run(
        "words",
        "rebalance",
        input_dir,
        tmp_path / "out",
        "--files",
        2,
        "--compression",
        "gzip",
    )
    assert [path.suffix for path in list_part_files(tmp_path / "out")] == [".gz", ".gz"]
    assert len(read_output_lines(tmp_path / "out")) == 100


def test_stream_resumes_and_publishes_only_changed_counts(spark, run, texts, tmp_path):
    run("words", "count-stream", texts, tmp_path / "out")
    write_files(texts, make_file_rows("c.txt", "B c"))
    run("words", "count-stream", texts, tmp_path / "out")
    sink = Changelog(spark, str(tmp_path / "out"), ["word"])
    assert_rows(sink.history(), [("a", 2, 1), ("b", 2, 1), ("b", 3, 2), ("c", 1, 2)])
    assert_rows(sink.current(), [("a", 2), ("b", 3), ("c", 1)])
