"""Test secret scanning against a Python regex reference. All keys and passwords here are fake."""

import hashlib
import random
import re
from statistics import NormalDist, fmean, pstdev

import pytest
from pyspark.sql.functions import array, col, inline

from tallymill.llm import queries, randomness
from tallymill.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, collect_rows

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile("[0-9a-f]+"), 0, 16),
}
NON_SECRETS = (
    "AbstractSingletonProxyFactoryBean getElementsByTagNameNS2 MAXIMUM_NUMBER_OF_CONNECTIONS INTERNATIONALIZATIONS "
    "annual-report-2021-final-v2 com/articles/2020/07/how-to-bake MultilayerPerceptronClassificationModel "
    "AAAAAAAAAAAAAAAAAAAAAAAAZ9 xY7xY7xY7xY7xY7xY7xY7xY7xY7xY7 ABCDEFGHIJKLMNOPQRSTUVWXYZghijklmnopqrstuvwxyz0123456789"
)


def _expected_spans(text, whole_matches=False):
    matches = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def _spans(df):
    rows = collect_rows(df.select("text", "secrets"))
    return [(text, [tuple(span.values()) for span in spans]) for text, spans in rows]


def _random_keys(encoding, length, n):
    rng = random.Random(f"{encoding} {length}")
    return [
        "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))
        for _ in range(n)
    ]


def test_sample_spans_match_reference_without_python_udfs_or_joins(spark, sample_dir):
    expected = []
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        spans = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end in _expected_spans(text, whole_matches=True)
        )
        expected.append(
            (
                doc_id,
                *map(spans.count, REFERENCE_RULES),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    result = queries.secret_spans(spark, sample_dir)
    assert_rows(result, expected)
    assert not re.search("Python|Pandas|Arrow|Join", get_physical_plan(result))


def test_reported_assignment_span_starts_at_key_name(spark, tables):
    # These credentials are made up for the test.
    (key,) = _random_keys("base62", 60, 1)
    spans_by_text = {
        None: "",
        "password = 'elevenchars'": "",
        "password = 'twelve_chars'": "assign:0:24",
        '😀é API_KEY": "0123456789abcdef"': "assign:3:30,hex:14:30",
        f"secret=AKIA{'Z' * 14}": "assign:0:25,access:7:25",
        "token=short passwd:token=xxxxxx": "assign:12:31",
        "0123456789abcdeapikey=xxxxxxxxxxxx": "hex:0:16,assign:15:34",
        f"token={key} {key}": "assign:0:66,random:67:127",
    }
    expected = []
    for doc_id, spans in enumerate(spans_by_text.values()):
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        expected.append(
            (
                doc_id,
                *map(pattern_spans.count, REFERENCE_RULES),
                hashlib.sha256(pattern_spans.encode()).hexdigest(),
                spans,
            )
        )
    assert_rows(
        queries.secret_spans(spark, tables(documents=list(enumerate(spans_by_text)))),
        expected,
    )


def test_adjacent_and_overlapping_matches_use_code_point_offsets(spark):
    parts = [
        "token=",
        "SECRET' : \"",
        "api_key:",
        "ſecret=",
        "AKIA",
        "Q7" * 7,
        "ab12" * 4,
        "ab12cd",
        *" \n😀é",
    ]
    rng = random.Random(9)
    rows = [
        *edge_case_documents(),
        *((n, "".join(rng.choices(parts, k=rng.randrange(25)))) for n in range(400)),
    ]
    result = find_secrets(
        with_conflicting_columns(make_documents_df(spark, rows), "secrets")
    )
    actual = [
        (text, [span for span in spans if span[0] != "random"])
        for text, spans in _spans(result)
    ]
    assert_rows(actual, [(text, _expected_spans(text)) for _, text in rows])
    assert_conflicting_columns_preserved(result)


def test_detects_random_keys_but_not_ordinary_long_tokens(spark):
    keys = [
        key
        for encoding in ("upper_hex", "base32", "base36", "base62", "base64url")
        for key in _random_keys(encoding, 36, 40)
    ]
    spans_by_text = dict(
        _spans(
            find_secrets(
                make_documents_df(
                    spark, [(0, NON_SECRETS), *((1, f"é {key}.") for key in keys)]
                )
            )
        )
    )
    assert spans_by_text.pop(NON_SECRETS) == []
    assert sum(
        spans == [("random", 2, 38)] for spans in spans_by_text.values()
    ) >= 0.95 * len(keys)


def test_frequent_token_does_not_affect_detection_of_same_length_keys(spark):
    rows = [
        (0, "getElementsByTagNameNS"),
        *enumerate(_random_keys("base62", 22, 40), 1),
    ]
    baseline, with_duplicates = (
        dict(_spans(find_secrets(make_documents_df(spark, rows + rows[:1] * n))))
        for n in (0, 3000)
    )
    assert with_duplicates == baseline
    assert sum(map(bool, with_duplicates.values())) >= 30


def test_skips_random_tokens_covered_by_pattern_matches(spark):
    (key,) = _random_keys("base62", 60, 1)
    [(_, spans)] = _spans(
        find_secrets(make_documents_df(spark, [(1, f"token={key} {key}")]))
    )
    assert spans == [("assign", 6, 66), ("random", 67, 127)]


def test_detects_keys_in_paths_and_keys_containing_slashes(spark):
    first, second = _random_keys("base62", 40, 2)
    span_by_text = {
        f"com/my-files/{first}/edit": (13, 53),
        f"{first}/{second}": (0, 81),
    }
    actual = _spans(find_secrets(make_documents_df(spark, enumerate(span_by_text))))
    assert dict(actual) == {
        text: [("random", *span)] for text, span in span_by_text.items()
    }


@pytest.mark.parametrize("encoding", ["hex", "base62"])
def test_random_token_statistics_follow_null_distributions(spark, encoding):
    tokens_df = frame(
        spark, [(key,) for key in _random_keys(encoding, 64, 1000)], "token string"
    )
    results = (
        tokens_df.select(inline(array(randomness.run_randomness_tests(col("token")))))
        .toArrow()
        .to_pydict()
    )
    assert set(results["encoding"]) == {encoding}
    assert fmean(results["classes"]) == pytest.approx(
        len(randomness.ENCODINGS[encoding]) - 1, rel=0.15
    )
    for name in ("symbols", "runs", "serial"):
        assert (fmean(results[name]), pstdev(results[name])) == pytest.approx(
            (0, 1), abs=0.12
        )


def test_normal_cdf_is_accurate_in_tails(spark):
    for z_score, probability in (
        spark.range(-6, 4)
        .select("id", randomness.normal_cdf(col("id") * 1.0))
        .collect()
    ):
        assert probability == pytest.approx(NormalDist().cdf(z_score), rel=0.004)


def test_computes_fdr_threshold_per_length_bucket(spark):
    noisy_p_values = [0.0001, 0.02, *[0.6] * 98]
    signal_p_values = [0.03, 0.03, 0.03, 0.9]
    p_values_df = frame(
        spark,
        [*((20, p) for p in noisy_p_values), *((40, p) for p in signal_p_values)],
        "length int, p_value double",
    )
    is_significant = randomness.is_significant(
        col("length"),
        col("p_value"),
        randomness.compute_fdr_thresholds(p_values_df, 0.05),
    )
    assert_rows(p_values_df.where(is_significant), [(20, 0.0001), *[(40, 0.03)] * 3])


def test_redaction_masks_merged_spans_and_preserves_other_text(spark):
    digits = "0123456789abcdef"
    redactions = {
        f"😀 token = 'x{digits}y' \ufeffé {digits}\ufeff": "😀 token = '#' \ufeffé #\ufeff",
        f"{digits}AKIA{'Z' * 14}": "#",
        f"é {digits}" * 20_000: "é #" * 20_000,
    }
    result = redact_secrets(
        with_conflicting_columns(
            make_documents_df(
                spark, [*edge_case_documents(), *((0, text) for text in redactions)]
            )
        ),
        "#",
    )
    assert_rows(
        result.select("doc_id", "text"),
        [*edge_case_documents(), *((0, text) for text in redactions.values())],
    )
    assert_conflicting_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(make_documents_df(spark, [])).isEmpty()
