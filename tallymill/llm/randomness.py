"""Randomness tests for short strings, with false discovery rate (FDR) control, built from Spark expressions.

A token's *encoding* is the smallest alphabet that contains all its characters. For a token drawn uniformly from that
alphabet, each test below yields a chi-squared statistic and their sum is small. Words, identifiers and paths deviate
from uniformity a little more with every character. A token is evidence of a secret when its sum is too small for
ordinary text of the same length, so the p-value measures false positives and short tokens are never highly significant.
"""

import re
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    cbrt,
    coalesce,
    col,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    pi,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tallymill.llm.arrays import let

# Alphabets used to encode keys, smallest first, each split into its character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Assumed minimum contribution of each character of ordinary text to the combined statistic.
_DEVIATION_PER_CHARACTER = 0.75
_MAX_CLASSES = max(map(len, ENCODINGS.values()))
# P-values are bucketed into levels on a log2 scale, capped at `_MAX_LEVEL`.
_LEVELS_PER_HALVING = 8
_MAX_LEVEL = 64 * _LEVELS_PER_HALVING


def _detect_encoding(token: Column) -> Column:
    def match_encoding(name: str, classes: tuple[str, ...]) -> Column:
        alphabet = "".join(classes)
        class_map = "".join(str(i) * len(chars) for i, chars in enumerate(classes))
        fields = {
            "name": name,
            "alphabet": alphabet,
            "class_of": class_map,
            "n_classes": len(classes),
        }
        is_match = ~token.rlike(f"[^{re.escape(alphabet)}]")
        return when(
            is_match,
            struct(*(lit(value).alias(field) for field, value in fields.items())),
        )

    return coalesce(
        *(match_encoding(name, classes) for name, classes in ENCODINGS.items())
    )


def _occurrences(text: Column, character: Column) -> Column:
    return (F.length(text) - F.length(replace(text, character))).cast("double")


def _symbol_uniformity(token: Column, n: Column, n_symbols: Column) -> Column:
    """Return Pearson's chi-squared statistic over symbols as a z-score, using the Wilson-Hilferty transformation."""
    symbols = array_distinct(split(token, ""))
    sum_squares = aggregate(
        symbols, lit(0.0), lambda acc, symbol: acc + _occurrences(token, symbol) ** 2
    )
    variance = 2 / (9 * (n_symbols - 1))
    return (
        cbrt((sum_squares * n_symbols / n - n) / (n_symbols - 1)) - 1 + variance
    ) / sqrt(variance)


def _class_uniformity(counts: Column, n: Column, class_map: Column) -> Column:
    """Return Pearson's statistic over character classes, which has power even on tokens too short to repeat symbols."""
    probabilities = (
        _occurrences(class_map, lit(str(i))) / F.length(class_map)
        for i in range(_MAX_CLASSES)
    )
    terms = (
        try_divide((counts[i] - n * p) ** 2, n * p) for i, p in enumerate(probabilities)
    )
    return reduce(add, (coalesce(term, lit(0.0)) for term in terms))


def _runs_test_score(classes: Column, counts: Column, n: Column) -> Column:
    """Return the Wald-Wolfowitz z-score for the number of same-class runs, given the class counts."""
    sum_squares, sum_cubes = (
        reduce(add, (counts[i] ** power for i in range(_MAX_CLASSES)))
        for power in (2, 3)
    )
    variance = try_divide(
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3,
        n**2 * (n - 1),
    )
    n_runs = regexp_count(classes, lit("|".join(f"{i}+" for i in range(_MAX_CLASSES))))
    return let(
        variance,
        lambda v: when(v > 0, (n_runs - (n + 1 - sum_squares / n)) / sqrt(v)).otherwise(
            0.0
        ),
    )


def _serial_correlation(token: Column, n: Column, alphabet: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of symbol values."""
    n_symbols = F.length(alphabet)
    centred = transform(
        split(token, ""),
        lambda symbol: position(symbol, alphabet) - (n_symbols + 1) / 2,
    )
    products = let(
        centred,
        lambda values: transform(values, lambda value, i: value * get(values, i + 1)),
    )
    total = aggregate(
        products, lit(0.0), lambda acc, product: acc + coalesce(product, lit(0.0))
    )
    return total * 12 / (n_symbols * n_symbols - 1) / sqrt(greatest(n - 1, lit(1)))


def normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.3% in either tail (Borjesson and Sundberg)."""

    def approximate(z: Column) -> Column:
        tail = (
            exp(-z * z / 2)
            / sqrt(2 * pi())
            / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        )
        return when(z < 0, tail).otherwise(1 - tail)

    return let(score, approximate)


def run_randomness_tests(token: Column) -> Column:
    """Return a struct with the `encoding`, test results and `p_value` of a non-empty token.

    The results are the z-scores `symbols`, `runs` and `serial`, and the chi-squared statistic `classes`. `p_value` is
    the probability that ordinary text looks at least as random. All fields are null if the token matches no encoding.
    """
    n = F.length(token).cast("double")

    def compute_statistics(encoding: Column, classes: Column, counts: Column) -> Column:
        return struct(
            encoding["name"].alias("encoding"),
            _symbol_uniformity(token, n, F.length(encoding["alphabet"])).alias(
                "symbols"
            ),
            _class_uniformity(counts, n, encoding["class_of"]).alias("classes"),
            _runs_test_score(classes, counts, n).alias("runs"),
            _serial_correlation(token, n, encoding["alphabet"]).alias("serial"),
        )

    def with_p_value(encoding: Column, results: Column) -> Column:
        # Overly uniform symbols do not indicate text, so that score is one-sided and adds half a degree of freedom.
        total = greatest(results["symbols"], lit(0)) ** 2 + results["classes"]
        total += results["runs"] ** 2 + results["serial"] ** 2
        degrees_of_freedom = 0.5 + (encoding["n_classes"] - 1) + 2
        # The square root of a noncentral chi-squared variable is approximately normal with unit variance.
        expected = sqrt(n * _DEVIATION_PER_CHARACTER + degrees_of_freedom - 1)
        return results.withField("p_value", normal_cdf(sqrt(total) - expected))

    def score_token(encoding: Column) -> Column:
        def run_tests(classes: Column) -> Column:
            counts = array(
                *(_occurrences(classes, lit(str(i))) for i in range(_MAX_CLASSES))
            )
            return let(
                counts,
                lambda class_counts: compute_statistics(
                    encoding, classes, class_counts
                ),
            )

        def get_symbol_class(symbol: Column) -> Column:
            return substring(
                encoding["class_of"], position(symbol, encoding["alphabet"]), 1
            )

        results = let(
            array_join(transform(split(token, ""), get_symbol_class), ""), run_tests
        )
        return when(
            encoding.isNotNull(),
            let(results, lambda stats: with_p_value(encoding, stats)),
        )

    return let(_detect_encoding(token), score_token)


def _length_band(length: Column) -> Column:
    return floor(2 * log2(length))


def _p_value_level(p_value: Column) -> Column:
    """Bucket a p-value on a log scale. Null (an untestable token) is treated as a p-value of 1."""
    return least(
        floor(-_LEVELS_PER_HALVING * log2(coalesce(p_value, lit(1.0)))), lit(_MAX_LEVEL)
    )


def compute_fdr_thresholds(p_values_df: DataFrame, rate: float) -> dict[int, int]:
    """Compute the Benjamini-Hochberg `p_value` threshold level for each `length` band, for use by `is_significant`.

    Each band spans a factor of sqrt(2) in length. FDR is controlled per band, so the many short words that look random
    by chance neither hide long secrets nor get flagged because of them. P-values are rounded up to bucket boundaries,
    which is conservative and leaves only a few hundred counts to sort per band, regardless of the row count.
    """
    counts_df = p_values_df.groupBy(
        _length_band(col("length")).alias("band"),
        _p_value_level(col("p_value")).alias("level"),
    ).count()
    band_window = Window.partitionBy("band")
    rank_fraction = F.sum("count").over(band_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(band_window)
    flagged_df = counts_df.withColumn(
        "passes",
        F.pow(lit(0.5), col("level") / _LEVELS_PER_HALVING) <= rate * rank_fraction,
    )
    return dict(flagged_df.where("passes").groupBy("band").min("level").collect())


def is_significant(
    length: Column, p_value: Column, thresholds: dict[int, int]
) -> Column:
    """Return whether a p-value meets the FDR threshold for its length band."""
    if not thresholds:
        return lit(False)
    threshold_map = create_map(
        *(lit(value).cast("bigint") for entry in thresholds.items() for value in entry)
    )
    return coalesce(
        _p_value_level(p_value) >= try_element_at(threshold_map, _length_band(length)),
        lit(False),
    )
