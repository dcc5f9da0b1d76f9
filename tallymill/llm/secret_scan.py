"""Finding and masking credentials: known patterns, and any other token that tests as random.

Everything is built-in expressions. No text or token is shuffled: one pass counts the p-values of distinct tokens, told
apart by their hashes, to set the cuts for the whole corpus, and a second finds the spans within each row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    encode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.arrays import let, find_match_spans, prefix_scan
from tallymill.llm.frames import add_struct_fields, text_or_empty
from tallymill.llm.randomness import (
    run_randomness_tests,
    compute_fdr_thresholds,
    is_significant,
)

# Each known kind of secret: its pattern, the closing group that is the secret, and the fewest characters of that group.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
KINDS = (*PATTERNS, "random")

# Whole runs of 20 or more characters, as the tests need, that are no plain word: letters and digits alone, and with the
# symbols of base 64 among them. The first kind finds a key that is only one step of a path or of a longer name.
_CANDIDATE_PATTERNS = (
    r"(?<!\p{Alnum})(?=\p{Alnum}{20})(?=.[a-z]*+[A-Z0-9])\p{Alnum}++",
    r"(?<![\w+/-])(?=[\w+/-]{20})(?=.[a-z+/_-]*+[A-Z0-9])\p{Alnum}*+[\w+/-]++",
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, whole_matches: bool = False
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and `end` of each, in code points from 0 with the end excluded.

    Every match of `PATTERNS` is one, even where kinds overlap. The kind `random` is added for tokens that the tests in
    `randomness` single out at the given rate over the whole corpus, unless another span covers all of the token. A
    token is one test however often it occurs, so copies of a page neither hide keys nor raise alarms in other pages.

    The span of an assignment is its value, the part to mask. With `whole_matches` it starts at the name, such as
    `password`. Either way, only the length of the value decides whether it counts.

    Spans are in order of their start, and ties in the order of `KINDS`. Null and empty texts have none, texts of any
    length are scanned whole, and repeated rows get the same spans. Other columns are kept, except one with the
    result's name, and no documents give no rows.
    """
    text = text_or_empty()
    candidates = concat(
        *(regexp_extract_all(text, lit(pattern), 0) for pattern in _CANDIDATE_PATTERNS)
    )
    tokens = docs.select(explode_outer(candidates).alias("token")).dropna()
    p_value = run_randomness_tests(col("token"))["p_value"].alias("p_value")
    tested = tokens.select(
        xxhash64("token"), length("token").alias("length"), p_value
    ).distinct()
    levels = compute_fdr_thresholds(tested, false_discovery_rate)

    def is_random(match: Column) -> Column:
        return is_significant(
            match["end"] - match["start"],
            run_randomness_tests(match["value"])["p_value"],
            levels,
        )

    found = [_find_long_matches(text, *pattern) for pattern in PATTERNS.values()]
    found.append(
        F.filter(
            concat(
                *(find_match_spans(text, pattern) for pattern in _CANDIDATE_PATTERNS)
            ),
            is_random,
        )
    )
    ordered = sort_array(
        concat(
            *(
                _to_ranked_spans(matches, rank, whole_matches)
                for rank, matches in enumerate(found)
            )
        )
    )
    return add_struct_fields(
        docs,
        struct(
            transform(let(ordered, _drop_covered_tokens), _label_span).alias("secrets")
        ),
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", false_discovery_rate: float = 0.05
) -> DataFrame:
    """`find_secrets`, with each stretch of overlapping spans in `text` replaced by `mask`. Other texts stay as is."""
    found = find_secrets(docs, false_discovery_rate)
    masked = _mask_spans(text_or_empty(), col("secrets"), mask)
    return found.withColumn(
        "text", when(size("secrets") > 0, masked).otherwise(col("text"))
    )


def _find_long_matches(text: Column, pattern: str, group: int, shortest: int) -> Column:
    return F.filter(
        find_match_spans(text, pattern, group),
        lambda match: length(match["value"]) >= shortest,
    )


def _to_ranked_spans(matches: Column, rank: int, whole_matches: bool) -> Column:
    def sortable(match: Column) -> Column:
        end = match["end"]
        start = match["start"] if whole_matches else end - length(match["value"])
        return struct(
            start.alias("start"),
            lit(rank).alias("rank"),
            (-end).alias("longer_first"),
            end.alias("end"),
        )

    return transform(matches, sortable)


def _label_span(span: Column) -> Column:
    kind = get(lit(list(KINDS)), span["rank"])
    return struct(
        kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
    )


def _running_max_ends(spans: Column) -> Column:
    """How far each of the sorted spans and those before it reach."""
    return prefix_scan(spans["end"], lambda before, end: greatest(before, end))


def _drop_covered_tokens(spans: Column) -> Column:
    def uncovered(reaches: Column) -> Column:
        def is_news(span: Column, index: Column) -> Column:
            return (
                (span["rank"] < len(PATTERNS))
                | (index == 0)
                | (span["end"] > get(reaches, index - 1))
            )

        return F.filter(spans, is_news)

    return let(_running_max_ends(spans), uncovered)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """In UTF-32 a place is found at once, where cutting UTF-8 would walk from the start of the text for every span."""

    def masks_and_gaps(wide: Column) -> Column:
        def after(reach: Column, index: Column) -> Column:
            following = get(spans, index + 1)["start"]
            gap = substring(
                wide,
                4 * reach + 1,
                coalesce(4 * (following - reach), octet_length(wide)),
            )
            piece = decode(
                concat(lit(f"\ufeff{mask}".encode("utf-32-be")), gap), "UTF-32"
            )
            return when(following.isNull() | (following > reach), piece)

        return array_join(transform(_running_max_ends(spans), after), "")

    opening = substring(text, 1, get(spans, 0)["start"])
    return concat(opening, let(encode(text, "UTF-32"), masks_and_gaps))
