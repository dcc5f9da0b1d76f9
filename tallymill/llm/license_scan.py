"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join against templates.

A *token* is a word bigram. Each text is split into *blocks* with 50% overlap, so any span up to the length of the
longest template fits entirely in one block. A block matches a template if it contains a given fraction of the
template's tokens. Tokens that appear in no template cannot affect that fraction and are dropped up front.

With tokens sorted by ascending corpus frequency, the first common token of a matching pair falls within a short prefix
of both sides. Only prefixes are joined. Length and position filters prune the candidates, and the rest are verified.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
)

from tallymill.llm.batches import make_arrow_udf
from tallymill.llm.frames import add_struct_fields, doc_id, utf8
from tallymill.llm.license_texts import PHRASES, TEMPLATES
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage, store

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_SCAN_SCHEMA = (
    "n_words bigint, mentions array<struct<word bigint, label string>>, "
    "blocks array<struct<word bigint, tokens array<int>>>"
)

Token = tuple[bytes, bytes]


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `mentions`, `matches`, `labels` and `score`.

    - `mentions`: the zero-based start offset (`word`) and `label` of each occurrence of a phrase in `phrases`.
    - `matches`: the block's start offset (`word`), `label` and `containment` of each template match that meets
      `threshold`. `is_best` is false if a template with higher containment covers all but at most one of the matched
      tokens in that block, as when the LGPL template matches a GPL notice. Tied templates are both best.
    - `labels`: the sorted, distinct labels of the mentions and best matches.
    - `score`: the highest containment, with a phrase mention counting as 1, or 0 if nothing was found.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Null text is treated as empty, and
    long texts are not truncated. Duplicate rows and rows with a null id are scanned normally. Other columns are
    ignored. Empty input returns no rows.
    """
    labelled = [
        (label, _split_words(text.encode()))
        for label, texts in templates.items()
        for text in texts
    ]
    if (
        not 0 < threshold <= 1
        or min((len(words) for _, words in labelled), default=0) < 2
    ):
        raise ValueError(
            "A scan needs a threshold above 0 and up to 1, and templates of at least two words."
        )
    vocab = sorted({token for _, words in labelled for token in pairwise(words)})
    token_ids = {token: token_id for token_id, token in enumerate(vocab)}
    stride = max(len(words) for _, words in labelled)
    split_phrases = [
        (_split_words(phrase.encode()), label) for phrase, label in phrases.items()
    ]

    parse_udf = make_arrow_udf(
        partial(_read, token_ids, stride, split_phrases), _SCAN_SCHEMA
    )
    texts = docs.select(doc_id(), utf8().alias("text"))
    parsed = store(
        add_struct_fields(texts, parse_udf("text"))
        .drop("text")
        .withColumn("row", monotonically_increasing_id())
    )
    blocks = parsed.select("row", inline("blocks"))

    ranks = _ranks_by_frequency(blocks, len(token_ids))
    ranked = [
        (label, sorted({ranks[token_ids[token]] for token in pairwise(words)}))
        for label, words in labelled
    ]
    rank_array = expr(f"array({', '.join(map(str, ranks))})")
    blocks = blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda idx: get(rank_array, idx)))
    )
    matches = stage(_collect_matches(containment_join(blocks, ranked, threshold)))

    scanned = lookup_join(parsed.drop("blocks"), matches, ["row"], "left").drop("row")
    scanned = scanned.withColumn("matches", coalesce("matches", array()))
    labels = array_union(
        "mentions.label", F.filter("matches", lambda match: match["is_best"])["label"]
    )
    score = greatest(
        array_max("matches.containment"), (F.size("mentions") > 0).cast("double")
    )
    return scanned.withColumns({"labels": sort_array(labels), "score": score})


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, list[int]]], threshold: float
) -> DataFrame:
    """Join blocks to templates whose containment meets `threshold`, adding `label`, `shared` tokens and `containment`.

    Block and template tokens must be sorted and distinct. Each pair is kept only at its first common token, which
    deduplicates without a shuffle. The templates are a driver-side list, so they are small enough to broadcast.
    """
    min_overlaps = [
        math.ceil(round(threshold * len(tokens), 9)) for _, tokens in templates
    ]
    size = F.size("tokens")
    prefix = posexplode(
        F.slice("tokens", 1, greatest(size - min(min_overlaps) + 1, lit(0)))
    )
    probes = blocks.select("*", prefix.alias("position", "token"))

    length_filter = size >= col("need")
    position_filter = size - col("position") >= col("need")
    index = broadcast(_build_prefix_index(blocks.sparkSession, templates, min_overlaps))
    candidates = probes.join(index, "token").where(length_filter & position_filter)

    compared = candidates.withColumn("shared", array_intersect("tokens", "template"))
    verified = compared.where(
        (F.size("shared") >= col("need")) & (array_min("shared") == col("token"))
    )
    containment = F.size("shared") / F.size("template")
    return verified.select(
        *blocks.columns, "label", "shared", containment.alias("containment")
    )


def _build_prefix_index(
    spark: SparkSession,
    templates: Sequence[tuple[str, list[int]]],
    min_overlaps: list[int],
) -> DataFrame:
    entries = [
        {"token": token, "label": label, "template": tokens, "need": min_overlap}
        for (label, tokens), min_overlap in zip(templates, min_overlaps)
        for token in tokens[: len(tokens) - min_overlap + 1]
    ]
    fields = {
        "token": pa.int32(),
        "label": pa.string(),
        "template": pa.list_(pa.int32()),
        "need": pa.int32(),
    }
    return spark.createDataFrame(pa.Table.from_pylist(entries, pa.schema(fields)))


def _ranks_by_frequency(blocks: DataFrame, n_tokens: int) -> list[int]:
    """Rank template tokens by ascending block frequency. Collects at most one count per template token."""
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    return np.argsort(
        np.argsort(
            [counts.get(token_id, 0) for token_id in range(n_tokens)], kind="stable"
        )
    ).tolist()


def _collect_matches(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs into a `matches` array per `row`. Each block contributes at most one match per template."""

    def annotate_match(match: Column) -> Column:
        def is_better(other: Column) -> Column:
            covers_match = F.size(array_except(match["shared"], other["shared"])) <= 1
            return covers_match & (other["containment"] > match["containment"])

        fields = (match[name].alias(name) for name in ("label", "containment"))
        return struct("word", *fields, (~exists("rivals", is_better)).alias("is_best"))

    block_matches = collect_list(struct("label", "shared", "containment")).alias(
        "rivals"
    )
    per_block = pairs.repartition("row").groupBy("row", "word").agg(block_matches)
    matches = sort_array(flatten(collect_list(transform("rivals", annotate_match))))
    return per_block.groupBy("row").agg(matches.alias("matches"))


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _read(
    numbers: Mapping[Token, int],
    stride: int,
    phrases: list[tuple[list[bytes], str]],
    text: bytes,
) -> tuple:
    words = _split_words(text)
    unique_words = set(words)
    mentions = [
        (offset, label)
        for phrase, label in phrases
        if unique_words.issuperset(phrase)
        for offset in range(len(words))
        if words[offset : offset + len(phrase)] == phrase
    ]
    tokens = np.fromiter(map(numbers.get, pairwise(words), repeat(-1)), np.int32)
    offsets, blocks = np.flatnonzero(tokens >= 0), {}
    for stride_idx, token in zip(
        (offsets // stride).tolist(), tokens[offsets].tolist()
    ):
        for block_idx in {stride_idx, max(stride_idx - 1, 0)}:
            blocks.setdefault(block_idx * stride, set()).add(token)
    return (
        len(words),
        sorted(mentions),
        [(start, list(block_tokens)) for start, block_tokens in blocks.items()],
    )
