"""Train a toxicity model on labelled documents."""

import math
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    pmod,
    rtrim,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tallymill.llm.batches import make_arrow_udf
from tallymill.llm.frames import doc_id, utf8
from tallymill.llm.simhash import shingle_hashes
from tallymill.llm.toxicity import (
    SIGNIFICANCE,
    STEM_LENGTHS,
    STEM_WILDCARD,
    Lexicon,
    ToxicityModel,
    get_stems,
    extract_words,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import stage, store

_COUNT_SCHEMA = "word string, toxic boolean, calibrates boolean, n bigint"
_CALIBRATION_MODULUS = 4
_CLUSTER_SHINGLE_WORDS = 5
_HASH_BUCKETS = 2**30
# Minimum relative frequency in toxic texts. Limits the lexicon to 100,000 words and as many stems of each length.
_MIN_FREQUENCY = 1e-5
# Common words with low log-odds would only produce many weak segments in clean texts.
_MIN_LOG_ODDS = 0.5
_EVIDENCE_DIGITS = 2
_LINK_PRIOR_WEIGHT = 0.02
_NEWTON_STEPS = 200


def train(
    docs: DataFrame,
    labels: DataFrame,
    prior_weight: float = 1.0,
    min_z: float = 3.5,
    max_examples: int | None = 1_000_000,
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Word distributions use a Dirichlet prior of `prior_weight` pseudocounts per word, split in proportion to class
    size. A word or stem enters the lexicon if it is `min_z` standard deviations more frequent in toxic texts, and its
    log-odds shrink to zero near that threshold. All other words share one score, so no benign word can offset an insult.

    The null distribution of segment scores and the logistic calibration are fitted on a 25% holdout, using a lexicon
    built from the remaining examples. If there are more than `max_examples` labels, about that many are sampled by
    hashing the id. None disables sampling.

    Null labels and ids are ignored, an id with conflicting labels is toxic, and texts are deduplicated. If either
    class has no examples, the model flags nothing as toxic.
    """
    examples_df = _select_training_examples(docs, labels, max_examples)
    forms_df = store(_count_forms(examples_df))

    lexicon = _build_lexicon(
        forms_df.select("form", "toxic", "clean"), prior_weight, min_z
    )
    if not lexicon.log_odds:
        return ToxicityModel()
    train_lexicon = _build_lexicon(
        forms_df.selectExpr("form", "fitting_toxic AS toxic", "fitting_clean AS clean"),
        prior_weight,
        min_z,
    )
    scanned_df = store(
        train_lexicon.scan(examples_df.where("calibrates")).select(
            "toxic", "n_words", "passages"
        )
    )
    model = ToxicityModel(
        lexicon, *_fit_extreme_value_distribution(scanned_df.where("NOT toxic"))
    )
    return _calibrate_model(model, scanned_df) if train_lexicon.log_odds else model


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    """Select one text per near-duplicate cluster and label, so duplicates cannot make rare words look significant."""
    valid_labels_df = labels.select(
        doc_id(), (col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = stage(
        valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    if max_examples is not None and doc_labels.n_rows > max_examples:
        is_sampled = (
            pmod(xxhash64("doc_id"), lit(_HASH_BUCKETS))
            < _HASH_BUCKETS * max_examples / doc_labels.n_rows
        )
        doc_labels = stage(doc_labels.frame.where(is_sampled))
    labelled_df = lookup_join(
        docs.select(doc_id(), utf8().alias("text")), doc_labels, ["doc_id"]
    )
    texts_df = store(
        labelled_df.select(
            make_arrow_udf(_min_shingle_hash, "bigint")("text").alias("family"),
            "toxic",
            "text",
        )
    )
    is_holdout = pmod("family", lit(_CALIBRATION_MODULUS)) == 0
    return _deduplicate_by_cluster(texts_df).select(
        "text", "toxic", is_holdout.alias("calibrates")
    )


def _deduplicate_by_cluster(texts_df: DataFrame) -> DataFrame:
    """Keep the minimum text per cluster and label from materialized input. Singletons skip the shuffle if possible."""

    def select_min_text(df: DataFrame) -> DataFrame:
        return store(df.groupBy("family", "toxic").agg(F.min("text").alias("text")))

    duplicate_clusters = stage(
        texts_df.groupBy("family").count().where(col("count") > 1).select("family")
    )
    if not duplicate_clusters.fits_broadcast:
        return select_min_text(texts_df)
    singletons_df, duplicates_df = (
        lookup_join(texts_df, duplicate_clusters, ["family"], how)
        for how in ("left_anti", "left_semi")
    )
    return singletons_df.unionByName(select_min_text(duplicates_df))


def _min_shingle_hash(text: bytes) -> int:
    return int(
        shingle_hashes(text, _CLUSTER_SHINGLE_WORDS)
        .view(np.int64)
        .min(initial=2**63 - 1)
    )


def _count_forms(examples_df: DataFrame) -> DataFrame:
    """Return per-class counts for each form (word or stem) frequent enough in toxic texts to enter either lexicon.

    `_MIN_FREQUENCY` bounds the size of this vocabulary, so it is sent to tasks, which count only these forms in clean
    texts.
    """
    toxic_words_df = _word_totals(
        examples_df.where("toxic").mapInArrow(_count_words, _COUNT_SCHEMA), "toxic"
    )
    toxic_forms_df = store(_sum_by_form(_explode_stems(toxic_words_df)))

    def is_frequent(count_col: str) -> Column:
        total = (
            toxic_forms_df.where(col("form") == STEM_WILDCARD)
            .select(count_col)
            .scalar()
        )
        return col(count_col) >= greatest(_MIN_FREQUENCY * total, lit(1))

    frequent_df = store(
        toxic_forms_df.where(is_frequent("toxic") | is_frequent("fitting_toxic"))
    )
    count_frequent = partial(
        _count_lexicon_words,
        frequent_df.select("form").toArrow()["form"].combine_chunks(),
    )
    clean_words_df = _word_totals(
        examples_df.where("NOT toxic").mapInArrow(count_frequent, _COUNT_SCHEMA),
        "clean",
    )
    return _sum_by_form(
        frequent_df.unionByName(
            _explode_stems(clean_words_df), allowMissingColumns=True
        ).fillna(0)
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count document frequencies, so that repetition within one text cannot put a word in the lexicon."""
    for batch in batches:
        counters: dict[tuple[bool, bool], Counter] = {}
        for text, group in zip(
            batch["text"],
            zip(batch["toxic"].to_pylist(), batch["calibrates"].to_pylist()),
        ):
            counters.setdefault(group, Counter()).update(
                set(extract_words(text.as_py().decode(errors="replace")))
            )
        for (is_toxic, is_holdout), counter in counters.items():
            flags = {
                "toxic": pa.repeat(is_toxic, len(counter)),
                "calibrates": pa.repeat(is_holdout, len(counter)),
            }
            words = pa.array(counter.keys(), pa.string())
            counts = pa.array(counter.values(), pa.int64())
            yield pa.record_batch({"word": words, **flags, "n": counts})


def _count_lexicon_words(
    listed: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run `_count_words`, replacing each word not in `listed` with its longest listed stem."""
    for counts in _count_words(batches):
        words = counts["word"]
        stems = (
            pc.utf8_replace_slice(words, n, sys.maxsize, STEM_WILDCARD)
            for n in (*reversed(STEM_LENGTHS), 0)
        )
        match_indices = pc.coalesce(
            pc.index_in(words, listed), *(pc.index_in(stem, listed) for stem in stems)
        )
        yield counts.set_column(0, "word", listed.take(match_indices))


def _word_totals(counts_df: DataFrame, label: str) -> DataFrame:
    """Sum each word's counts over all texts as `<label>`, and excluding the holdout as `fitting_<label>`."""
    train_count = when(~col("calibrates"), col("n")).otherwise(0)
    return counts_df.groupBy("word").agg(
        F.sum("n").alias(label), F.sum(train_count).alias(f"fitting_{label}")
    )


def _explode_stems(words_df: DataFrame) -> DataFrame:
    """Explode the counts of each word or stem into one row per `form`: itself, its stems and the empty stem."""
    base = rtrim("word", lit(STEM_WILDCARD))
    count_cols = words_df.drop("word").columns
    prefixes = (when(length(base) >= n, base.substr(1, n)) for n in (0, *STEM_LENGTHS))
    forms = array_distinct(
        array("word", *(concat(prefix, lit(STEM_WILDCARD)) for prefix in prefixes))
    )
    return words_df.select(explode(forms).alias("form"), *count_cols).dropna()


def _sum_by_form(forms_df: DataFrame) -> DataFrame:
    return forms_df.groupBy("form").agg(
        *(F.sum(name).alias(name) for name in forms_df.drop("form").columns)
    )


def _build_lexicon(forms_df: DataFrame, prior_weight: float, min_z: float) -> Lexicon:
    """Select forms from longest to shortest, scoring each on the occurrences not covered by a longer selected form."""
    totals_row = forms_df.where(col("form") == STEM_WILDCARD).first()
    if not totals_row or not totals_row.toxic or not totals_row.clean:
        return Lexicon()
    totals = np.array([totals_row.toxic, totals_row.clean])
    # A form needs a minimum toxic count to reach `min_z`, even if it never occurs in clean texts.
    min_count = max(
        _MIN_FREQUENCY * totals_row.toxic,
        (min_z / _z_score(np.array([1, 0]), totals)) ** 2,
    )
    candidates_df = forms_df.where(
        (col("toxic") >= min_count)
        & (col("toxic") / totals_row.toxic > col("clean") / totals_row.clean)
    )
    form_counts = {form: np.array(counts) for form, *counts in candidates_df.collect()}

    def compute_log_odds(counts: np.ndarray) -> float:
        return float(
            np.subtract(*np.log(counts / totals * totals.sum() + prior_weight))
        )

    def should_pool_with_stem(form: str, stem: str) -> bool:
        """Return whether the stem is toxic without this form, and the form is not significantly more toxic than it."""
        return stem in form_counts and _z_score(
            form_counts[stem] - form_counts[form], totals
        ) > min_z >= _z_score(form_counts[form], form_counts[stem])

    log_odds_by_form, covered_counts = {}, Counter()
    for form in sorted(
        form_counts, key=lambda form: (form.endswith(STEM_WILDCARD), -len(form))
    ):
        counts = form_counts[form] - covered_counts[form]
        shrunk_log_odds = compute_log_odds(counts) * (
            1 - (min_z / max(min_z, _z_score(counts, totals))) ** 2
        )
        if shrunk_log_odds >= _MIN_LOG_ODDS and not any(
            should_pool_with_stem(form, stem) for stem in get_stems(form)
        ):
            log_odds_by_form[form] = shrunk_log_odds
            for stem in (*get_stems(form), STEM_WILDCARD):
                covered_counts[stem] = covered_counts[stem] + counts
    return Lexicon(
        log_odds_by_form, compute_log_odds(totals - covered_counts[STEM_WILDCARD])
    )


def _z_score(counts: np.ndarray, background: np.ndarray) -> float:
    """Return the signed root deviance of (toxic, clean) counts against `background`. Positive means more toxic."""
    expected = counts.sum() / background.sum() * background
    deviance = 2 * sum(
        n * math.log(n / mean)
        for n, mean in zip(counts.tolist(), expected.tolist())
        if n
    )
    return math.copysign(math.sqrt(abs(deviance)), counts[0] - expected[0])


def _fit_extreme_value_distribution(clean_df: DataFrame) -> tuple[float, float]:
    """Estimate the per-word segment rate and the score decay rate in clean texts, with a prior of one segment.

    Decay is capped at 1, the rate for true log-odds. Many weak segments give a steeper fit that is unreliable in the
    tail.
    """
    doc_score = aggregate("passages.log_odds", lit(0.0), lambda acc, score: acc + score)
    sums = (
        zeroifnull(F.sum(value))
        for value in (col("n_words"), size("passages"), doc_score.cast("decimal(28,6)"))
    )
    n_words, n_segments, total_score = clean_df.agg(*sums).first()
    return (n_segments + 1) / (n_words + 1), min(
        1.0, (n_segments + 1) / (float(total_score) + 1)
    )


def _calibrate_model(model: ToxicityModel, scanned_df: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on a histogram of the evidence, which has at most a few thousand bins."""
    histogram_df = scanned_df.groupBy(F.round(model.evidence(), _EVIDENCE_DIGITS)).agg(
        count("*"), count_if("toxic")
    )
    evidence, n_texts, n_toxic = (
        np.array(sorted(histogram_df.collect()), float).reshape(-1, 3).T
    )
    features = np.column_stack([np.ones_like(evidence), evidence])
    weights = prior = np.array([model.intercept, model.slope])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (n_toxic - n_texts * probs) - _LINK_PRIOR_WEIGHT * (
            weights - prior
        )
        neg_hessian = (
            features.T * n_texts * probs * (1 - probs)
        ) @ features + _LINK_PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(neg_hessian, gradient)
        weights = weights + step / max(1.0, np.abs(step).max())
    intercept, slope = weights.tolist() if weights[1] > 0 else prior.tolist()
    # Cap the intercept so that a score above 0.5 requires a significant passage, even with few training examples.
    return replace(
        model,
        intercept=min(intercept, -slope * math.log1p(-math.log(SIGNIFICANCE))),
        slope=slope,
    )
