"""Detect toxic passages as maximal-scoring segments of word log-odds, and use them to score documents.

In a clean text of n words, the expected number of segments scoring at least s is about `rate * n * exp(-decay * s)`,
so the maximum score follows an extreme value distribution (Karlin and Altschul, 1990). This gives each segment a
p-value adjusted for document length: a single insult is more significant in a tweet than in a book, but a toxic page
is not diluted by the rest of the book.
"""

import json
import math
import re
from dataclasses import asdict, dataclass, field
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    transform,
    when,
)

from tallymill.llm.batches import make_arrow_udf
from tallymill.llm.frames import add_struct_fields, utf8
from tallymill.llm.segments import maximal_segments
from tallymill.sources import filesystem

SIGNIFICANCE = 0.01
STEM_LENGTHS = range(3, 9)
STEM_WILDCARD = "*"

_WORD = re.compile(r"\w+")
_SCAN_SCHEMA = (
    "n_words bigint, passages array<struct<start int, end int, log_odds double>>"
)
_SURPRISAL_THRESHOLD = -math.log(SIGNIFICANCE)
# Above this surprisal, the p-value equals the expected segment count in double precision.
_SURPRISAL_PRECISION_LIMIT = 40


def extract_words(text: str) -> list[str]:
    """Tokenize text into lowercase runs of letters, digits and underscores."""
    return list(map(str.lower, _WORD.findall(text)))


def get_stems(form: str) -> list[str]:
    """Return the prefix stems of a word or longer stem, longest first. Stems end in a wildcard, e.g. `insult*`."""
    base = form.removesuffix(STEM_WILDCARD)
    stems = (
        base[:length] + STEM_WILDCARD
        for length in reversed(STEM_LENGTHS)
        if length <= len(base)
    )
    return [stem for stem in stems if stem != form]


@dataclass(frozen=True)
class Lexicon:
    """Toxic-versus-clean log-odds for words and stems that indicate toxicity, with a default for all other words.

    An unlisted word falls back to its longest listed stem, which covers inflections not seen in training.
    """

    log_odds: dict[str, float] = field(default_factory=dict)
    other: float = -1.0

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `n_words` and `passages`, an array of all maximal segments with their code point offsets."""
        prefixes = {form[: STEM_LENGTHS.start] for form in self.log_odds}
        return add_struct_fields(
            docs,
            make_arrow_udf(
                partial(_find_toxic_segments, self.log_odds, prefixes, self.other),
                _SCAN_SCHEMA,
            )(utf8()),
        )


def _find_toxic_segments(
    log_odds: dict[str, float], beginnings: set[str], other: float, content: bytes
) -> tuple[int, list]:
    text = content.decode(errors="replace")
    min_stem_length = STEM_LENGTHS.start
    words = extract_words(text)
    score_by_word = {
        word: next(
            (log_odds[form] for form in (word, *get_stems(word)) if form in log_odds),
            other,
        )
        for word in set(words)
        if word[:min_stem_length] in beginnings
    }
    scores = np.fromiter(map(score_by_word.get, words, repeat(other)), float)
    segments = maximal_segments(scores)
    word_spans = [match.span() for match in _WORD.finditer(text)] if segments else []
    return len(scores), [
        (word_spans[start][0], word_spans[end - 1][1], total)
        for start, end, total in segments
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the extreme value distribution of its segment scores in clean text, and a logistic calibration.

    The defaults describe an untrained model: nothing is toxic, and a p-value near 0.001 would score 0.5.
    """

    lexicon: Lexicon = Lexicon()
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = -6.0
    slope: float = 3.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model from a JSON file written by `save`."""
        params = json.loads(filesystem.read_text(spark, path))
        return cls(Lexicon(**params.pop("lexicon")), **params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new, human-readable JSON file so that the lexicon can be reviewed."""
        if filesystem.exists(spark, path):
            raise FileExistsError(f"{path} exists; choose another path.")
        filesystem.write_text(
            spark,
            path,
            json.dumps(asdict(self), ensure_ascii=False, indent=1, sort_keys=True),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `toxicity` score from 0 to 1, `n_words`, and the statistically significant `passages`.

        Each passage has `start` and `end` code point offsets, `log_odds` and `p_value`. Results depend only on the
        row's full `text`, so duplicate rows score identically. Null and empty texts have no passages and get the
        minimum score, like any text with no lexicon match. Ties go to the shorter passage. Other columns are
        preserved, but those named like an output column are replaced. Empty input returns no rows.
        """

        def with_p_value(passage: Column) -> Column:
            return passage.withField("p_value", exp(-self._surprise(passage)))

        significant = F.filter(
            "passages", lambda passage: self._surprise(passage) >= _SURPRISAL_THRESHOLD
        )
        toxicity = 1 / (1 + exp(-(self.intercept + self.slope * self.evidence())))
        scanned_df = self.lexicon.scan(docs)
        return scanned_df.withColumns(
            {"passages": transform(significant, with_p_value), "toxicity": toxicity}
        )

    def evidence(self) -> Column:
        """For scanned rows, return log1p of the top segment's surprisal plus the others' excess over the threshold."""
        surprisals = transform("passages", lambda passage: self._surprise(passage))
        capped_max = least(
            coalesce(array_max(surprisals), lit(0.0)), lit(_SURPRISAL_THRESHOLD)
        )
        total = aggregate(
            surprisals,
            capped_max,
            lambda acc, x: acc + greatest(x - _SURPRISAL_THRESHOLD, lit(0)),
        )
        return log1p(total)

    def _surprise(self, passage: Column) -> Column:
        """Return the negative log probability that clean text of this length has a segment scoring at least as high."""
        neg_log_e_value = self.decay * passage["log_odds"] - log(
            self.rate * col("n_words")
        )
        return when(
            neg_log_e_value > _SURPRISAL_PRECISION_LIMIT, neg_log_e_value
        ).otherwise(-log(-expm1(-exp(-neg_log_e_value))))
