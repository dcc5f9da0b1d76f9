"""Loading and splitting of survey answers, each an RGB colour and the name a respondent gave it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    map_from_arrays,
    stack,
    try_element_at,
)

from tallymill.functions.holdout import TRAIN, VALIDATION, count_held_out_copies
from tallymill.operators.copies import COPIES, count_copies
from tallymill.operators.running import number_rows
from tallymill.operators.staging import stage
from tallymill.plans.colours.spaces import MAX_CHANNEL_VALUE, RGB
from tallymill.sources.tables import ANSWER_SCHEMA

# The eleven basic colour names, mapped to their hex display colours.
PALETTE = {
    "red": "FF0000",
    "orange": "FF7200",
    "yellow": "FFFF00",
    "green": "00E600",
    "blue": "0000FF",
    "purple": "BB00BB",
    "brown": "753C00",
    "pink": "FFBBBB",
    "black": "000000",
    "grey": "969696",
    "white": "FFFFFF",
}


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """Read answers from CSV files, dropping rows that lack three integer channels or a colour name."""
    return spark.read.csv(path, ANSWER_SCHEMA, recursiveFileLookup=True).dropna(
        subset=[*RGB, "word"]
    )


def get_display_colour(colour_name: Column) -> Column:
    """Look up the hex display colour for a name, returning null if it is not in the palette."""
    palette = map_from_arrays(lit(list(PALETTE)), lit(list(PALETTE.values())))
    return try_element_at(palette, colour_name)


def build_label_index(answers: DataFrame) -> DataFrame:
    """Assign each distinct `word` a `label` in descending word order, with its count `n` and any `display` colour."""
    indexed_df = number_rows(
        answers.groupBy("word").agg(count("*").alias("n")), [desc("word")], "label"
    )
    return indexed_df.select(
        "word",
        col("label").cast("int"),
        "n",
        get_display_colour(col("word")).alias("display"),
    )


@dataclass(frozen=True)
class SplitAnswers:
    """A train/validation split, stored as distinct (`r`, `g`, `b`, `word`, `subset`) rows with a `copies` count.

    Colours and names have finite cardinality, so the table size is bounded regardless of the number of answers.
    """

    counted: DataFrame

    @classmethod
    def of(cls, answers: DataFrame) -> "SplitAnswers":
        """Keep answers with in-range channels and a palette name, and deterministically hold out 25% for validation."""
        in_range = (least(*RGB) >= 0) & (greatest(*RGB) <= MAX_CHANNEL_VALUE)
        valid_df = (
            answers.select(*RGB, "word")
            .dropna()
            .where(in_range & col("word").isin(*PALETTE))
        )
        n_validation = count_held_out_copies(col(COPIES), *RGB, "word")
        split_counts = stack(
            lit(2),
            lit(TRAIN),
            col(COPIES) - n_validation,
            lit(VALIDATION),
            n_validation,
        )
        split_df = count_copies(valid_df).select(
            *RGB, "word", split_counts.alias("subset", COPIES)
        )
        return cls(stage(split_df.where(col(COPIES) > 0)).frame)

    @property
    def train(self) -> DataFrame:
        """The training set, about 75% of the valid answers."""
        return self.counted.where(col("subset") == TRAIN)
