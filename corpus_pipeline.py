"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the table directory. All stages but the last preserve
the input columns, updating `n_chars` where the text changed. Null and empty texts, duplicate rows and ties are handled
as documented by each stage's operator. Empty input produces empty output.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, size, struct, when

from tallymill import cli, settings
from tallymill.functions.text import quoted
from tallymill.llm import (
    near_duplicates,
    packing,
    passages,
    secret_scan,
    toxicity_training,
)
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.queries import SEPARATOR_ID, TOXICITY_THRESHOLD, training_labels
from tallymill.llm.stage_log import StageLog
from tallymill.operators.staging import store
from tallymill.sources.literals import literal_frame
from tallymill.sources.scratch import ScratchScope
from tallymill.sources.tables import has_low_scan_parallelism, read_table, table_path


def _apply_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator that filters rows or rewrites `text`, without letting it overwrite other input columns."""
    result = operator(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))
    )
    return result.select("others.*", "text").select(
        *(col(quoted(name)) for name in docs.columns)
    )


def _update_char_counts(docs: DataFrame, is_changed: Column) -> DataFrame:
    if "n_chars" not in docs.schema["others"].dataType.names:
        return docs
    length = F.length("text").cast(docs.schema["others"].dataType["n_chars"].dataType)
    n_chars = when(is_changed, length).otherwise(col("others.n_chars"))
    return docs.withColumn("others", col("others").withField("n_chars", n_chars))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in `sf_dir` and drop the rows of `docs` predicted to be toxic."""
    model = toxicity_training.train(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return _apply_operator(
        docs, lambda df: model.score(df).where(col("toxicity") < TOXICITY_THRESHOLD)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (3-word shingle fingerprints, Hamming distance <= 3)."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words seen in an earlier document, and drop documents that lose all their words."""

    def remove_passages(df: DataFrame) -> DataFrame:
        result = passages.remove_repeated_passages(df, window_words=50)
        is_changed = col("n_removed") > 0
        return _update_char_counts(
            result.where(~is_changed | (col("n_removed") < col("n_words"))), is_changed
        )

    return _apply_operator(docs, remove_passages)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and other high-entropy tokens, preserving the surrounding text."""
    return _apply_operator(
        docs,
        lambda df: _update_char_counts(
            secret_scan.redact_secrets(df), size("secrets") > 0
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2,048-token sequences, with a checksum for each document segment."""
    return packing.pack_documents(docs, Vocabulary.load(), SEPARATOR_ID).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    path = table_path(sf_dir, "documents")
    docs = spark.read.parquet(path)
    return (
        docs.repartition(settings.get_parallelism(spark))
        if has_low_scan_parallelism(docs, path)
        else docs
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialised in the shared scratch directory and released once the next stage's is written.
    """
    docs = _read_documents(spark, sf_dir)
    previous_scope = None
    for _, apply_stage in STAGES:
        with ScratchScope(spark) as scope:
            docs = store(apply_stage(spark, docs, sf_dir))
        if previous_scope:
            previous_scope.release()
        previous_scope = scope
    return docs


def build(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Process a directory of documents and labels, checkpointing each stage and resuming after the last completed one."""
    log = StageLog.open(
        spark, output, [table_path(source, name) for name in ("documents", "labels")]
    )
    docs, report = _read_documents(spark, source), []
    for name, apply_stage in STAGES:
        report.append(log.finish(name, partial(apply_stage, spark, docs, source)))
        docs = spark.read.parquet(report[-1].path)
    return literal_frame(spark, report, "stage string, n_rows bigint, path string")


JOBS = (build,)

if __name__ == "__main__":
    cli.main(modules={"corpus": sys.modules[__name__]})
