"""Queries that run each operator on its full table and return counts and digests for comparison between runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tallymill.llm import packing, secret_scan, toxicity_training
from tallymill.llm.bpe import coding
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.license_scan import scan_licenses
from tallymill.llm.near_duplicates import cluster_near_duplicates
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.llm.passages import remove_repeated_passages
from tallymill.llm.simhash import to_hex
from tallymill.llm.warc.reader import read_archives
from tallymill.llm.warc.writer import write_archives
from tallymill.sources.scratch import new_scratch_path
from tallymill.sources.tables import read_table, table_path

SEPARATOR_ID = 1
TOXICITY_THRESHOLD = 0.5


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. 20% are held out for evaluation."""
    return spark.read.parquet(table_path(data_dir, "labels")).where(~_is_held_out())


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 20 == 0), k=20)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known kind, a digest of those spans, and the spans of all secrets.

    For known kinds the span covers the full match, so an assignment's span includes both the name and the value.
    """

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return secret_scan.find_secrets(
        _read_documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions and labels of each document's explicit license mentions, and all licenses named or quoted."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), archive_dir)
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed by passage deduplication and a digest of the remaining words."""
    deduped = remove_repeated_passages(_read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and its connected component of near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).withColumn(
        "fingerprint", to_hex(col("fingerprint"))
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return coding.round_trip(
        _read_documents(spark, data_dir), Vocabulary.load()
    ).select(
        "doc_id",
        coding.count_tokens(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, from a model trained without held-out labels."""
    docs = _read_documents(spark, data_dir)
    scored = toxicity_training.train(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), Vocabulary.load(), SEPARATOR_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
