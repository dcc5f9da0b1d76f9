"""Jobs that prepare a training corpus. Inputs and outputs are Parquet, except for WARC archives."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import size

from tallymill.llm import (
    fingerprints,
    license_scan,
    near_duplicates,
    packing,
    secret_scan,
    toxicity_training,
)
from tallymill.llm.bpe import coding
from tallymill.llm.bpe.vocabulary import Vocabulary
from tallymill.llm.neighbours import VectorIndex, nearest_neighbours
from tallymill.llm.passages import remove_repeated_passages
from tallymill.llm.toxicity import ToxicityModel
from tallymill.llm.warc.reader import read_archives
from tallymill.llm.warc.writer import write_archives
from tallymill.sources.sinks import write_table


def archive(
    spark: SparkSession, source: str, output: str, min_revisit_bytes: int = 0
) -> str:
    """Write pages (page_id, url, html) to WARC files, deduplicating payloads."""
    return f"Wrote {write_archives(spark.read.parquet(source), output, min_revisit_bytes)} records to {output}."


def unarchive(
    spark: SparkSession, source: str, output: str, skip_damaged: bool = False
) -> None:
    """Extract records from gzipped WARC files into a table."""
    write_table(read_archives(spark, source, skip_damaged=skip_damaged), output)


def train_toxicity(
    spark: SparkSession,
    source: str,
    labels: str,
    model: str,
    max_examples: int = 1_000_000,
) -> str:
    """Train and save a toxicity model from documents and labels (doc_id, toxic); max-examples 0 means no limit."""
    docs = spark.read.parquet(source)
    labels_df = spark.read.parquet(labels)
    fitted = toxicity_training.train(docs, labels_df, max_examples=max_examples or None)
    fitted.save(spark, model)
    return f"Saved {len(fitted.lexicon.log_odds)} marked words and stems to {model}."


def score_toxicity(spark: SparkSession, source: str, model: str, output: str) -> None:
    """Write documents with their toxicity scores and toxic passages."""
    write_table(
        ToxicityModel.load(spark, model).score(spark.read.parquet(source)), output
    )


def fingerprint(spark: SparkSession, source: str, output: str, radius: int = 3) -> None:
    """Write each document's fingerprint and the number of other documents within the Hamming radius."""
    hashed = fingerprints.add_fingerprints(spark.read.parquet(source)).select(
        "doc_id", "fingerprint"
    )
    write_table(fingerprints.count_near_duplicates(hashed, radius), output)


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 3,
    max_distance: int = 3,
) -> None:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    write_table(
        near_duplicates.drop_near_duplicates(
            spark.read.parquet(source), shingle_words, max_distance
        ),
        output,
    )


def cut_passages(
    spark: SparkSession, source: str, output: str, window_words: int = 50
) -> None:
    """Write documents after removing passages that already appear in earlier documents."""
    write_table(
        remove_repeated_passages(spark.read.parquet(source), window_words), output
    )


def mask_secrets(
    spark: SparkSession,
    source: str,
    output: str,
    mask: str = "[SECRET]",
    rate: float = 0.05,
) -> None:
    """Write documents with secrets redacted; the rate bounds false discoveries among random tokens."""
    write_table(
        secret_scan.redact_secrets(spark.read.parquet(source), mask, rate), output
    )


def scan_licenses(
    spark: SparkSession, source: str, output: str, threshold: float = 0.8
) -> None:
    """Write license labels and match positions for documents that mention or quote a license."""
    scanned = license_scan.scan_licenses(
        spark.read.parquet(source), threshold=threshold
    )
    write_table(scanned.where(size("labels") > 0), output)


def encode(spark: SparkSession, source: str, output: str, tokenizer: str = "") -> None:
    """Write documents with their text replaced by token ids."""
    write_table(
        coding.encode(spark.read.parquet(source), Vocabulary.load(tokenizer)).drop(
            "text"
        ),
        output,
    )


def decode(spark: SparkSession, source: str, output: str, tokenizer: str = "") -> None:
    """Write rows with their token ids replaced by the decoded text."""
    write_table(
        coding.decode(spark.read.parquet(source), Vocabulary.load(tokenizer)).drop(
            "token_ids"
        ),
        output,
    )


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    separator_id: int,
    capacity: int = 2048,
    tokenizer: str = "",
) -> None:
    """Pack documents into training sequences, using the separator as the end-of-document and padding token."""
    chunks = packing.pack_documents(
        spark.read.parquet(source), Vocabulary.load(tokenizer), separator_id, capacity
    )
    write_table(packing.assemble_sequences(chunks, separator_id, capacity), output)


def neighbours(
    spark: SparkSession, source: str, queries: str, output: str, count: int = 20
) -> None:
    """Write each query's nearest neighbours by inner product; both tables need vec_id and embedding columns."""
    write_table(
        nearest_neighbours(
            spark.read.parquet(source), spark.read.parquet(queries), count
        ),
        output,
    )


def index_vectors(
    spark: SparkSession, source: str, output: str, confidence: float = 0.98
) -> None:
    """Build and save a reusable vector index from a table with vec_id and embedding columns."""
    if (
        index := VectorIndex.build(spark.read.parquet(source), confidence=confidence)
    ) is None:
        raise ValueError(f"{source} holds no usable vector.")
    index.save(output)


def search_index(
    spark: SparkSession, source: str, index: str, output: str, count: int = 20
) -> None:
    """Search a saved index and write the nearest neighbours by inner product for each query in the source."""
    write_table(
        VectorIndex.load(spark, index).search(spark.read.parquet(source), count), output
    )


JOBS = (
    archive,
    unarchive,
    train_toxicity,
    score_toxicity,
    fingerprint,
    drop_near_duplicates,
    cut_passages,
    mask_secrets,
    scan_licenses,
    encode,
    decode,
    pack,
    neighbours,
    index_vectors,
    search_index,
)
