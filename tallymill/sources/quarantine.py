"""Splitting validated input into accepted rows and quarantined lines.

A *validated* DataFrame has one row per input line: `file_name`, `line`, the typed columns parsed from it, and a
rejection `reason`, which is null for valid lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallymill.sources.sinks import safe_overwrite_writer

_REJECTED_SCHEMA = "file_name string, line string, reason string"
_METADATA_COLUMNS = ("file_name", "line", "reason")


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the typed columns and source file of each valid line."""
    return validated.where(col("reason").isNull()).drop("line", "reason")


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their source file and rejection reason."""
    return validated.where(col("reason").isNotNull()).select(*_METADATA_COLUMNS)


def ingest(validated: DataFrame, path: str) -> DataFrame:
    """Write valid rows to `path/status=accepted` and invalid lines to `path/status=rejected`; return the valid rows.

    Both partitions are written in a single pass and commit, so together they always account for every input line.
    """
    is_valid = col("reason").isNull()
    with_status = validated.withColumns(
        {
            "line": when(~is_valid, col("line")),
            "status": when(is_valid, "accepted").otherwise("rejected"),
        }
    )
    safe_overwrite_writer(with_status, path).parquet(path, partitionBy="status")
    return _read_status_partition(
        validated.sparkSession,
        path,
        "accepted",
        validated.drop(*_METADATA_COLUMNS).schema,
    )


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that `ingest` quarantined under `path`."""
    return _read_status_partition(
        spark, path, "rejected", StructType.fromDDL(_REJECTED_SCHEMA)
    )


def _read_status_partition(
    spark: SparkSession, path: str, status: str, schema: StructType
) -> DataFrame:
    df = spark.read.schema(StructType(list(schema)).add("status", "string")).parquet(
        path
    )
    return df.where(col("status") == status).drop("status")
