"""Reading directories of plain or compressed text files as rows of `file_name` and `line`.

Raw feeds are read as lines and parsed with column expressions rather than by the CSV and JSON readers. This allows
malformed lines to be quarantined unchanged, and lets files, streams and tables of raw lines share one parser.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, replace, substr, url_decode, when

from tallymill import settings
from tallymill.sources import filesystem

_UNSPLITTABLE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst)$"
_MIN_REPARTITION_BYTES = 2**20


def file_name(spark: SparkSession, path: str) -> Column:
    """Return a column with each row's source file path, relative to the input directory `path`."""
    relative_path = substr(
        col("_metadata.file_path"), lit(len(filesystem.folder_uri(spark, path)) + 1)
    )
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return (
        when(relative_path.contains("%"), decoded_path)
        .otherwise(relative_path)
        .alias("file_name")
    )


def read_lines(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Recursively read the lines of every file at or under `path`.

    A compressed file is read by a single task. If one is large enough to cause a straggler, the lines are
    repartitioned across all cores after decompression and before parsing, unless `spread` is False.
    """
    raw = spark.read.text(path, recursiveFileLookup=True)
    lines = raw.select(file_name(spark, path), col("value").alias("line"))
    if spread and _has_outsized_file(spark, path):
        return lines.repartition(settings.get_shuffle_partitions(spark))
    return lines


def _has_outsized_file(spark: SparkSession, path: str) -> bool:
    """Return whether a large unsplittable file exceeds twice the input size per core. Reads only file metadata."""
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    unsplittable_size = when(col("path").rlike(_UNSPLITTABLE_PATTERN), col("length"))
    largest, total = files.agg(F.max(unsplittable_size), F.sum("length")).first()
    return largest is not None and largest > max(
        _MIN_REPARTITION_BYTES, 2 * total / settings.get_parallelism(spark)
    )
