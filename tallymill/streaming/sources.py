"""Streaming sources. They have the same schemas as their batch counterparts, so both share one parser."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from tallymill import settings
from tallymill.sources.lines import file_name
from tallymill.sources.tables import (
    MESSAGE_SCHEMA,
    has_low_scan_parallelism,
    read_table,
    table_path,
)

_KAFKA_SCHEME = "kafka://"
_BATCH_BYTES_PER_CORE = 256 * 2**20
_MAX_FILE_AGE = "36500d"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a file stream reader that processes a backlog in micro-batches sized to the cluster.

    `maxFileAge` is raised because by default Spark silently skips a late file over a week older than the newest one.
    """
    batch_bytes = settings.get_parallelism(spark) * _BATCH_BYTES_PER_CORE
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream `file_name` and `line` from plain or compressed text files arriving in `path` or its subdirectories."""
    text_df = file_stream_reader(spark).text(path, recursiveFileLookup=True)
    return text_df.select(file_name(spark, path), col("value").alias("line"))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a Parquet table as a file stream. See `read_table` for `spread`."""
    static_df = read_table(spark, data_dir, name)
    # The file source accepts a directory or a glob but not a single file, so pass the name as a glob.
    stream_df = (
        file_stream_reader(spark)
        .schema(static_df.schema)
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )
    if spread and has_low_scan_parallelism(static_df, table_path(data_dir, name)):
        return stream_df.repartition(settings.get_parallelism(spark))
    return stream_df


def stream_messages(spark: SparkSession, source: str) -> DataFrame:
    """Stream messages from `kafka://host:port[,host:port]/topic`, or from a directory of incoming Parquet captures.

    Kafka requires Spark's `spark-sql-kafka` package on the classpath.
    """
    if source.startswith(_KAFKA_SCHEME):
        return normalize_kafka_records(
            spark.readStream.load(format="kafka", **build_kafka_options(source))
        )
    return file_stream_reader(spark).schema(MESSAGE_SCHEMA).parquet(source)


def build_kafka_options(source: str) -> dict[str, str]:
    """Parse a `kafka://` URL into Kafka connector options."""
    servers, _, topic = source.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise ValueError(f"Expected kafka://host:port/topic, got {source!r}.")
    return {"kafka.bootstrap.servers": servers, "subscribe": topic}


def normalize_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to `MESSAGE_SCHEMA`, the schema of captured messages."""
    return kafka_df.select(
        col("partition").cast("bigint").alias("topic_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("value").alias("payload"),
    )
