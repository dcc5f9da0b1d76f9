"""Parquet tables stored in one data directory, each as a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tallymill import settings
from tallymill.functions.text import quoted
from tallymill.sources import filesystem

LINE_SCHEMA = "file_name string, line string"
MESSAGE_SCHEMA = (
    "topic_partition bigint, msg_offset bigint, msg_time timestamp, payload binary"
)
READING_SCHEMA = "station string, obs_date date, latitude float, longitude float, elevation float, tmax float"
ANSWER_SCHEMA = "r int, g int, b int, word string, confidence string"

# The columns that the queries use. Explicit schemas avoid a schema inference job.
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "comment_lines": LINE_SCHEMA,
    "pageview_lines": LINE_SCHEMA,
    "observation_lines": LINE_SCHEMA,
    "access_log_lines": LINE_SCHEMA,
    "link_lines": LINE_SCHEMA,
    "xy_messages": MESSAGE_SCHEMA,
    "tmax_readings": f"{READING_SCHEMA}, folder string",
    "colour_words": ANSWER_SCHEMA,
    "purchases": "purchid bigint, custid bigint, pmid bigint, amenid bigint, pdate date, amount decimal(10,2)",
    "cardholders": "custid bigint, province string, postalcode string",
    "payment_methods": "custid bigint, pmid bigint, mtype string",
    "amenities": "amenid bigint, amenity string, tags string, pcprefix string",
}

_MIN_REPARTITION_BYTES = 2**20
# By default Spark's input splits are between 4 and 128 MB.
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_SPLIT_BYTES = 128 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of the named table."""
    return f"{data_dir}/{name}.parquet"


def sql_table_identifier(data_dir: str, name: str) -> str:
    """Return the table's identifier for use in SQL, such as in a view definition."""
    return f"parquet.{quoted(table_path(data_dir, name))}"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. Set `spread` before expensive per-row work; it repartitions only if scan parallelism is low."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if spread and has_low_scan_parallelism(df, table_path(data_dir, name)):
        return df.repartition(settings.get_parallelism(spark))
    return df


def has_low_scan_parallelism(df: DataFrame, path: str) -> bool:
    """Return whether the table has so few row groups that a scan uses at most half of the cores."""
    spark = df.sparkSession
    half_cores = settings.get_parallelism(spark) // 2
    if len(df.inputFiles()) > half_cores:
        return False
    size = filesystem.size_in_bytes(spark, path)
    if (
        not _MIN_REPARTITION_BYTES
        <= size
        <= settings.get_parallelism(spark) * _MAX_SPLIT_BYTES
    ):
        return False
    return (
        size <= half_cores * _MIN_SPLIT_BYTES
        or df.select(spark_partition_id()).distinct().count() <= half_cores
    )
