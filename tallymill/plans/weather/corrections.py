"""The table of current observations, where records from later files supersede earlier ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tallymill.plans.weather.records import validate_observations
from tallymill.sources.keyed_table import KeyedTable
from tallymill.sources.quarantine import select_accepted

_MERGE_KEY = ("station", "obs_date", "observation")
# Files are named by date, so the greatest file name is the latest version. The other columns break ties within a file.
_VERSION_ORDER_COLUMNS = ("file_name", "obs_value", "qflag")


def observations_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table keyed by station, date and observation, partitioned by month to avoid rewriting old months."""
    schema = "station string, obs_date date, observation string, obs_value int, qflag string, file_name string"
    return KeyedTable(
        spark,
        path,
        schema,
        _MERGE_KEY,
        trunc("obs_date", "month"),
        _VERSION_ORDER_COLUMNS,
    )


def upsert_observations(lines: DataFrame, table: KeyedTable) -> None:
    """Upsert the valid observation lines into the table. Loads are idempotent and order-independent."""
    table.merge(
        select_accepted(validate_observations(lines)).select(
            *_MERGE_KEY, *_VERSION_ORDER_COLUMNS
        )
    )
