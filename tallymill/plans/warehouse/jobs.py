"""Jobs that run SQL over a folder of Parquet tables or maintain a keyed table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.access_logs.loading import log_table
from tallymill.plans.colours.spaces import register_functions
from tallymill.plans.comments.stores import latest_comments_table, running_totals_table
from tallymill.plans.points.streams import messages_table
from tallymill.plans.warehouse.views import register_views
from tallymill.plans.weather.corrections import observations_table
from tallymill.sources import sinks
from tallymill.sources.keyed_table import KeyedTable, resolve_table_location

_TABLE_FACTORIES = {
    "comments": latest_comments_table,
    "totals": running_totals_table,
    "observations": observations_table,
    "logs": log_table,
    "messages": messages_table,
}


def _open_keyed_table(spark: SparkSession, kind: str, table: str) -> KeyedTable:
    if kind not in _TABLE_FACTORIES:
        raise ValueError(
            f"Unknown kind of table {kind!r}; choose one of {', '.join(_TABLE_FACTORIES)}."
        )
    keyed_table = _TABLE_FACTORIES[kind](spark, resolve_table_location(spark, table))
    keyed_table.require_own_columns()
    return keyed_table


def sql(
    spark: SparkSession,
    tables: str,
    statement: str,
    keyed: str = "",
    output: str = "",
    form: str = "csv",
) -> DataFrame | None:
    """Run Spark SQL over a folder's tables, their typed views and keyed tables given as 'name=kind:table,...'."""
    register_views(spark, tables)
    register_functions(spark)
    for entry in filter(None, keyed.split(",")):
        view_name, _, table_spec = entry.partition("=")
        kind, _, table = table_spec.partition(":")
        _open_keyed_table(spark, kind, table).read().createOrReplaceTempView(view_name)
    result = spark.sql(statement)
    return sinks.write_as(result, output, form) if output else result


def folders(spark: SparkSession, kind: str, table: str) -> str:
    """List the Parquet folders of a keyed table, for other tools to read in place. Compact a comments table first."""
    return "\n".join(_open_keyed_table(spark, kind, table).folders())


def export(
    spark: SparkSession, kind: str, table: str, output: str, form: str = "parquet"
) -> None:
    """Export the current rows of a keyed table (comments, totals, observations, logs or messages)."""
    sinks.write_as(_open_keyed_table(spark, kind, table).read(), output, form)


def compact(spark: SparkSession, kind: str, table: str) -> str:
    """Compact the small files left in a keyed table by incremental loads, and list its obsolete folders."""
    keyed_table = _open_keyed_table(spark, kind, table)
    keyed_table.compact()
    return "\n".join(keyed_table.obsolete_folders())


JOBS = (sql, folders, export, compact)
