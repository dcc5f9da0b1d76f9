"""Helpers for adding result columns to documents with arbitrary extra columns and possibly null or duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from tallymill.functions.text import quoted
from tallymill.operators.joins import lookup_join
from tallymill.operators.staging import Sized


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty(name: str = "text") -> Column:
    """Return a column cast to string, with nulls replaced by the empty string."""
    return coalesce(col(quoted(name)).cast("string"), lit(""))


def utf8(name: str = "text") -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty(name).cast("binary")


def text_hash() -> Column:
    """Return a hash of `text`, used to distinguish different texts that share an id."""
    return xxhash64(text_or_empty()).alias("text_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name = f"_{name}"
    return name


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, using `explode` so later filters do not recompute it."""
    name = unique_column_name(df, "_fields")
    nested = df.select("*", explode(array(struct_col)).alias(name))
    return nested.withColumns(
        {field: col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def join_results(
    df: DataFrame, join_key: Column, results: Sized, output_col: str
) -> DataFrame:
    """Left join `results` on `join_key`, adding its `value` as `output_col`. Null fields in a struct key match."""
    wrapped = df.select(struct("*").alias("row"), join_key.alias("key"))
    return lookup_join(wrapped, results, ["key"], "left").select(
        "row.*", col("value").alias(output_col)
    )
