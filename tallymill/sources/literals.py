"""DataFrames of literal values, such as job parameters. They are built in the JVM, so they start no Python workers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType


def _fields(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in _fields(schema)
    ]
    return spark.range(1).select(*null_columns).where(lit(False))


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small number of tuples."""
    fields = _fields(schema)
    structs = [
        struct(
            *(
                lit(value).cast(field.dataType).alias(field.name)
                for value, field in zip(row, fields)
            )
        )
        for row in rows
    ]
    return (
        spark.range(0, 1, 1, 1).select(inline(array(*structs)))
        if structs
        else empty_frame(spark, fields)
    )
