"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def evaluate_once(df: DataFrame, output_col: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many downstream filters reference it.

    Predicate pushdown inlines a projected expression into every filter condition, which would parse each line several
    times. Wrapping the expression in a generator prevents this, because Spark cannot push those filters below it.
    """
    return df.select("*", explode(array(expression)).alias(output_col))
