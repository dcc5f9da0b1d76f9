"""Key-based upserts for DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.operators.ranking import max_row_per_key


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows, keeping one per key. An update wins unless the existing row is greater by `precedence`."""
    combined_df = target_df.withColumn("_is_update", lit(False)).unionByName(
        updates_df.withColumn("_is_update", lit(True))
    )
    return max_row_per_key(combined_df, keys, [*precedence, "_is_update"]).drop(
        "_is_update"
    )
