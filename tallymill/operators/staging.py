"""Staging of intermediate DataFrames with size statistics.

Staging materializes a DataFrame in shared scratch storage. This truncates its lineage, allows reuse without
recomputation, tolerates executor loss, and collects size metrics during the write.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallymill import settings
from tallymill.functions.text import quoted
from tallymill.sources.scratch import new_scratch_path

_ROW_BYTES = 16
_FIELD_BYTES = 8


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and uncompressed size."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.n_bytes <= settings.broadcast_bytes(self.frame.sparkSession)

    def hinted(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def select(self, *columns: Column | str) -> "Sized":
        """Select or rename columns, preserving the size bounds."""
        return Sized(self.frame.select(*columns), self.n_rows, self.n_bytes)

    def where(self, condition: Column) -> "Sized":
        """Filter rows, preserving the size bounds."""
        return Sized(self.frame.where(condition), self.n_rows, self.n_bytes)

    def union(self, other: "Sized") -> "Sized":
        """Union with `other` by column name and sum the size bounds."""
        return Sized(
            self.frame.unionByName(other.frame),
            self.n_rows + other.n_rows,
            self.n_bytes + other.n_bytes,
        )

    def summary(self, aggregated_df: DataFrame) -> "Sized":
        """Bound the size of a numeric aggregation of this DataFrame, staging it only if too large to broadcast."""
        estimate = Sized(
            aggregated_df,
            self.n_rows,
            self.n_bytes + self.n_rows * _FIELD_BYTES * len(aggregated_df.columns),
        )
        return estimate if estimate.fits_broadcast else stage(aggregated_df)


def as_dataframe(rows: DataFrame | Sized) -> DataFrame:
    """Return the underlying DataFrame, for operators that accept either a DataFrame or a `Sized`."""
    return rows.frame if isinstance(rows, Sized) else rows


def measure(rows: DataFrame) -> Sized:
    """Measure a DataFrame without staging it. Use for inputs that are cheap to rescan, such as dimension tables."""
    observation = Observation()
    rows.observe(observation, *_size_metrics(rows, "all", "true")).write.format(
        "noop"
    ).mode("append").save()
    return _sized_from_metrics(rows, observation.get, "all")


def store(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a new scratch table and read it back, without collecting size metrics."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, path: str | None = None) -> Sized:
    """Write a DataFrame to `path` or a new scratch table, and read it back with its measured size."""
    staged_df, observed_metrics = _store_with_metrics(
        rows, path, _size_metrics(rows, "all", "true")
    )
    return _sized_from_metrics(staged_df, observed_metrics, "all")


def stage_split(
    rows: DataFrame, flag: str, path: str | None = None
) -> tuple[Sized, Sized]:
    """Stage a DataFrame and split it on the boolean column `flag`, returning (true rows, false rows)."""
    conditions = {"flagged": quoted(flag), "others": f"NOT {quoted(flag)}"}
    metrics = [
        metric
        for prefix, condition in conditions.items()
        for metric in _size_metrics(rows, prefix, condition)
    ]
    staged_df, observed_metrics = _store_with_metrics(rows, path, metrics)
    flagged, unflagged = (
        _sized_from_metrics(staged_df.where(condition), observed_metrics, prefix)
        for prefix, condition in conditions.items()
    )
    return flagged, unflagged


def _store_with_metrics(
    rows: DataFrame, path: str | None, metrics: list[Column]
) -> tuple[DataFrame, dict]:
    spark = rows.sparkSession
    observation = Observation()
    path = path or new_scratch_path(spark, "stage")
    rows.observe(observation, *metrics).write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def _size_metrics(rows: DataFrame, prefix: str, condition: str) -> list[Column]:
    size_exprs = [str(_ROW_BYTES + _FIELD_BYTES * len(rows.columns))]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"ifnull(octet_length({quoted(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"ifnull(octet_length(to_json({quoted(field.name)})), 0)")
    return [
        expr(f"count_if({condition}) AS {prefix}_rows"),
        expr(f"sum(if({condition}, {' + '.join(size_exprs)}, 0)) AS {prefix}_bytes"),
    ]


def _sized_from_metrics(df: DataFrame, observed_metrics: dict, prefix: str) -> Sized:
    return Sized(
        df, observed_metrics[f"{prefix}_rows"], observed_metrics[f"{prefix}_bytes"] or 0
    )
