"""File sinks. Every writer overwrites previous output and preserves a DataFrame's sort order across part files."""

import posixpath

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    format_string,
    ifnull,
    lit,
    to_json,
)

from tallymill.sources import filesystem

# Escape quotes by doubling them (RFC 4180) and disable the Spark CSV writer's default whitespace trimming.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Name prefixes of the entries Spark creates in a result or model directory, including after an incomplete write.
_RESULT_PREFIXES = ("part-", "status=", "_")
_MODEL_PREFIXES = ("metadata", "stages")


def _check_safe_to_overwrite(
    spark: SparkSession, path: str, allowed_prefixes: tuple[str, ...]
) -> None:
    """Raise if `path` contains anything but previous output, so a mistyped path cannot delete unrelated files."""
    for name in map(posixpath.basename, filesystem.list_paths(spark, path)):
        if not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, which is no earlier output; choose another path."
            )


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that `path` contains nothing but previous output."""
    _check_safe_to_overwrite(rows.sparkSession, path, _RESULT_PREFIXES)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_text(rows: DataFrame, path: str, template: str) -> None:
    """Write one line per row, formatting its columns with a printf-style template."""
    safe_overwrite_writer(
        rows.select(format_string(template, *rows.columns)), path
    ).text(path)


def write_tab_separated(rows: DataFrame, path: str) -> None:
    """Write one tab-separated line per row, with nulls as empty fields."""
    fields = [ifnull(col(name).cast("string"), lit("")) for name in rows.columns]
    safe_overwrite_writer(rows.select(concat_ws("\t", *fields)), path).text(path)


def write_csv(rows: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV, optionally with a header line in each part file."""
    safe_overwrite_writer(rows, path).csv(path, header=header, **CSV_DIALECT)


def write_json(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write one JSON object per row, including null fields."""
    safe_overwrite_writer(rows, path).json(
        path, compression=compression, ignoreNullFields=False
    )


def write_json_arrays(rows: DataFrame, path: str) -> None:
    """Write one JSON array per row, such as `["news",2.5]`."""
    values = array(*(col(name).cast("variant") for name in rows.columns))
    safe_overwrite_writer(rows.select(to_json(values)), path).text(path)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    safe_overwrite_writer(rows, path).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting any previous model at `path`."""
    _check_safe_to_overwrite(SparkSession.active(), path, _MODEL_PREFIXES)
    model.write().overwrite().save(path)


_WRITERS = {
    "csv": write_csv,
    "tsv": write_tab_separated,
    "json": write_json,
    "json-arrays": write_json_arrays,
    "parquet": write_table,
}
OUTPUT_FORMATS = tuple(_WRITERS)


def write_as(rows: DataFrame, path: str, output_format: str) -> None:
    """Write rows in the given format, which must be one of `OUTPUT_FORMATS`."""
    if output_format not in _WRITERS:
        raise ValueError(
            f"Unknown output form {output_format!r}; choose one of {', '.join(OUTPUT_FORMATS)}."
        )
    _WRITERS[output_format](rows, path)
