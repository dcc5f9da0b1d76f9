"""Colour space conversions: RGB DataFrames to LAB and HSV, and a LAB grid back to RGB."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor

from tallymill.functions.colour import hsv_from_rgb, lab_from_rgb, rgb_from_lab
from tallymill.functions.text import quoted

RGB = ("r", "g", "b")
MAX_CHANNEL_VALUE = 255


def _convert_colour_space(
    colours: DataFrame,
    convert: Callable[..., list[str]],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
    keep: Sequence[str] | None,
    normalised: bool,
) -> DataFrame:
    max_value = 1 if normalised else MAX_CHANNEL_VALUE
    values = map(
        expr, convert(*(f"double({quoted(name)}) / {max_value}" for name in input_cols))
    )
    passthrough_cols = colours.columns if keep is None else [*input_cols, *keep]
    return colours.select(
        *passthrough_cols,
        *(value.alias(name) for value, name in zip(values, output_cols, strict=True)),
    )


def to_lab(
    colours: DataFrame,
    input_cols: Sequence[str] = RGB,
    output_cols: Sequence[str] = ("lab_l", "lab_a", "lab_b"),
    keep: Sequence[str] | None = None,
    normalised: bool = False,
) -> DataFrame:
    """Add LAB (D65) columns computed from the RGB `input_cols`, which are in [0, 255], or [0, 1] if `normalised`.

    All columns are passed through by default. If `keep` is given, only `input_cols` and `keep` are passed through.
    """
    return _convert_colour_space(
        colours, lab_from_rgb, input_cols, output_cols, keep, normalised
    )


def to_hsv(
    colours: DataFrame,
    input_cols: Sequence[str] = RGB,
    output_cols: Sequence[str] = ("h", "s", "v"),
    keep: Sequence[str] | None = None,
    normalised: bool = False,
) -> DataFrame:
    """Add hue, saturation and value columns, each in [0, 1]. See `to_lab` for the parameters."""
    return _convert_colour_space(
        colours, hsv_from_rgb, input_cols, output_cols, keep, normalised
    )


def build_lab_grid(
    spark: SparkSession, luminance: float = 70, resolution: int = 256
) -> DataFrame:
    """Build a square grid over the A (`i`) and B (`j`) axes from -100 to 100, with `r`, `g` and `b` in [0, 255]."""
    if resolution < 2:
        raise ValueError("A grid needs a resolution of at least 2.")
    grid = spark.range(resolution**2).select(
        floor(col("id") / resolution).cast("int").alias("i"),
        (col("id") % resolution).cast("int").alias("j"),
    )
    a, b = (f"200 * {index} / {resolution - 1} - 100" for index in ("i", "j"))
    channels = map(expr, rgb_from_lab(str(float(luminance)), a, b))
    return grid.withColumns(
        {name: channel * MAX_CHANNEL_VALUE for name, channel in zip(RGB, channels)}
    )


def register_functions(spark: SparkSession) -> None:
    """Register temporary SQL functions `rgb_to_lab(r, g, b)` and `rgb_to_hsv(r, g, b)` returning 3-element arrays."""
    for name, convert in {
        "rgb_to_lab": lab_from_rgb,
        "rgb_to_hsv": hsv_from_rgb,
    }.items():
        values = ", ".join(
            convert(*(f"{channel} / {MAX_CHANNEL_VALUE}" for channel in RGB))
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(r double, g double, b double) RETURN array({values})"
        )
