"""Conversions between sRGB, CIE LAB and HSV. RGB channels are normalised to [0, 1].

Each conversion takes and returns SQL expressions, so DataFrames, SQL functions and saved models share one definition.
"""

from collections.abc import Sequence

import numpy as np

# The standard matrix from linear sRGB to CIE XYZ, and the XYZ of the D65 white point.
RGB_TO_XYZ = (
    (0.412453, 0.357580, 0.180423),
    (0.212671, 0.715160, 0.072169),
    (0.019334, 0.119193, 0.950227),
)
D65_WHITE = (0.95047, 1.0, 1.08883)

_TO_RELATIVE_XYZ = np.array(RGB_TO_XYZ) / np.array(D65_WHITE)[:, np.newaxis]
_FROM_RELATIVE_XYZ = np.linalg.inv(_TO_RELATIVE_XYZ)


def _multiply(matrix: np.ndarray, vector: Sequence[str]) -> list[str]:
    sums = (
        " + ".join(f"{value} * {factor}D" for value, factor in zip(vector, row))
        for row in matrix.tolist()
    )
    return [f"({total})" for total in sums]


def _srgb_to_linear(channel: str) -> str:
    return f"if({channel} > 0.04045, pow(({channel} + 0.055) / 1.055, 2.4), {channel} / 12.92)"


def _linear_to_srgb(light: str) -> str:
    return f"least(greatest(if({light} > 0.0031308, 1.055 * pow({light}, 1 / 2.4D) - 0.055, 12.92 * {light}), 0), 1)"


def _lab_transform(light: str) -> str:
    return f"if({light} > 0.008856, cbrt({light}), 7.787 * {light} + 16 / 116)"


def _inverse_lab_transform(perceived: str) -> str:
    return f"if(pow({perceived}, 3) > 0.008856, pow({perceived}, 3), ({perceived} - 16 / 116) / 7.787)"


def lab_from_rgb(*channels: str) -> list[str]:
    """Convert sRGB to CIE LAB under D65: lightness, a (green-red) and b (blue-yellow)."""
    linear_rgb = [_srgb_to_linear(f"double({channel})") for channel in channels]
    x, y, z = map(_lab_transform, _multiply(_TO_RELATIVE_XYZ, linear_rgb))
    return [f"116 * {y} - 16", f"500 * ({x} - {y})", f"200 * ({y} - {z})"]


def rgb_from_lab(lightness: str, a: str, b: str) -> list[str]:
    """Convert CIE LAB to sRGB, clipping out-of-gamut colours per channel. Inverse of `lab_from_rgb`."""
    y = f"(double({lightness}) + 16) / 116"
    xyz = map(
        _inverse_lab_transform,
        (f"{y} + double({a}) / 500", y, f"{y} - double({b}) / 200"),
    )
    return list(map(_linear_to_srgb, _multiply(_FROM_RELATIVE_XYZ, list(xyz))))


def hsv_from_rgb(*channels: str) -> list[str]:
    """Convert RGB to HSV, with hue normalised to [0, 1). Greys have hue and saturation 0."""
    red, green, blue = (f"double({channel})" for channel in channels)
    value = f"greatest({red}, {green}, {blue})"
    chroma = f"({value} - least({red}, {green}, {blue}))"
    hue_sector = f"""CASE
        WHEN {chroma} = 0 THEN 0
        WHEN {red} > greatest({green}, {blue}) THEN try_divide({green} - {blue}, {chroma})
        WHEN {green} > {blue} THEN 2 + try_divide({blue} - {red}, {chroma})
        ELSE 4 + try_divide({red} - {green}, {chroma})
    END"""
    return [
        f"pmod({hue_sector} / 6, 1)",
        f"if({chroma} = 0, 0, try_divide({chroma}, {value}))",
        value,
    ]
