"""Colour conversions and the label index in DuckDB SQL."""

from tallymill.functions.colour import D65_WHITE, RGB_TO_XYZ
from tallymill.plans.colours.answers import PALETTE

_RELATIVE_XYZ = ", ".join(
    f"list_dot_product(light, {list(row)}) / {white}"
    for row, white in zip(RGB_TO_XYZ, D65_WHITE)
)
_PALETTE_ROWS = ", ".join(
    f"('{word}', '{display}')" for word, display in PALETTE.items()
)

LAB_VALUES = f"""
WITH steps AS (
    SELECT r, g, b, word,
           list_transform([r / 255, g / 255, b / 255],
                          lambda c: if(c > 0.04045, pow((c + 0.055) / 1.055, 2.4), c / 12.92)) AS light,
           list_transform([{_RELATIVE_XYZ}], lambda t: if(t > 0.008856, cbrt(t), 7.787 * t + 16 / 116)) AS f
    FROM colour_words
)
SELECT r, g, b, word, 116 * f[2] - 16 AS lab_l, 500 * (f[1] - f[2]) AS lab_a, 200 * (f[2] - f[3]) AS lab_b FROM steps
"""

HSV_VALUES = """
WITH steps AS (
    SELECT r, g, b, word, CAST(greatest(r, g, b) AS DOUBLE) AS most, most - least(r, g, b) AS d,
           CASE WHEN d = 0 THEN 0
                WHEN r > greatest(g, b) THEN (CAST(g AS DOUBLE) - b) / d
                WHEN g > b THEN 2 + (CAST(b AS DOUBLE) - r) / d
                ELSE 4 + (CAST(r AS DOUBLE) - g) / d END / 6 AS turn
    FROM colour_words
)
SELECT r, g, b, word, turn - floor(turn) AS h, if(d = 0, 0, d / nullif(most, 0)) AS s, most / 255 AS v FROM steps
"""

LABEL_INDEX = f"""
SELECT word, CAST(row_number() OVER (ORDER BY word DESC) - 1 AS INTEGER) AS label, n, display
FROM (SELECT word, count(*) AS n FROM colour_words GROUP BY word)
LEFT JOIN (VALUES {_PALETTE_ROWS}) AS palette(word, display) USING (word)
"""
