"""Tests for strict string parsing. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallymill.functions.parsing import compact_date, to_double, to_integer
from tallymill.functions.text import base_name, quoted
from tests.support import assert_rows, frame

INVALID_NUMBERS = [
    None,
    "",
    " 1",
    "1 ",
    "1\n",
    "--1",
    "1_000",
    "0x10",
    "١",
    "NaN",
    "Infinity",
    "1f",
]


@pytest.mark.parametrize(
    ("convert", "values"),
    [
        (
            to_integer,
            {
                "007": 7,
                "+1": 1,
                str(-(2**63)): -(2**63),
                str(2**63): None,
                "1.0": None,
                "1e3": None,
            },
        ),
        (
            to_double,
            {
                "1": 1.0,
                "-.5": -0.5,
                "2.": 2.0,
                "1E-2": 0.01,
                ".": None,
                "e1": None,
                "1e": None,
            },
        ),
        (
            compact_date,
            {
                "20200229": date(2020, 2, 29),
                "15821010": date(1582, 10, 10),
                "21000229": None,
                "2020": None,
            },
        ),
    ],
)
def test_malformed_input_returns_null_without_raising(spark, convert, values):
    expected = [*values.items(), *((text, None) for text in INVALID_NUMBERS)]
    texts_df = frame(
        spark, [(text,) for text, _ in expected], "text string"
    ).repartition(2)
    assert_rows(texts_df.select("text", convert(col("text"))), expected)


def test_quoted_escapes_sql_identifiers(spark):
    assert spark.sql(f"SELECT 1 AS {quoted('a`b.c d')}").columns == ["a`b.c d"]


def test_base_name_returns_last_path_segment(spark):
    paths_df = frame(spark, [("a/b/c.gz",), ("c",), ("a/",)], "path string")
    assert_rows(paths_df.select(base_name(col("path"))), [("c.gz",), ("c",), ("",)])
