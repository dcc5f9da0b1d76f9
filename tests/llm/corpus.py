"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names that the operators use for output or intermediate columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "value",
        "row",
        "label",
        "count",
        "position",
        "table",
        "prefix",
        "tokens",
        "shard",
        "start",
        "others",
    ),
    *(
        "_fields",
        "_spans",
        "_salt",
        "_slices",
        "_total",
        "_n_first",
        "text_hash",
        "odd.name",
        "back`tick",
    ),
)


def random_words(seed, n):
    """Generate `n` random words that rarely repeat. The result is deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("bdgklmnrstaeiouäé", k=rng.randint(3, 8))) for _ in range(n)
    ]


def random_text(seed, n):
    """Return `n` random words joined by spaces."""
    return " ".join(random_words(seed, n))


def make_documents_df(spark, rows):
    """Create a three-partition DataFrame from (doc_id, text) rows."""
    return frame(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def edge_case_documents():
    """Return rows covering nulls, empty, blank and very long texts, duplicate rows and IDs, and int64 boundary IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, random_text("long", 40_000)),
        (5, "x" * 100_000),
        (6, random_text("twice", 80)),
        (6, random_text("twice", 80)),
        (7, random_text("one", 70)),
        (7, random_text("other", 70)),
        (None, random_text("nameless", 60)),
        (None, None),
        (-(2**63), "Zwölf 😀 中文\u00a0\0 words"),
        (2**63 - 1, "One"),
    ]


def with_conflicting_columns(df, *extra_columns):
    """Add `CONFLICTING_COLUMNS` and `extra_columns`, each holding its own name as a literal."""
    return df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def assert_conflicting_columns_preserved(result_df):
    """Assert that the `CONFLICTING_COLUMNS` added by `with_conflicting_columns` are unchanged."""
    table = result_df.toArrow()
    assert all(set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMNS)


def read_sample_rows(sample_dir, table, *columns):
    """Read the given columns of a sample table as a list of tuples."""
    return list(
        zip(
            *pq.read_table(Path(sample_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
