"""Parse adjacency list lines into edges.

A valid line has the form `node: neighbour neighbour ...`: one node name, exactly one colon, and zero or more names
separated by spaces or tabs. A node may have multiple lines or none. Names are strings and are compared exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    lit,
    regexp_count,
    substring_index,
    when,
)

from tallymill.functions.text import full_match, split_non_empty
from tallymill.operators.search import explode_edges

_WHITESPACE = " \t"
_LINE_PATTERN = r"[ \t]*[^ \t:]+[ \t]*:[^:]*"


def _extract_source_node(line: Column) -> Column:
    return btrim(substring_index(line, ":", 1), lit(_WHITESPACE))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse valid lines into the node `src` and the raw neighbour string `listed`, the cheapest form to store."""
    line = col("line")
    valid_lines = lines.where(full_match(line, _LINE_PATTERN))
    return valid_lines.select(
        _extract_source_node(line).alias("src"),
        substring_index(line, ":", -1).alias("listed"),
    )


def parse_neighbour_lists(adjacency: DataFrame) -> DataFrame:
    """Return `src` and its `neighbours` array for each line."""
    return adjacency.select(
        "src", split_non_empty(col("listed"), _WHITESPACE).alias("neighbours")
    )


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that `parse_adjacency` skips, with their source file and rejection `reason`.

    Edges on these lines are excluded from all graph searches.
    """
    line = col("line")
    reason = (
        when(~line.contains(":"), "no_colon")
        .when(regexp_count(line, lit(":")) > 1, "several_colons")
        .when(_extract_source_node(line) == "", "no_name")
        .otherwise("several_names")
    )
    return lines.where(~full_match(line, _LINE_PATTERN)).select(
        "file_name", "line", reason.alias("reason")
    )


def build_edge_list(adjacency: DataFrame) -> DataFrame:
    """Return the distinct edges, each with its occurrence count `n`."""
    return (
        explode_edges(parse_neighbour_lists(adjacency))
        .groupBy("src", "dst")
        .agg(count("*").alias("n"))
    )
