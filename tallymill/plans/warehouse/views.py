"""Typed views of the tables in a data folder, for ad hoc queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.access_logs.records import timed_requests
from tallymill.plans.comments.records import validate_full_comments
from tallymill.plans.graph.records import build_edge_list, parse_adjacency
from tallymill.plans.pageviews.records import validate_pageviews
from tallymill.plans.points.records import parse_points
from tallymill.plans.weather.records import validate_observations
from tallymill.plans.words.counts import explode_words
from tallymill.sources import filesystem
from tallymill.sources.quarantine import select_accepted
from tallymill.sources.tables import SCHEMAS, read_table, table_path

# Maps each raw table to the name of its typed view and the transform that builds it.
_TYPED_VIEWS: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]] = {
    "documents": ("words", lambda documents: explode_words(documents, keep=["doc_id"])),
    "comment_lines": (
        "comments",
        lambda lines: select_accepted(validate_full_comments(lines)),
    ),
    "pageview_lines": (
        "pageviews",
        lambda lines: select_accepted(validate_pageviews(lines)),
    ),
    "observation_lines": (
        "observations",
        lambda lines: select_accepted(validate_observations(lines)),
    ),
    "access_log_lines": ("requests", timed_requests),
    "link_lines": ("links", lambda lines: build_edge_list(parse_adjacency(lines))),
    "xy_messages": ("points", parse_points),
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register a temporary view for each table in `data_dir` and a typed view for each raw table; return their names.

    Views are lazy: no data is read until a statement uses one.
    """
    views = {}
    for name in SCHEMAS:
        if filesystem.exists(spark, table_path(data_dir, name)):
            views[name] = read_table(spark, data_dir, name)
            if name in _TYPED_VIEWS:
                typed_name, transform = _TYPED_VIEWS[name]
                views[typed_name] = transform(views[name])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
