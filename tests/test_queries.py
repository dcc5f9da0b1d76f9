"""Compare exact queries with their reference SQL on sample and empty tables, and check their physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.plans.access_logs import queries as logs
from tallymill.plans.access_logs import sql as logs_sql
from tallymill.plans.colours import queries as colours
from tallymill.plans.colours import sql as colours_sql
from tallymill.plans.comments import queries as comments
from tallymill.plans.comments import sql as comments_sql
from tallymill.plans.graph import queries as graph
from tallymill.plans.graph import sql as graph_sql
from tallymill.plans.pageviews import queries as pageviews
from tallymill.plans.pageviews import sql as pageviews_sql
from tallymill.plans.points import queries as points
from tallymill.plans.points import sql as points_sql
from tallymill.plans.purchases import queries as purchases
from tallymill.plans.purchases import sql as purchases_sql
from tallymill.plans.tmax import queries as tmax
from tallymill.plans.tmax import sql as tmax_sql
from tallymill.plans.weather import queries as weather
from tallymill.plans.weather import sql as weather_sql
from tallymill.plans.words import queries as words
from tallymill.plans.words import sql as words_sql
from tallymill.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_rows,
    get_physical_plan,
    rows_moved,
    collect_rows,
    run_duckdb_query,
    write_tables,
)

EXACT_QUERY_SQL = {
    words.word_count_raw: words_sql.TOKEN_COUNTS,
    words.word_count_normalized: words_sql.WORD_COUNTS,
    words.word_tokens: words_sql.WORD_OCCURRENCES,
    words.word_count_stream: words_sql.WORD_COUNTS,
    comments.comment_ingest: comments_sql.TYPED_COMMENTS,
    comments.comment_quarantine: comments_sql.UNUSABLE_LINES,
    comments.comment_split_by_sign: comments_sql.COMMENTS_BY_SIGN,
    comments.comment_relative_score: comments_sql.RELATIVE_SCORES,
    comments.comment_thread_depth: comments_sql.THREAD_DEPTHS,
    comments.comment_upsert_latest: comments_sql.LATEST_CRAWLS,
    comments.author_relative_score: comments_sql.AUTHOR_RATINGS,
    comments.subreddit_average_score: comments_sql.SUBREDDIT_AVERAGES,
    comments.subreddit_average_incremental: comments_sql.AVERAGES_BY_DELIVERY,
    comments.subreddit_average_stream: comments_sql.SUBREDDIT_COUNTS_AND_AVERAGES,
    comments.subreddit_best_comments: comments_sql.BEST_COMMENTS,
    comments.subreddit_top_words: comments_sql.TOP_WORDS,
    pageviews.pageview_ingest: pageviews_sql.TYPED_VIEWS,
    pageviews.pageview_quarantine: pageviews_sql.UNUSABLE_LINES,
    pageviews.pageview_hourly_max: pageviews_sql.MAX_VIEWS_PER_SLOT,
    pageviews.pageview_hourly_top_page: pageviews_sql.TOP_PAGE_PER_SLOT,
    pageviews.pageview_hourly_top_ties: pageviews_sql.TOP_PAGES_WITH_TIES,
    pageviews.pageview_daily_top_pages: pageviews_sql.DAILY_TOP_PAGES,
    pageviews.pageview_hourly_top_stream: pageviews_sql.TOP_PAGE_PER_HOUR,
    weather.weather_observation_ingest: weather_sql.VALID_OBSERVATIONS,
    weather.weather_observation_quarantine: weather_sql.INVALID_LINES,
    weather.weather_observation_upsert: weather_sql.CURRENT_OBSERVATIONS,
    weather.weather_tmax_etl: weather_sql.CANADIAN_HIGHS,
    weather.weather_quality_report: weather_sql.QUALITY_REPORT,
    weather.weather_station_daily_range: weather_sql.PAIRED_RANGES,
    weather.weather_widest_daily_range: weather_sql.WIDEST_RANGES,
    weather.weather_daily_range_stream: weather_sql.CURRENT_RANGES,
    logs.access_log_quarantine: logs_sql.REJECTED_LINES,
    logs.access_log_parse_utc: logs_sql.TIMED_REQUESTS,
    logs.access_log_correlation: logs_sql.TRANSFER_CORRELATION,
    logs.access_log_table_correlation: logs_sql.REQUEST_CORRELATION,
    logs.access_log_correlation_stream: logs_sql.REQUEST_CORRELATION,
    logs.access_log_total_bytes: logs_sql.TOTAL_TRAFFIC,
    logs.access_log_bytes_per_host: logs_sql.TRAFFIC_PER_HOST,
    logs.access_log_daily_top_paths: logs_sql.DAILY_TOP_PATHS,
    graph.graph_edge_list: graph_sql.DISTINCT_LINKS,
    graph.graph_quarantine: graph_sql.INVALID_LINES,
    graph.graph_hop_distances: graph_sql.HOP_DISTANCES,
    graph.graph_shortest_path: graph_sql.SHORTEST_PATH,
    graph.graph_many_shortest_paths: graph_sql.SHORTEST_PATHS,
    graph.graph_reach_profile: graph_sql.REACH_PROFILE,
    purchases.cardholder_metro_view: purchases_sql.METRO_FLAGS,
    purchases.purchase_average_by_payment_type: purchases_sql.AVERAGE_BY_PAYMENT_TYPE,
    purchases.purchase_early_august_average: purchases_sql.EARLY_AUGUST_AVERAGES,
    purchases.purchase_spend_by_origin: purchases_sql.SPEND_BY_ORIGIN,
    purchases.purchase_sushi_locals_tourists: purchases_sql.SUSHI_LOCALS_AND_TOURISTS,
    purchases.purchase_spend_by_cuisine: purchases_sql.SPEND_BY_CUISINE,
    purchases.purchase_first_crossing: purchases_sql.THRESHOLD_CROSSINGS,
    purchases.purchase_mean_crossing: purchases_sql.MEAN_CROSSING,
    points.xy_line_fit: points_sql.LINES_PER_PARTITION,
    points.xy_fit_convergence: points_sql.CONVERGENCE,
    points.xy_stream_line_fit: points_sql.OVERALL_LINE,
    points.xy_stream_windowed_fit: points_sql.LINES_PER_PERIOD,
    points.xy_stream_points: points_sql.DISTINCT_POINTS,
    colours.colour_rgb_to_lab: colours_sql.LAB_VALUES,
    colours.colour_rgb_to_hsv: colours_sql.HSV_VALUES,
    colours.colour_label_index: colours_sql.LABEL_INDEX,
    tmax.tmax_training_table: tmax_sql.READINGS_FROM_OBSERVATIONS,
    tmax.tmax_previous_day_features: tmax_sql.EXAMPLES,
    tmax.tmax_persistence_baseline: tmax_sql.PERSISTENCE_BASELINE,
    tmax.tmax_station_persistence_fit: tmax_sql.STATION_PERSISTENCE,
}

# Expected row counts on empty input for the remaining queries.
EMPTY_INPUT_ROW_COUNTS = {
    words.word_frequent_approx: 0,
    words.text_file_rebalance: 0,
    comments.subreddit_score_quantiles_approx: 0,
    logs.access_log_load: 0,
    logs.access_log_load_stream: 0,
    logs.access_log_distinct_hosts_approx: 0,
    purchases.purchase_spend_by_origin_approx: 0,
    points.xy_stream_fit_history: 2,
    colours.colour_model_comparison: 2,
    colours.colour_confusion: 2 * 11 * 11,
    colours.colour_grid_predictions: 2 * 256 * 256,
    colours.colour_lab_predictions: 0,
    colours.colour_hsv_predictions: 0,
    tmax.tmax_stable_split: 0,
    tmax.tmax_model_train: 1,
    tmax.tmax_model_test: 1,
    tmax.tmax_test_predictions: 0,
    tmax.tmax_feature_importance: 5,
    tmax.tmax_forecast_next_day: 0,
    tmax.tmax_forecast_week: 0,
    tmax.tmax_scoring_stream: 0,
    tmax.tmax_yesterday_ablation: 4,
    tmax.tmax_holdout_comparison: 3,
}


def _assert_jvm_only_with_equi_joins(df):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop|collect_",
        get_physical_plan(df),
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


def _run_queries_concurrently(request, spark, data_dir):
    """Run the queries of selected tests that use this fixture, mapping each to a future of (DataFrame, rows).

    Spark scheduling overhead dominates on small tables, so running several queries concurrently is much faster.
    """

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, collect_rows(result_df)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_samples(request, spark, sample_dir):
    return _run_queries_concurrently(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_nothing(request, spark, empty_dir):
    return _run_queries_concurrently(request, spark, empty_dir)


@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_rows_and_schema_match_sql_on_sample_tables(on_samples, sample_dir, query):
    (result_df, rows), expected = on_samples[query].result(), run_duckdb_query(
        sample_dir, EXACT_QUERY_SQL[query]
    )
    _assert_jvm_only_with_equi_joins(result_df)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert expected.num_rows
    assert_rows(rows, expected)


@pytest.mark.parametrize("query", [logs.access_log_load, logs.access_log_load_stream])
def test_loaded_access_log_matches_sql_ignoring_ids(on_samples, sample_dir, query):
    result_df, _ = on_samples[query].result()
    assert_rows(
        result_df.drop("id"),
        run_duckdb_query(sample_dir, logs_sql.REQUESTS_WITHOUT_IDS),
    )


@pytest.mark.parametrize("query", EXACT_QUERY_SQL)
def test_rows_match_sql_on_empty_tables(on_nothing, empty_dir, query):
    _, rows = on_nothing[query].result()
    assert_rows(rows, run_duckdb_query(empty_dir, EXACT_QUERY_SQL[query]))


@pytest.mark.parametrize("query", EMPTY_INPUT_ROW_COUNTS)
def test_returns_expected_row_count_on_empty_tables(on_nothing, query):
    result_df, rows = on_nothing[query].result()
    _assert_jvm_only_with_equi_joins(result_df)
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS[query]


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (words.word_tokens, 0),
        (logs.access_log_parse_utc, 0),
        (colours.colour_rgb_to_lab, 0),
        (words.word_count_raw, 1),
        (comments.subreddit_average_score, 1),
        (pageviews.pageview_hourly_max, 1),
        (weather.weather_quality_report, 1),
        (points.xy_line_fit, 1),
        (purchases.purchase_first_crossing, 1),
        (logs.access_log_correlation, 2),
        (tmax.tmax_station_persistence_fit, 2),
    ],
)
def test_plan_has_expected_shuffle_count(spark, empty_dir, query, n_shuffles):
    assert (
        len(re.findall(r"\(\d+\) Exchange", get_physical_plan(query(spark, empty_dir))))
        == n_shuffles
    )


@pytest.mark.parametrize(
    ("query", "step"),
    [
        (words.word_count_raw, "ReadSchema: struct<text:string>"),
        (
            purchases.purchase_early_august_average,
            "ReadSchema: struct<pdate:date,amount:decimal(10,2)>",
        ),
        (pageviews.pageview_hourly_max, "StringStartsWith(file_name,timed/)"),
        (purchases.purchase_average_by_payment_type, "EqualTo(province,ON)"),
        (pageviews.pageview_daily_top_pages, "row_number(), 10, Partial"),
        (comments.subreddit_average_score, "from_json("),
        (logs.access_log_parse_utc, "HTTP/"),
    ],
)
def test_plan_applies_pruning_and_pushdown_and_parses_once(
    spark, empty_dir, query, step
):
    assert get_physical_plan(query(spark, empty_dir)).count(step) == 1


def test_hourly_top_ties_scans_input_at_most_twice(spark, sample_dir):
    n_lines = read_table(spark, sample_dir, "pageview_lines").count()
    with rows_moved(spark) as row_metrics:
        pageviews.pageview_hourly_top_ties(spark, sample_dir).collect()
    assert n_lines <= row_metrics["read"] < 2.1 * n_lines
