"""Tests for reports on purchases and their dimension tables. All cardholders and amenities are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tallymill.plans.purchases import queries, sql
from tests.support import assert_query, assert_rows

CARDHOLDERS = [
    (1, "BC", "V5A 1S6"),
    (2, "BC", "v5a 1s6"),
    (3, "ON", "V5A1S6"),
    (4, "ON", " V5A 1S6"),
    (5, None, None),
    (6, "on", "V6"),
]
PAYMENT_METHODS = [
    (1, 1, "credit"),
    (3, 1, "debit"),
    (3, 2, None),
    (4, 1, "Debit"),
    (4, 2, "prepaid"),
    (6, 1, "debit"),
]
AMENITIES = [
    (1, "restaurant", '{"cuisine": "Japanese; SUSHI ;;sushi"}', "V5A"),
    (2, "restaurant", '{"name": "Sushi Bar", "cuisine": "pizza"}', "V5A"),
    (3, "cafe", '{"cuisine": "sushi"}', "V6"),
    (4, "restaurant", '{"cuisine": "sushi", "name": "cut', None),
    (5, "restaurant", '{"menu": {"cuisine": "sushi"}, "cuisine": ["sushi"]}', None),
    (6, "restaurant", None, None),
]
DAY = date(2021, 8, 1)


def make_purchase(purchid, custid, amount, amenid=None, pmid=1, pdate=DAY):
    return (
        purchid,
        custid,
        pmid,
        amenid,
        pdate,
        None if amount is None else Decimal(str(amount)),
    )


PURCHASES = [
    *[make_purchase(1, 1, 10, amenid=1)] * 2,
    make_purchase(2, 1, -5, amenid=2),
    make_purchase(3, 3, 30.01, amenid=1),
    make_purchase(4, 3, 40, amenid=3, pmid=2),
    make_purchase(5, 6, 100, amenid=4),
    make_purchase(6, 4, 1, amenid=1),
    make_purchase(7, 4, None, amenid=2, pmid=2),
    make_purchase(8, 4, 2, amenid=5, pmid=9),
    make_purchase(9, 5, 9, amenid=6),
    make_purchase(10, 2, None),
    make_purchase(11, 99, 1000, amenid=1),
    make_purchase(12, None, 1000, amenid=1),
]
EXPECTED_STATS_BY_ORIGIN = [
    (True, False, 0, None, None),
    (False, False, 3, 4.0, 2.0),
    (False, True, 6, 185.01 / 6, 20.005),
]


@pytest.fixture
def data_dir(tables):
    return tables(
        purchases=PURCHASES,
        cardholders=CARDHOLDERS,
        payment_methods=PAYMENT_METHODS,
        amenities=AMENITIES,
    )


def test_metro_view_flags_each_cardholder_once(spark, data_dir):
    expected = [(1, 1), (2, 0), (3, 1), (4, 0), (5, 0), (6, 1)]
    assert_query(
        spark, queries.cardholder_metro_view, sql.METRO_FLAGS, data_dir, expected
    )


def test_metro_view_is_replaced_and_visible_to_other_sessions(
    spark, run, tables, data_dir
):
    run("purchases", "metro-view", data_dir, "--name", "residents")
    run(
        "purchases",
        "metro-view",
        tables(cardholders=CARDHOLDERS[:1], amenities=[]),
        "--name",
        "residents",
    )
    assert_rows(spark.newSession().sql("SELECT * FROM residents"), [(1, 0)])


def test_payment_method_join_key_includes_customer_id(spark, data_dir):
    expected = [("debit", 30.01), (None, 40.0), ("Debit", 1.0), ("prepaid", None)]
    assert_query(
        spark,
        queries.purchase_average_by_payment_type,
        sql.AVERAGE_BY_PAYMENT_TYPE,
        data_dir,
        expected,
    )


def test_early_august_average_includes_all_years(spark, tables):
    days = [date(2022, 8, 5), date(2021, 7, 31), DAY, DAY, DAY, date(2021, 8, 6), None]
    purchases = [
        make_purchase(i, None, i**2 / 100, pdate=day) for i, day in enumerate(days)
    ]
    expected = [(DAY, 0.29 / 3), (date(2022, 8, 5), 0.0)]
    data_dir = tables(purchases=purchases)
    assert_query(
        spark,
        queries.purchase_early_august_average,
        sql.EARLY_AUGUST_AVERAGES,
        data_dir,
        expected,
        True,
    )


def test_spend_by_origin_is_sorted_by_exact_median(spark, data_dir, either_size):
    assert_query(
        spark,
        queries.purchase_spend_by_origin,
        sql.SPEND_BY_ORIGIN,
        data_dir,
        EXPECTED_STATS_BY_ORIGIN,
        ordered=True,
    )


def test_approx_median_keeps_count_and_mean_exact(spark, data_dir):
    expected = [*EXPECTED_STATS_BY_ORIGIN[:2], (*EXPECTED_STATS_BY_ORIGIN[2][:4], 10.0)]
    assert_rows(queries.purchase_spend_by_origin_approx(spark, data_dir), expected)


def test_approx_median_rank_error_is_within_half_percent(spark, tables):
    purchases = [make_purchase(i, 1, i * 7919 % 60_000) for i in range(60_000)]
    data_dir = tables(purchases=purchases, cardholders=CARDHOLDERS, amenities=AMENITIES)
    assert queries.purchase_spend_by_origin_approx(spark, data_dir).first()[
        -1
    ] == pytest.approx(30_000, abs=300)


def test_sushi_filter_matches_only_top_level_restaurant_cuisine_tag(
    spark, data_dir, either_size
):
    expected = [(0, 1.0), (1, 50.01 / 3)]
    assert_query(
        spark,
        queries.purchase_sushi_locals_tourists,
        sql.SUSHI_LOCALS_AND_TOURISTS,
        data_dir,
        expected,
        True,
    )


def test_purchase_counts_once_per_cuisine(spark, data_dir, either_size):
    shared_stats = [(0, 1, 1.0, 1.0), (1, 3, 50.01 / 3, 10.0)]
    expected = [
        *((cuisine, *row) for cuisine in ("japanese", "sushi") for row in shared_stats),
        ("pizza", 1, 1, -5.0, -5.0),
    ]
    assert_query(
        spark,
        queries.purchase_spend_by_cuisine,
        sql.SPEND_BY_CUISINE,
        data_dir,
        expected,
    )


def test_first_threshold_crossing_includes_refunds_and_duplicates_in_date_order(
    spark, tables, either_size
):
    later_date = date(2021, 9, 1)
    purchases = [
        *(
            make_purchase(purchid, 1, amount)
            for purchid, amount in [(2, 999.99), (3, -0.01), (4, 0.02), (5, -900)]
        ),
        make_purchase(1, 1, 5000, pdate=later_date),
        *[make_purchase(6, 2, 300, pdate=later_date)] * 7,
        make_purchase(7, 3, 999.99),
        make_purchase(8, 3, 5, pdate=None),
        make_purchase(9, 4, None),
    ]
    data_dir = tables(purchases=purchases)
    expected = [
        (1, 3, DAY, Decimal("1000.00")),
        (2, 4, later_date, Decimal("1200.00")),
        (3, None, None, None),
    ]
    assert_query(
        spark,
        queries.purchase_first_crossing,
        sql.THRESHOLD_CROSSINGS,
        data_dir,
        expected,
    )
    assert_query(
        spark,
        queries.purchase_mean_crossing,
        sql.MEAN_CROSSING,
        data_dir,
        [(3, 2, 3.5)],
    )


def test_mean_crossing_accepts_custom_threshold_and_includes_non_cardholders(
    run, data_dir
):
    assert "|6          |1        |1.0 " in run("purchases", "mean-crossing", data_dir)
    assert "|6          |3        |1.333" in run(
        "purchases", "mean-crossing", data_dir, "--threshold", "70.01"
    )
