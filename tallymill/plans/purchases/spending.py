"""Spending reports. Duplicate rows and refunds are included; null amounts are ignored.

Amounts are summed exactly and divided once, in double precision.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayofmonth, percentile_approx

from tallymill.functions.statistics import safe_divide
from tallymill.operators.joins import lookup_join
from tallymill.operators.quantiles import count_mean_median
from tallymill.operators.running import find_threshold_crossing
from tallymill.operators.staging import measure
from tallymill.plans.purchases import dimensions

SPEND_THRESHOLD = Decimal("1000.00")

_ORIGIN_COLUMNS = ["from_bc_non_metro", "from_metro"]
# Limits the relative rank error of the approximate median to 1/2000.
_MEDIAN_ACCURACY = 2000


def _average_amount() -> Column:
    return safe_divide(F.sum("amount"), count("amount")).alias("average")


def _aggregate_totals(purchases: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate purchases per customer or card, so later joins have no hot keys and far fewer rows."""
    return purchases.groupBy(*keys).agg(
        F.sum("amount").alias("total"), count("amount").alias("n")
    )


def _average_from_totals() -> Column:
    return safe_divide(F.sum("total"), F.sum("n"))


def average_by_payment_type(
    purchases: DataFrame,
    cardholders: DataFrame,
    payment_methods: DataFrame,
    province: str = "ON",
) -> DataFrame:
    """Return the mean purchase amount (`avg_purchase`) per payment method type for customers in `province`."""
    residents = cardholders.where(col("province") == province)
    resident_cards = payment_methods.join(residents, "custid", "left_semi")
    card_totals = _aggregate_totals(purchases, "custid", "pmid").join(
        resident_cards, ["custid", "pmid"]
    )
    return card_totals.groupBy("mtype").agg(
        _average_from_totals().alias("avg_purchase")
    )


def daily_averages(
    purchases: DataFrame, month: int = 8, first_day: int = 1, last_day: int = 5
) -> DataFrame:
    """Return the daily mean purchase amount for a range of days in `month` of every year, ordered by date."""
    in_period = (F.month("pdate") == month) & dayofmonth("pdate").between(
        first_day, last_day
    )
    return (
        purchases.where(in_period)
        .groupBy("pdate")
        .agg(_average_amount())
        .orderBy("pdate")
    )


def _with_origin(
    purchases: DataFrame, cardholders: DataFrame, amenities: DataFrame
) -> DataFrame:
    origins = measure(dimensions.customer_origins(cardholders, amenities))
    return lookup_join(purchases.select("custid", "amount"), origins, ["custid"])


def spend_by_origin(
    purchases: DataFrame, cardholders: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Return `n`, `average` and exact `median` for metro, non-metro BC and other customers, ordered by median."""
    return count_mean_median(
        _with_origin(purchases, cardholders, amenities), _ORIGIN_COLUMNS, "amount"
    ).orderBy("median")


def approx_spend_by_origin(
    purchases: DataFrame, cardholders: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Compute spend by origin with an `approx_median`, in a single pass that shuffles only sketches."""
    median = percentile_approx(col("amount").cast("double"), 0.5, _MEDIAN_ACCURACY)
    by_origin = _with_origin(purchases, cardholders, amenities).groupBy(
        *_ORIGIN_COLUMNS
    )
    return by_origin.agg(
        count("amount").alias("n"), _average_amount(), median.alias("approx_median")
    )


def average_spend_by_residency(
    purchases: DataFrame,
    cardholders: DataFrame,
    amenities: DataFrame,
    dish: str = "sushi",
) -> DataFrame:
    """Return the mean purchase of tourists (`in_metro` 0) and metro residents (1) at restaurants serving `dish`."""
    restaurants = measure(dimensions.restaurants_serving(amenities, dish))
    customer_totals = _aggregate_totals(
        lookup_join(purchases, restaurants, ["amenid"], "left_semi"), "custid"
    )
    with_residency = customer_totals.join(
        dimensions.with_metro_flag(cardholders, amenities), "custid"
    )
    return (
        with_residency.groupBy("in_metro")
        .agg(_average_from_totals().alias("average"))
        .orderBy("in_metro")
    )


def spend_by_cuisine(
    purchases: DataFrame, cardholders: DataFrame, amenities: DataFrame
) -> DataFrame:
    """Return `n`, `average` and exact `median` per cuisine and `in_metro`.

    A purchase counts towards every cuisine that its restaurant serves.
    """
    cuisines = measure(dimensions.restaurant_cuisines(amenities))
    residency = measure(
        dimensions.with_metro_flag(cardholders, amenities).select("custid", "in_metro")
    )
    with_cuisine = lookup_join(
        purchases.select("custid", "amenid", "amount").dropna(), cuisines, ["amenid"]
    )
    return count_mean_median(
        lookup_join(with_cuisine, residency, ["custid"]),
        ["cuisine", "in_metro"],
        "amount",
    )


def threshold_crossings(
    purchases: DataFrame, threshold: Decimal = SPEND_THRESHOLD
) -> DataFrame:
    """For each customer, find the first purchase at which the running total reaches `threshold`, if any."""
    valid_purchases = purchases.select("custid", "pdate", "purchid", "amount").dropna()
    crossings = find_threshold_crossing(
        valid_purchases, ["custid"], ["pdate", "purchid"], "amount", threshold
    )
    return crossings.select(
        "custid",
        col("position").alias("n_needed"),
        col("pdate").alias("crossing_date"),
        "running_total",
    )


def summarise_threshold_crossings(crossings: DataFrame) -> DataFrame:
    """Return one row: the customer count, how many reach the threshold, and the mean number of purchases needed."""
    return crossings.agg(
        count("*").alias("n_customers"),
        count("n_needed").alias("n_crossed"),
        avg("n_needed").alias("mean_needed"),
    )
