"""Jobs that read the Parquet tables `purchases`, `cardholders`, `payment_methods` and `amenities` from a directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.purchases import queries, spending
from tallymill.sources import sinks
from tallymill.sources.tables import read_table


def metro_view(
    spark: SparkSession, tables: str, name: str = "cardholder_metro"
) -> None:
    """Create or replace the catalog view that flags each cardholder as inside or outside the metro area."""
    queries.cardholder_metro_view(spark, tables, name)


def by_payment_type(
    spark: SparkSession, tables: str, province: str = "ON"
) -> DataFrame:
    """Report the mean purchase amount by payment method type for customers in one province."""
    return queries.purchase_average_by_payment_type(spark, tables, province)


def by_origin(spark: SparkSession, tables: str, approximate: bool = False) -> DataFrame:
    """Report purchase count, mean and median for metro residents, in-province visitors and other visitors."""
    query_fn = (
        queries.purchase_spend_by_origin_approx
        if approximate
        else queries.purchase_spend_by_origin
    )
    return query_fn(spark, tables)


def by_dish(spark: SparkSession, tables: str, dish: str = "sushi") -> DataFrame:
    """Report the mean purchase amount for tourists and metro residents at restaurants that serve a dish."""
    return queries.purchase_sushi_locals_tourists(spark, tables, dish)


def by_cuisine(
    spark: SparkSession, tables: str, output: str, form: str = "csv"
) -> None:
    """Write purchase count, mean and median by cuisine for tourists and metro residents."""
    sinks.write_as(
        queries.purchase_spend_by_cuisine(spark, tables).orderBy("cuisine", "in_metro"),
        output,
        form,
    )


def by_day(
    spark: SparkSession,
    tables: str,
    month: int = 8,
    first_day: int = 1,
    last_day: int = 5,
) -> DataFrame:
    """Report the daily mean purchase amount for a range of days within a month."""
    return spending.daily_averages(
        read_table(spark, tables, "purchases"), month, first_day, last_day
    )


def crossings(
    spark: SparkSession,
    tables: str,
    output: str,
    threshold: Decimal = spending.SPEND_THRESHOLD,
    form: str = "parquet",
) -> None:
    """Write the number of purchases each customer needs to reach a spending threshold."""
    sinks.write_as(
        queries.purchase_first_crossing(spark, tables, threshold), output, form
    )


def mean_crossing(
    spark: SparkSession, tables: str, threshold: Decimal = spending.SPEND_THRESHOLD
) -> DataFrame:
    """Report the mean number of purchases that customers need to reach a spending threshold."""
    return queries.purchase_mean_crossing(spark, tables, threshold)


JOBS = (
    metro_view,
    by_payment_type,
    by_origin,
    by_dish,
    by_cuisine,
    by_day,
    crossings,
    mean_crossing,
)
