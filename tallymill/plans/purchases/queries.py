"""Purchase queries over the `purchases`, `cardholders`, `payment_methods` and `amenities` tables."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.purchases import dimensions, spending
from tallymill.sources.tables import read_table, sql_table_identifier


def _load_star_schema(
    spark: SparkSession, data_dir: str, dimension_table: str = "amenities"
) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("purchases", "cardholders", dimension_table)
    ]


def cardholder_metro_view(
    spark: SparkSession, data_dir: str, name: str = "cardholder_metro"
) -> DataFrame:
    """Create and return a named view that flags each cardholder as living inside or outside the metro area."""
    return dimensions.create_metro_view(
        spark,
        name,
        sql_table_identifier(data_dir, "cardholders"),
        sql_table_identifier(data_dir, "amenities"),
    )


def purchase_average_by_payment_type(
    spark: SparkSession, data_dir: str, province: str = "ON"
) -> DataFrame:
    """Return the mean purchase amount by payment method type for customers in `province`."""
    return spending.average_by_payment_type(
        *_load_star_schema(spark, data_dir, "payment_methods"), province
    )


def purchase_early_august_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean purchase amount for each of the first five days of August."""
    return spending.daily_averages(read_table(spark, data_dir, "purchases"))


def purchase_spend_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase statistics for metro residents, in-province visitors and other visitors."""
    return spending.spend_by_origin(*_load_star_schema(spark, data_dir))


def purchase_spend_by_origin_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase statistics by customer origin, using an approximate median."""
    return spending.approx_spend_by_origin(*_load_star_schema(spark, data_dir))


def purchase_sushi_locals_tourists(
    spark: SparkSession, data_dir: str, dish: str = "sushi"
) -> DataFrame:
    """Return the mean purchase amount for metro residents and tourists at restaurants that serve `dish`."""
    return spending.average_spend_by_residency(
        *_load_star_schema(spark, data_dir), dish
    )


def purchase_spend_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant purchase statistics by cuisine for metro residents and tourists."""
    return spending.spend_by_cuisine(*_load_star_schema(spark, data_dir))


def purchase_first_crossing(
    spark: SparkSession, data_dir: str, threshold: Decimal = spending.SPEND_THRESHOLD
) -> DataFrame:
    """Return the number of purchases each customer needs to reach a spending threshold."""
    return spending.threshold_crossings(
        read_table(spark, data_dir, "purchases"), threshold
    )


def purchase_mean_crossing(
    spark: SparkSession, data_dir: str, threshold: Decimal = spending.SPEND_THRESHOLD
) -> DataFrame:
    """Return the mean number of purchases that customers need to reach a spending threshold."""
    return spending.summarise_threshold_crossings(
        purchase_first_crossing(spark, data_dir, threshold)
    )
