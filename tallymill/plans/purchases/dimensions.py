"""Cardholder and amenity dimensions for the purchase reports.

A cardholder lives in the *metro area* if the first three characters of their postal code match the `pcprefix` of any
amenity. Matching is case-sensitive, values are not trimmed, and nulls never match.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    lower,
    split,
    transform,
    trim,
)

from tallymill.functions.json_fields import (
    json_string,
    extract_single_object,
    parse_envelope,
)
from tallymill.functions.text import quoted
from tallymill.operators.columns import evaluate_once

_IN_METRO_EXPR = "CASE WHEN left(postalcode, 3) IN (SELECT pcprefix FROM {amenities}) THEN 1 ELSE 0 END AS in_metro"


def with_metro_flag(cardholders: DataFrame, amenities: DataFrame) -> DataFrame:
    """Add an `in_metro` flag (1 or 0). Uses an existence check so duplicate prefixes cannot fan out cardholder rows."""
    statement = f"SELECT *, {_IN_METRO_EXPR} FROM {{cardholders}}"
    return cardholders.sparkSession.sql(
        statement, cardholders=cardholders, amenities=amenities
    )


def create_metro_view(
    spark: SparkSession, view_name: str, cardholders_table: str, amenities_table: str
) -> DataFrame:
    """Create or replace a view of `custid` and `in_metro` over two tables given as SQL identifiers, and return it.

    The view is registered in the session's catalog, so any job that shares the catalog can query it.
    """
    definition = f"SELECT custid, {_IN_METRO_EXPR.format(amenities=amenities_table)} FROM {cardholders_table}"
    identifier = ".".join(map(quoted, view_name.split(".")))
    spark.sql(f"CREATE OR REPLACE VIEW {identifier} AS {definition}")
    return spark.table(identifier)


def customer_origins(
    cardholders: DataFrame, amenities: DataFrame, home_province: str = "BC"
) -> DataFrame:
    """Return each `custid` with non-null flags `from_metro` and `from_bc_non_metro` (elsewhere in `home_province`)."""
    from_metro = col("in_metro") == 1
    from_province_non_metro = col("province").eqNullSafe(home_province) & ~from_metro
    flagged = with_metro_flag(cardholders, amenities)
    return flagged.select(
        "custid",
        from_province_non_metro.alias("from_bc_non_metro"),
        from_metro.alias("from_metro"),
    )


def _select_restaurants(amenities: DataFrame) -> DataFrame:
    """Return each restaurant's `amenid` and semicolon-separated `cuisine`, null if the tag is missing or not a string."""
    restaurants = amenities.where(col("amenity") == "restaurant")
    parsed = evaluate_once(
        restaurants, "envelope", parse_envelope(col("tags"), {"cuisine": "string"})
    )
    return parsed.select(
        "amenid",
        json_string(extract_single_object(col("envelope"))["cuisine"]).alias("cuisine"),
    )


def restaurants_serving(amenities: DataFrame, dish: str) -> DataFrame:
    """Return the `amenid` of each restaurant whose `cuisine` contains `dish` (ASCII case-insensitive)."""
    return (
        _select_restaurants(amenities)
        .where(col("cuisine").rlike(f"(?i){re.escape(dish)}"))
        .select("amenid")
    )


def restaurant_cuisines(amenities: DataFrame) -> DataFrame:
    """Explode each restaurant's distinct, trimmed, lowercased cuisines into (`amenid`, `cuisine`) rows."""
    cuisines = array_distinct(
        transform(split("cuisine", ";"), lambda cuisine: lower(trim(cuisine)))
    )
    return _select_restaurants(amenities).select(
        "amenid", explode(array_remove(cuisines, "")).alias("cuisine")
    )
