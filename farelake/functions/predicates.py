"""Data quality predicates for trip completeness, plausibility and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farelake.rules import MAX_PRICE_PER_KM, DEFAULT_TRIP_LIMITS, TripLimits
from farelake.schemas import REQUIRED_COLUMNS


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a floating-point column, since Spark treats NaN as greater than any number."""
    return F.nanvl(column, F.lit(None))


def has_values(df: DataFrame, *columns: str) -> Column:
    """True if none of the columns is null or NaN. Unlike `dropna`, the null checks support predicate pushdown."""
    float_cols = [
        column
        for column in columns
        if isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    ]
    conditions = [f"{column} IS NOT NULL" for column in columns] + [
        f"NOT isnan({column})" for column in float_cols
    ]
    return F.expr(" AND ".join(conditions))


def is_complete(raw_df: DataFrame) -> Column:
    """True if all required columns of a raw trip are populated."""
    return has_values(raw_df, *REQUIRED_COLUMNS)


def is_plausible(limits: TripLimits = DEFAULT_TRIP_LIMITS) -> Column:
    """True if a silver or gold trip meets the fare, duration and distance limits. Missing values fail the check."""
    fare_condition = f"fare_amount >= {limits.min_fare} AND NOT isnan(fare_amount)"
    return F.expr(
        f"{fare_condition} AND duration_min >= {limits.min_minutes} AND distance_km < {limits.max_km}"
    )


def has_dropoff_in(zone_ids: Sequence[int]) -> Column:
    """True if a silver or gold trip ends in one of the given zones."""
    return F.col("dropoff_location_id").isin(*zone_ids)


def has_distance() -> Column:
    """True if the metered trip distance in miles is positive and not NaN."""
    return F.expr("trip_distance > 0 AND NOT isnan(trip_distance)")


def is_distance_outlier(max_km: float = DEFAULT_TRIP_LIMITS.max_km) -> Column:
    """True if the distance exceeds `max_km`. A trip exactly at the limit is neither plausible nor an outlier."""
    return F.col("distance_km") > max_km


def is_price_outlier(
    max_price: float = MAX_PRICE_PER_KM,
    min_km: float = 1,
    min_minutes: float = DEFAULT_TRIP_LIMITS.min_minutes,
) -> Column:
    """True if the price per km exceeds `max_price`. Excludes short or quick trips, where the base fare dominates."""
    is_long_enough = (F.col("distance_km") > min_km) & (
        F.col("duration_min") > min_minutes
    )
    return is_long_enough & (F.col("price_per_km") > max_price)
