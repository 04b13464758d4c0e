"""Revenue and trip volume over time and between zones."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import analysis, revenue, time_of_day
from farelake.queries.inputs import Inputs, new_lakehouse


def hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly summary table and use it to rank the hours of the day by revenue."""
    summary_table = new_lakehouse(spark).gold_hourly_revenue
    summary_table.overwrite(revenue.hourly_summary(Inputs(spark, folder).silver))
    return revenue.rank_hours_by_revenue(summary_table.read())


def top_zones_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 named pickup zones by revenue, computed from gold."""
    inputs = Inputs(spark, folder)
    return revenue.top_zones_by_revenue(inputs.gold, inputs.lookup)


def top_zones_by_revenue_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 named pickup zones by revenue, computed from silver.

    A mismatch with the gold result indicates a duplicate ID in the zone lookup.
    """
    inputs = Inputs(spark, folder)
    return revenue.top_zones_by_revenue(inputs.silver, inputs.lookup)


def top_pickup_ids_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 pickup IDs by revenue, including IDs missing from the zone lookup."""
    return revenue.top_pickup_ids_by_revenue(Inputs(spark, folder).gold)


def busiest_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the hours of the day by trip count."""
    return revenue.busiest_hours(Inputs(spark, folder).gold)


def price_per_mile_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the average price per mile for each hour of the day."""
    return revenue.price_per_mile_by_hour(Inputs(spark, folder).gold)


def overnight_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Report the trips and revenue that would move to another day if grouped by dropoff date instead of pickup date."""
    return revenue.overnight_trips(Inputs(spark, folder).silver)


def daily_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the gold summary of trips, passengers, revenue and tips per day and pickup zone."""
    return analysis.write_daily_zone_revenue(
        new_lakehouse(spark), Inputs(spark, folder).silver
    ).read()


def monthly_top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top 10 pickup zones with their previous month's rank."""
    return revenue.monthly_top_zones(Inputs(spark, folder).silver)


def daily_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily revenue with a rolling seven-day total and the revenue on the same weekday a week earlier."""
    return revenue.daily_revenue_trend(Inputs(spark, folder).silver)


def borough_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips and revenue by origin and destination borough."""
    inputs = Inputs(spark, folder)
    return revenue.borough_flows(inputs.silver, inputs.lookup)


def weekday_slot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute typical metrics for plausible trips by day of week and three-hour time slot."""
    return time_of_day.weekday_slot_profile(Inputs(spark, folder).plausible)
