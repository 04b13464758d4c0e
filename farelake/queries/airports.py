"""Queries for trips to the airports."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import airports, time_of_day
from farelake.queries.inputs import Inputs


def airport_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base dataset for the airport analysis: plausible airport trips with zone, borough and time slot."""
    return Inputs(spark, folder).airport_trips


def airport_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw trips to each airport remaining after each cleaning rule, to show what the analysis excludes."""
    return airports.filter_funnel(Inputs(spark, folder).read("trips_raw"))


def airport_trip_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact summary statistics of distance and price per km for airport trips."""
    return airports.trip_statistics(Inputs(spark, folder).airport_trips)


def airport_slot_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of airport trips starting in each three-hour slot."""
    return time_of_day.slot_shares(Inputs(spark, folder).airport_trips)


def airport_slot_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean price per km, duration, speed, distance and total amount of airport trips per three-hour slot."""
    return time_of_day.slot_averages(Inputs(spark, folder).airport_trips)


def airport_daypart_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute airport trip averages for night, both rush hours, midday and evening, which fixed-width slots obscure."""
    return time_of_day.daypart_averages(Inputs(spark, folder).airport_trips)


def airport_pickup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips from each pickup id to each airport."""
    return Inputs(spark, folder).pickup_counts


def observed_pickup_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup zones that appear in airport trips, each labelled with its id and name."""
    return airports.observed_pickup_zones(Inputs(spark, folder).airport_trips)


def top_pickups_per_airport(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 named pickup zones by trip count for each airport."""
    inputs = Inputs(spark, folder)
    return airports.top_pickup_zones(inputs.pickup_counts, inputs.shapes)


def airport_zone_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return every map shape with its trip count to each airport, so zones with no trips still get a colour."""
    inputs = Inputs(spark, folder)
    return airports.zone_coverage(inputs.pickup_counts, inputs.shapes)


def airport_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the airport share of each pickup zone's plausible trips, by count and by revenue."""
    return airports.share_by_zone(Inputs(spark, folder).plausible)


def airport_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the typical and upper-percentile duration and the typical fare per pickup zone, airport and time slot."""
    return airports.travel_time_stats(
        airports.airport_rides(Inputs(spark, folder).silver)
    )
